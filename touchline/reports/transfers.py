"""Financial reports on player transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.functions.dates import date_key
from touchline.functions.numbers import parse_euros
from touchline.models import direct, gold
from touchline.models.histories import TRANSFER_COLUMNS, compute_transfer_windows
from touchline.models.staging import UNKNOWN
from touchline.models.versions import get_latest_transfers
from touchline.operators.joins import join_calendar
from touchline.operators.ordered import Lag, RowNumber, RunningSum
from touchline.plans.warehouse import Warehouse
from touchline.sources.raw import RawTables, scan_source


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's transfer sequence, with cumulative fees and market value changes.

    Transfers are deduplicated, and those without a date are excluded. Null fees do not contribute
    to `running_fees`.
    """
    measures = {
        "move_no": RowNumber(),
        "fees": RunningSum("transfer_fee"),
        "previous_date": Lag("transfer_date"),
        "previous_value": Lag("market_value_in_eur"),
    }
    return compute_transfer_windows(
        scan_source(spark, data_dir, "raw_transfers"), measures
    ).selectExpr(
        "player_id",
        "move_no",
        *TRANSFER_COLUMNS,
        "fees::decimal(38,2) AS running_fees",
        "bigint(datediff(transfer_date, previous_date)) AS days_since_previous",
        "market_value_in_eur - previous_value AS value_change",
    )


def resale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit where a club bought and sold a player in consecutive transfers.

    Gaps in the transfer history produce no row. `profit` is null if either fee is null.
    """
    purchase_measures = {
        "club_id": Lag("to_club_id"),
        "bought_on": Lag("transfer_date"),
        "bought_for": Lag("transfer_fee"),
    }
    transfers = compute_transfer_windows(
        scan_source(spark, data_dir, "raw_transfers"), purchase_measures
    )
    return transfers.where("from_club_id = club_id").selectExpr(
        "player_id",
        "club_id",
        "bought_on",
        "transfer_date AS sold_on",
        "bought_for",
        "transfer_fee AS sold_for",
        "bigint(datediff(transfer_date, bought_on)) AS days_held",
        "transfer_fee - bought_for AS profit",
    )


def fee_vs_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingested transfer's fee with the market value. A fee of 0 is a free transfer."""
    return direct.transfer_fact(RawTables(spark, data_dir)).selectExpr(
        "player_id",
        *TRANSFER_COLUMNS,
        "transfer_fee - market_value_in_eur AS premium",
        "try_divide(double(transfer_fee), double(market_value_in_eur)) AS fee_to_value",
    )


def transfer_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the date dimension from its seed file and count transfers per day.

    Every calendar day has a row. Transfers with a null or out-of-range date are excluded.
    """
    warehouse = Warehouse(spark, data_dir, target)
    daily_counts = (
        warehouse["fct_player_transfers"]
        .groupBy(*named_exprs(date_key="transfer_date_key"))
        .agg(*named_exprs(transfer_rows="count(*)"))
    )
    calendar = warehouse.publish("dim_transfer_date")
    return calendar.join(daily_counts, "date_key", "left").fillna(0, ["transfer_rows"])


def transfers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers and fees by the date dimension's season, ignoring the source's season.

    A season runs from June to May. Transfers with no matching date are grouped under `Unknown`.
    """
    transfers = get_latest_transfers(
        scan_source(spark, data_dir, "raw_transfers")
    ).select(
        "player_id",
        "transfer_fee",
        date_key("transfer_date").alias("transfer_date_key"),
    )
    return (
        join_calendar(transfers, gold.dim_transfer_date(spark), "transfer_date_key")
        .groupBy(F.coalesce("transfer_season", F.lit(UNKNOWN)).alias("season_label"))
        .agg(
            *named_exprs(
                transfers="count(*)",
                players="count(DISTINCT player_id)",
                paid_transfers="count_if(transfer_fee > 0)",
                free_transfers="count_if(transfer_fee = 0)",
                unknown_fees="count_if(transfer_fee IS NULL)",
                total_fees="sum(transfer_fee)::decimal(38,2)",
                highest_fee="max(transfer_fee)",
            )
        )
    )


def club_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each club's transfer income and spending with the balance in its master record.

    Null fees are treated as 0. `stated_balance` is null if the source text cannot be parsed.
    """
    raw = RawTables(spark, data_dir)
    unpivot_clubs_sql = (
        "stack(2, to_club_id, true, from_club_id, false) AS (club_id, buys)"
    )
    totals = (
        get_latest_transfers(raw["raw_transfers"])
        .selectExpr("transfer_fee", unpivot_clubs_sql)
        .groupBy("club_id")
        .agg(
            *named_exprs(
                arrivals="count_if(buys)",
                departures="count_if(NOT buys)",
                spent="sum(transfer_fee) FILTER (WHERE buys)",
                received="sum(transfer_fee) FILTER (WHERE NOT buys)",
            )
        )
    )
    clubs = raw["raw_clubs"].select(
        "club_id", parse_euros(F.col("net_transfer_record")).alias("stated")
    )
    return (
        clubs.join(totals, "club_id", "left")
        .fillna(0, totals.columns)
        .selectExpr(
            "club_id",
            "arrivals",
            "departures",
            "spent::decimal(38,2)",
            "received::decimal(38,2)",
            "(received - spent)::decimal(38,2) AS balance",
            "stated AS stated_balance",
        )
    )
