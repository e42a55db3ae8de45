"""Market value history reports. Window inputs have at most one row per player and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.models.versions import (
    get_latest_appearance_values,
    get_latest_valuations,
)
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.asof import as_of_join
from touchline.sources.raw import RawTables, scan_source

# Default month range for squad valuations, inclusive.
FIRST_MONTH = date(2016, 7, 1)
LAST_MONTH = date(2026, 6, 1)
DAYS_PER_YEAR = 365


def valuation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valuation's change from the player's previous one, and the running maximum.

    Ordering by valuation date rather than load time keeps late-arriving records in sequence.
    """
    player_window = Window.partitionBy("player_id").orderBy("date")
    valuations = get_latest_valuations(
        scan_source(spark, data_dir, "raw_player_valuations")
    )
    return valuations.withColumns(
        {
            "previous_date": F.lag("date").over(player_window),
            "previous_value": F.lag("market_value_in_eur").over(player_window),
            "peak_value": F.max("market_value_in_eur").over(player_window),
        }
    ).selectExpr(
        "player_id",
        "date",
        "market_value_in_eur",
        "previous_date",
        "previous_value",
        "market_value_in_eur - previous_value AS value_change",
        "try_divide(double(market_value_in_eur - previous_value), previous_value) AS change_ratio",
        "peak_value",
    )


def valuation_at_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each appearance to the player's market value as of the appearance date.

    Uses the latest valuation on or before that date, regardless of its age, and never a later one.
    """
    raw = RawTables(spark, data_dir)
    raw_appearances = raw["raw_appearances"].withColumnRenamed(
        "date", "appearance_date"
    )
    valuations = get_latest_valuations(raw["raw_player_valuations"])
    joined = as_of_join(
        get_latest_appearance_values(raw_appearances, "appearance_date"),
        valuations.selectExpr(
            "player_id", "date AS valuation_date", "market_value_in_eur"
        ),
        key=["player_id"],
        time="appearance_date",
        history_time="valuation_date",
        row_id="appearance_id",
        spread_like=raw_appearances,
    )
    age_days = F.datediff("appearance_date", "valuation_date").cast("long")
    return joined.withColumn("valuation_age_days", age_days)


def transfer_impact(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Compare a player's stats and market value in the `days` before and after each transfer.

    Period totals are differences of cumulative sums at the period boundaries. Each transfer adds
    three boundary rows to the player's timeline, which avoids a range join with appearances.
    """
    raw = RawTables(spark, data_dir)
    sum_exprs = {"appearances": "1", "minutes": "minutes_played", "goals": "goals"}
    daily_totals = (
        get_latest_appearance_values(
            raw["raw_appearances"], "date", "minutes_played", "goals"
        )
        .where("date IS NOT NULL")
        .groupBy("player_id", "date")
        .agg(*sums_or_zero(**sum_exprs))
    )
    valuations = get_latest_valuations(raw["raw_player_valuations"]).selectExpr(
        "player_id", "date", "date AS valued_on", "market_value_in_eur AS value"
    )
    boundaries = (
        raw["raw_transfers"]
        .select("player_id", "transfer_date")
        .dropna()
        .distinct()
        .withColumn("period", F.explode(F.lit([-1, 0, 1])))
        .withColumn("date", F.expr(f"date_add(transfer_date, period * {days} - 1)"))
    )
    player_window = Window.partitionBy("player_id").orderBy("date")
    boundary_snapshots = (
        union_all([daily_totals, valuations, boundaries])
        .withColumns(
            {name: F.sum(name).over(player_window) for name in sum_exprs}
            | {
                name: F.last(name, ignorenulls=True).over(player_window)
                for name in ("valued_on", "value")
            }
        )
        .where("period IS NOT NULL")
    )
    periods = {"before": 0, "after": 1}
    difference_exprs = {
        f"{name}_{label}": f"CASE period WHEN {end} THEN {name} WHEN {end - 1} THEN -{name} END"
        for name in sum_exprs
        for label, end in periods.items()
    }
    in_period = f"datediff(date, valued_on) < {days}"
    value_exprs = {
        f"value_{label}": f"max(value) FILTER (WHERE period = {end} AND {in_period})"
        for label, end in periods.items()
    }
    return (
        boundary_snapshots.groupBy("player_id", "transfer_date")
        .agg(*sums_or_zero(**difference_exprs), *named_exprs(**value_exprs))
        .withColumn("value_change", F.expr("value_after - value_before"))
    )


def squad_value_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute each club's squad value at every month end.

    A valuation is valid until the player's next one, for at most a year, so it explodes into no
    more than 13 month-end rows.
    """
    valuations = get_latest_valuations(
        scan_source(spark, data_dir, "raw_player_valuations")
    )
    next_date = F.lead("date").over(Window.partitionBy("player_id").orderBy("date"))
    expiry_date = F.least(next_date, F.date_add("date", DAYS_PER_YEAR + 1))
    validity_intervals = valuations.withColumns(
        {
            "first": F.greatest(
                F.trunc("date", "month"), F.lit(first_month.replace(day=1))
            ),
            "end": F.trunc(
                F.least(expiry_date, F.add_months(F.lit(last_month), 1)), "month"
            ),
        }
    )
    return (
        validity_intervals.where("current_club_id IS NOT NULL AND first < end")
        .withColumn(
            "month", F.expr("explode(sequence(0, int(months_between(end, first)) - 1))")
        )
        .groupBy(
            *named_exprs(
                club_id="current_club_id",
                month_end="last_day(add_months(first, month))",
            )
        )
        .agg(
            *named_exprs(
                players="count(*)",
                squad_value="sum(market_value_in_eur)::decimal(38,2)",
                top_value="max(market_value_in_eur)",
            )
        )
    )
