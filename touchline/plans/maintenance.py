"""Jobs that update stored tables incrementally.

Each call is one run and processes the data loaded since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.models import staging
from touchline.models.versions import (
    APPEARANCE_KEY,
    VALUATION_KEY,
    get_latest_appearance_values,
)
from touchline.operators.dedupe import latest_per_key
from touchline.operators.projection import filter_not_null
from touchline.plans.incremental import materialize_incremental
from touchline.plans.warehouse import Warehouse
from touchline.sources.raw import Tables, raw_tables, scan_source
from touchline.storage.table import materialize_table, open_table


def incremental_player_appearances(
    spark: SparkSession,
    data_dir: Tables | str,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert appearances loaded after the high-water mark into the enriched table.

    Existing rows are not re-enriched, so a late-arriving game stays missing from its appearances
    until `build_warehouse`, `repair_warehouse_games` or a `full_refresh` runs.
    """
    return Warehouse(spark, data_dir, target).merge_new_rows(
        "int_player_appearances", full_refresh
    )


def merge_valuations(
    spark: SparkSession, data_dir: Tables | str, target: str | None = None
) -> DataFrame:
    """Upsert one valuation per player and date. Later loads overwrite values, even with nulls.

    Ties within a load are broken by highest market value, then highest club id. A null date is
    treated as a regular key value.
    """
    valuations_df = raw_tables(spark, data_dir)["raw_player_valuations"]
    value_columns = [
        "current_club_id",
        "market_value_in_eur",
        "loaded_timestamp",
        "source_file",
    ]
    precedence = [
        "loaded_timestamp",
        "market_value_in_eur",
        "current_club_id",
        "source_file",
    ]

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return latest_per_key(batch_df, VALUATION_KEY, precedence).select(
            *VALUATION_KEY, *value_columns
        )

    table = open_table(spark, target)
    materialize_incremental(deduplicate, valuations_df, table, VALUATION_KEY)
    return table.read()


def merge_with_new_column(
    spark: SparkSession,
    data_dir: Tables | str,
    target: str | None = None,
    contributions: bool = False,
) -> DataFrame:
    """Upsert appearance metrics, adding a `goal_contributions` column if `contributions` is set.

    Schema evolution does not rewrite existing files; the new column is null for existing rows until
    a later run updates them.
    """
    raw = raw_tables(spark, data_dir)
    staged_df = staging.stg_appearances(
        raw["raw_appearances"], raw["raw_clubs"], raw["raw_players"]
    )
    load_time_column = "appearance_loaded_timestamp"

    def build_metrics(batch_df: DataFrame) -> DataFrame:
        latest_df = get_latest_appearance_values(
            batch_df, "goals", "assists", "minutes_played", "loaded_timestamp"
        )
        latest_df = latest_df.withColumnRenamed("loaded_timestamp", load_time_column)
        goal_contributions = F.expr("coalesce(goals, 0) + coalesce(assists, 0)")
        return (
            latest_df.withColumn("goal_contributions", goal_contributions)
            if contributions
            else latest_df
        )

    table = open_table(spark, target)
    materialize_incremental(
        build_metrics, staged_df, table, APPEARANCE_KEY, target_time=load_time_column
    )
    return table.read()


def player_club_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each player's clubs from the dated valuations.

    Validity periods are contiguous. `valid_to` is exclusive, and null for the current period.
    Returning to a club starts a new `version`.
    """
    valuations_df = filter_not_null(
        scan_source(spark, data_dir, "raw_player_valuations"),
        ["date", "current_club_id"],
    )
    # Deduplicating to one row per player and day bounds the size of each window partition.
    daily_df = latest_per_key(
        valuations_df, VALUATION_KEY, ["loaded_timestamp", "current_club_id"]
    )
    player_window = Window.partitionBy("player_id")
    date_window = player_window.orderBy("date")
    period_starts_df = daily_df.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "day_count": F.count("*").over(player_window),
            "previous_club_id": F.lag("current_club_id").over(date_window),
        }
    ).where("previous_club_id IS DISTINCT FROM current_club_id")
    valid_to = F.lead("date").over(date_window)
    next_day_no = F.coalesce(F.lead("day_no").over(date_window), F.col("day_count") + 1)
    history_df = period_starts_df.select(
        "player_id",
        F.row_number().over(date_window).cast("long").alias("version"),
        F.col("current_club_id").alias("club_id"),
        F.col("date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_day_no - F.col("day_no")).alias("observations"),
    )
    return materialize_table(history_df, target, "Each player's clubs over time.")
