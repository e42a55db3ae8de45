"""Source load monitoring: load times, volumes, late-arriving data and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.models.versions import APPEARANCE_KEY
from touchline.operators.frequencies import find_duplicate_candidates
from touchline.operators.ordered import Lag, compute_window_measures
from touchline.sources.raw import RAW_COLUMNS, RawTables, scan_source
from touchline.storage.scratch import materialize

# The event date column of each event table.
EVENT_DATE_COLUMNS = {
    "raw_appearances": "date",
    "raw_games": "date",
    "raw_transfers": "transfer_date",
    "raw_player_valuations": "date",
}


def source_load_history(
    spark: SparkSession, data_dir: str, late_after_days: int = 31
) -> DataFrame:
    """Report row count, days since the previous load and late arrivals for each event table load.

    Freshness checks only cover the latest load. This history reveals missed and low-volume loads,
    and how much lateness a job needs to tolerate.
    """
    raw = RawTables(spark, data_dir)
    delays = union_all(
        raw[table].selectExpr(
            f"'{table}' AS table_name",
            "loaded_timestamp",
            f"datediff(loaded_timestamp, {date_col}) AS delay",
        )
        for table, date_col in EVENT_DATE_COLUMNS.items()
    )
    metrics = named_exprs(
        row_count="count(*)",
        late_rows=f"count_if(delay > {late_after_days})",
        max_delay_days="bigint(max(delay))",
    )
    loads = materialize(delays.groupBy("table_name", "loaded_timestamp").agg(*metrics))
    lag_measures = {"last_load": Lag("loaded_timestamp"), "last_rows": Lag("row_count")}
    return compute_window_measures(
        loads, ["table_name"], ["loaded_timestamp"], lag_measures
    ).selectExpr(
        *loads.columns,
        "bigint(datediff(loaded_timestamp, last_load)) AS days_since_previous",
        "row_count / last_rows AS size_ratio",
    )


def appearance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each appearance column changed by a later load.

    The models keep only the latest version, so this is the audit trail for changed published totals.
    """
    appearances = scan_source(spark, data_dir, "raw_appearances").dropna(
        subset=APPEARANCE_KEY
    )
    columns = [
        name for name in RAW_COLUMNS["raw_appearances"] if name not in APPEARANCE_KEY
    ]
    versions = materialize(
        find_duplicate_candidates(appearances, APPEARANCE_KEY).distinct()
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in columns
    )
    return (
        compute_window_measures(
            versions,
            APPEARANCE_KEY,
            ["loaded_timestamp"],
            {"old": Lag(F.struct(*columns))},
        )
        .where("old IS NOT NULL")
        .selectExpr(
            *APPEARANCE_KEY,
            "loaded_timestamp",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )
