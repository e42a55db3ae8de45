"""Freshness checks for detecting stale sources."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_TIME
from touchline.frames import timestamp_ntz_literal, union_all
from touchline.sources.raw import RawTables, Tables
from touchline.storage.table import materialize_table

# Clubs and competitions rarely change, so they are not monitored.
MONITORED_SOURCES = (
    "raw_appearances",
    "raw_games",
    "raw_players",
    "raw_transfers",
    "raw_player_valuations",
)
WARN_AFTER = timedelta(days=28)

_MICROSECOND = timedelta(microseconds=1)


def check_freshness(
    sources: Tables,
    as_of: datetime,
    warn_after: timedelta,
    error_after: timedelta | None = None,
) -> DataFrame:
    """Return each source's latest load time, age and status at `as_of`. Empty sources are always stale."""
    latest_loads = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.max("loaded_timestamp").alias("max_loaded_at"),
        )
        for name, df in sources.items()
    )
    age_seconds = (
        f"cast({timestamp_ntz_literal(as_of)} - max_loaded_at AS decimal(20,6))"
    )

    def is_older_than(threshold: timedelta):
        return F.expr(
            f"max_loaded_at IS NULL OR {age_seconds} * 1000000 > {threshold // _MICROSECOND}"
        )

    status = F.when(is_older_than(warn_after), "warn").otherwise("pass")
    if error_after is not None:
        status = F.when(is_older_than(error_after), "error").otherwise(status)
    return latest_loads.withColumns(
        {"age_seconds": F.expr(f"bigint(floor({age_seconds}))"), "status": status}
    )


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_TIME,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta | None = None,
) -> DataFrame:
    """Report the age of each monitored source's latest load and flag stale sources.

    A source is stale if that age is strictly above the threshold, or if it is empty.
    """
    raw = RawTables(spark, data_dir)
    report = check_freshness(
        {name: raw[name] for name in MONITORED_SOURCES}, as_of, warn_after, error_after
    )
    return materialize_table(report, target, f"Source freshness as of {as_of}.")
