"""Spark session setup for the CLI. Every job also accepts a caller-provided session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column operation dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-task limits on input bytes and shuffled rows, for tasks that hold all their rows in memory.
SMALL_TASK_BYTES = 16 * 2**20
SMALL_TASK_ROWS = 1_000_000

# Lets Spark reuse bucketing or partitioning by block when block is only one of the join keys.
SUBSET_KEY_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so the task count scales with `rows`.

    Hashed or sorted rows take roughly 15 times as much space as they do in Parquet.
    """
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4
        * SMALL_TASK_BYTES,
    }
    overrides = {
        key: min(limit, _parse_byte_size(spark.conf.get(key)))
        for key, limit in byte_limits.items()
    }
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    overrides[_INITIAL_PARTITIONS_SETTING] = max(
        int(num_partitions), rows // SMALL_TASK_ROWS
    )
    return session_settings(
        spark, {key: str(value) for key, value in overrides.items()}
    )


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the total size of the inputs to `rows` is within the broadcast threshold.

    For inputs this small, an extra pass costs more than the shuffle it would avoid.
    """
    threshold = _parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    # `inputFiles` would miss a streaming micro-batch, whose size is only available from the plan.
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        <= threshold
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast `rows` in a join, based on its size estimate."""
    threshold = _parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
