"""Streaming deduplication of resent and corrected rows.

Both operators are streaming aggregations for update output mode, so duplicates are combined before
the shuffle and a batch accesses only the state for its own keys, however long the history is. Rows
are stamped with `current_timestamp`, which in a stream is the batch timestamp, even on replay.
There is no watermark, because a new version may arrive at any time after the first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs


def _pack_with_arrival_time(
    stream: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    payload = [name for name in stream.columns if name not in (*key, version)]
    return stream.select(
        *key,
        F.struct(version, *payload).alias("row"),
        F.current_timestamp().alias("arrived"),
    )


def get_first_versions(
    stream: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Emit the row with the lowest `version` once per key. Batches must arrive in version order.

    `dropDuplicates` would keep an arbitrary version when several arrive in the same batch.
    """
    return (
        _pack_with_arrival_time(stream, key, version)
        .groupBy(*key)
        .agg(*named_exprs(row="min(row)", first_arrived="min(arrived)"))
        .where("first_arrived = current_timestamp()")
        .select(*key, "row.*")
    )


def get_latest_version_changes(
    stream: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Emit each key's new latest row with `sign` 1, and retract the row it replaces with -1.

    Rows may arrive in any order. A key's state holds one entry per delivery of that key.
    """
    changelog_expr = "stack(2, 1, latest, -1, replaced) AS (sign, row)"
    return (
        _pack_with_arrival_time(stream, key, version)
        .groupBy(*key)
        .agg(*named_exprs(seen="collect_set(struct(row, arrived))"))
        .selectExpr(
            *key,
            "array_max(seen.row) AS latest",
            "array_max(filter(seen, each -> each.arrived != current_timestamp()).row) AS replaced",
        )
        .where("latest IS DISTINCT FROM replaced")
        .selectExpr(*key, changelog_expr)
        .where("row IS NOT NULL")
        .select(*key, "row.*", "sign")
    )
