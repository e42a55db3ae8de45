"""Bucketed joins against several large lookup tables with a single shuffle of the input.

Rows that are likely to share join keys are assigned to the same bucket (`_cell`). Each lookup
record is replicated once per bucket that references it, so all joins are co-partitioned. Shuffle
hash joins avoid sorting the input. The choice of buckets affects performance, but never the result.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import local_frame
from touchline.operators.joins import lookup
from touchline.operators.projection import filter_not_null
from touchline.session import SUBSET_KEY_JOIN_SETTINGS, SMALL_TASK_ROWS, fits_broadcast
from touchline.storage.scratch import materialize

# The number of buckets before skewed ones are split.
NUM_BUCKETS = 2**14


def should_bucket_joins(*tables: DataFrame) -> bool:
    """Return whether no table can be broadcast and the session lets joins share a shuffle."""
    conf = tables[0].sparkSession.conf
    can_share_shuffle = all(
        conf.get(name) == value for name, value in SUBSET_KEY_JOIN_SETTINGS.items()
    )
    return can_share_shuffle and not any(map(fits_broadcast, tables))


class BucketedLookup:
    """Bucket `rows` by a hash of the `near` columns, for lookups on each of the join `keys`.

    A bucket that is too large for one task is salted with a hash of the `apart` columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        near: Sequence[Column | str],
        apart: Sequence[str],
    ):
        spark = rows.sparkSession
        rows = rows.withColumn("_cell", F.pmod(F.hash(*near), NUM_BUCKETS))
        self.rows, self._uses = rows, _uses(rows, keys)
        bucket_sizes = (
            self._uses.groupBy("_cell").agg(F.sum("count") / len(keys)).collect()
        )
        tasks_per_bucket = {
            bucket: size / SMALL_TASK_ROWS for bucket, size in bucket_sizes
        }
        if skewed_buckets := [
            (bucket, ceil(count))
            for bucket, count in tasks_per_bucket.items()
            if count > 1
        ]:
            split_counts = F.broadcast(
                local_frame(spark, skewed_buckets, "_cell int, _parts int")
            )
            salt = F.pmod(F.hash(*apart), F.coalesce("_parts", F.lit(1)))
            rows = lookup(rows, split_counts, "_cell").withColumn(
                "_cell", F.col("_cell") + NUM_BUCKETS * salt
            )
            self.rows = rows.drop("_parts")
            self._uses = _uses(rows, keys)
        self._tasks = ceil(sum(tasks_per_bucket.values()))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition all or a subset of `self.rows` by bucket."""
        # A join would reshuffle inputs that have fewer partitions than the session default.
        if self._tasks <= int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return rows.repartition("_cell")
        return rows.repartition(self._tasks, "_cell")

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join `lookup_df` to `rows` already partitioned by `gather`, without reshuffling them."""
        bucket_keys = filter_not_null(self._uses.select("_cell", key), [key])
        build_side = self.gather(lookup(bucket_keys, lookup_df, key, "inner"))
        return rows.join(build_side.hint("shuffle_hash"), ["_cell", key], how)


def _uses(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per bucket and value of each join key, leaving the other key columns null."""
    grouping_sets = [["_cell", key] for key in keys]
    return materialize(
        rows.select("_cell", *keys).groupingSets(grouping_sets, "_cell", *keys).count()
    )
