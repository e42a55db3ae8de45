"""Find duplicate hashes while shuffling only four bytes per hash.

Executor-side code is defined in nested functions, so executors do not need to import this package.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import quoted

# With a billion distinct keys, about 1 in 4,000 has a hash collision.
HASH_BITS = 42
# The number of hashes that a task buffers and sorts at a time.
RUN_LENGTH = 2**21


def with_hash(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `_hash` of `columns`, truncated to `HASH_BITS` bits. Rare collisions are possible."""
    full_hash = F.xxhash64(*map(quoted, columns))
    return rows.withColumn("_hash", F.shiftrightunsigned(full_hash, 64 - HASH_BITS))


def find_duplicate_hashes(hashed_df: DataFrame) -> DataFrame:
    """Return each `_hash` that occurs more than once in the output of `with_hash`.

    One row per hash would triple the shuffle size. Instead, hashes with the same `high` bits are
    packed into one array of their low 32 bits, with at most two copies of each hash per array.
    """
    flush_threshold = RUN_LENGTH

    def pack_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        hashes = hashes.repeat(counts.clip(max=2))
        high_bits, offsets = np.unique(hashes >> 32, return_index=True)
        low_bits = pa.ListArray.from_arrays(
            [*offsets, len(hashes)], hashes.astype(np.int32)
        )
        return pa.record_batch({"high": high_bits, "lows": low_bits})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch["_hash"].to_numpy())
            size += len(batch)
            if size >= flush_threshold:
                yield pack_hashes(buffer)
                buffer, size = [], 0
        if size:
            yield pack_hashes(buffer)

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        low_bits = group["lows"].combine_chunks().flatten().to_numpy().view(np.uint32)
        low_bits, counts = np.unique(low_bits, return_counts=True)
        high_bits = group["high"][0].as_py()
        return pa.table(
            {"_hash": low_bits[counts > 1].astype(np.int64) + (high_bits << 32)}
        )

    packed_df = hashed_df.select("_hash").mapInArrow(
        pack_partition, "high bigint, lows array<int>"
    )
    return packed_df.groupBy("high").applyInArrow(find_group_duplicates, "_hash bigint")
