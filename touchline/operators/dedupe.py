"""Deduplication and top-N selection within groups.

Spark also applies a rank limit on the map side, so each task shuffles at most `limit` rows per
group, regardless of how many duplicates the group has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted
from touchline.operators.hashes import find_duplicate_hashes, with_hash
from touchline.operators.joins import split_by_bloom_filter
from touchline.session import fits_broadcast_threshold


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")
    return top_rows.withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`. Null is a regular key value."""
    return top_n_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last."""
    return first_per_key(df, key_cols, [F.desc(name) for name in order_by])


def deduplicate_mostly_unique(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimized for data with few duplicate keys.

    For most rows with a unique key, only the key hash is shuffled.
    """
    if fits_broadcast_threshold(df):
        return latest_per_key(df, key_cols, order_by)
    hashed_df = with_hash(df, key_cols)
    candidates, unique_df = (
        part.drop("_hash")
        for part in split_by_bloom_filter(hashed_df, find_duplicate_hashes(hashed_df))
    )
    return latest_per_key(candidates, key_cols, order_by).unionByName(unique_df)


def latest_values_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's `columns` at its highest non-null `version_col`. Tied rows must be equal.

    For numeric and date columns this runs as a hash aggregate, avoiding the two sorts of
    `latest_per_key`. For string columns it does not, and is slower than `latest_per_key`.
    """
    latest_exprs = {
        name: f"max_by({quoted(name)}, {quoted(version_col)})" for name in columns
    }
    return df.groupBy(*key_cols).agg(*named_exprs(**latest_exprs))
