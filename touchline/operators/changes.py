"""Count changes between two mostly identical versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted, union_all
from touchline.operators.frequencies import find_duplicate_candidates
from touchline.operators.joins import split_by_bloom_filter
from touchline.operators.merge import compare_by_key, row_hash_sql
from touchline.storage.scratch import materialize


def count_changes(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str], batch_col: str
) -> DataFrame:
    """Return the `key_count` for each `change_type` reported by `compare_by_key`.

    Row hashes are first summed into a checksum per `batch_col` value. Keys that occur only in
    batches with matching checksums are unchanged, so they skip the comparison and are counted on
    one side. Any batch column gives the same result, but one that clusters changes, such as the
    load time, leaves the fewest keys to compare.
    """
    key_hash = F.xxhash64(*map(quoted, key_cols)).alias("_key_hash")
    changed_batches = materialize(_find_changed_batches(old_df, new_df, batch_col))
    affected_hashes = union_all(
        split_by_bloom_filter(df, changed_batches)[0].select(key_hash)
        for df in (old_df, new_df)
    )
    candidate_hashes = materialize(affected_hashes)
    old_candidates, _ = split_by_bloom_filter(
        old_df.select("*", key_hash), candidate_hashes
    )
    new_candidates, unchanged = split_by_bloom_filter(
        new_df.select("*", key_hash), candidate_hashes
    )

    diff = compare_by_key(old_candidates, new_candidates.drop("_key_hash"), key_cols)
    duplicate_groups = find_duplicate_candidates(
        unchanged.select(*key_cols), key_cols
    ).groupBy(*key_cols)
    duplicate_counts = duplicate_groups.agg(*named_exprs(_surplus="count(*) - 1"))
    partial_counts = [
        diff.selectExpr("change_type", "1L AS keys"),
        unchanged.selectExpr("'none' AS change_type", "1L AS keys"),
        duplicate_counts.selectExpr("'none' AS change_type", "-_surplus AS keys"),
    ]
    return (
        union_all(partial_counts)
        .groupBy("change_type")
        .agg(*named_exprs(key_count="sum(keys)"))
    )


def _find_changed_batches(
    old_df: DataFrame, new_df: DataFrame, batch_col: str
) -> DataFrame:
    row_hashes = union_all(
        df.selectExpr(quoted(batch_col), f"{row_hash_sql(new_df.columns)} AS {side}")
        for side, df in {"_old": old_df, "_new": new_df}.items()
    )
    comparison = row_hashes.groupBy(quoted(batch_col)).agg(
        *named_exprs(_equal="sum(_old) <=> sum(_new)")
    )
    return comparison.where("NOT _equal").drop("_equal")
