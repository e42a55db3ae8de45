"""Skew-tolerant lookups and existence checks.

Spark broadcasts a side that is under the broadcast threshold and shuffles otherwise, and adaptive
query execution (AQE) then splits skewed partitions. However, AQE does not split them if the join
shares its partitioning with an adjacent aggregate or window, which leaves the hot key in a single
task. These joins therefore use null-safe equality (`<=>`), whose partitioning no other operator can
reuse, and filter out null keys beforehand where nulls must not match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted
from touchline.operators.projection import filter_not_null, project_rename
from touchline.session import fits_broadcast_threshold

# Columns with the same name on both sides, or a mapping from left to right names.
JoinKey = str | Sequence[str] | Mapping[str, str]

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def _normalize_join_keys(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {on: on} if isinstance(on, str) else {name: name for name in on}


def join_null_safe(
    left: DataFrame, right: DataFrame, on: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the key columns from the left side."""
    key_mapping = _normalize_join_keys(on)
    aliases = {name: f"_right_{i}" for i, name in enumerate(key_mapping.values())}
    condition = " AND ".join(
        f"{quoted(left_key)} <=> {aliases[right_key]}"
        for left_key, right_key in key_mapping.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Add the columns of the matching row in `lookup_df`. Null keys never match."""
    return join_null_safe(
        df, filter_not_null(lookup_df, list(_normalize_join_keys(on).values())), on, how
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys_df` and definite non-matches, without shuffling it.

    The keys are broadcast as a Bloom filter of bounded size, so an exact join only has to shuffle
    the possible matches. Key columns must have the same names and types on both sides; nulls
    compare equal.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys_df.columns))})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (40, 46, 52)
    )
    word_index = named_exprs(_word=f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bloom_filter = keys_df.groupBy(*word_index).agg(
        *named_exprs(_bits=f"bit_or({mask_sql})")
    )
    probed = df.select("*", *word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"(({mask_sql}) & ~nvl(_bits, 0)) = 0")
    return tuple(
        probed.where(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to the materialized `keys_df`, using a Bloom filter to reduce the shuffle."""
    candidates, _ = split_by_bloom_filter(df, keys_df)
    return join_null_safe(candidates, keys_df, keys_df.columns, "left_semi")


def semi_join_parent(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Keep rows whose `foreign_key` exists in `parent`. Duplicate parent keys cause no fan-out."""
    return lookup(df, parent.select(parent_key), {foreign_key: parent_key}, "left_semi")


def drop_orphans(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Filter like `semi_join_parent`, optimized for many rows per key and few orphans.

    The distinct keys are looked up first, so only rows that may be orphans are shuffled.
    """
    if fits_broadcast_threshold(parent):
        return semi_join_parent(df, foreign_key, parent, parent_key)
    distinct_keys = df.select(foreign_key).distinct()
    orphan_keys = lookup(
        distinct_keys, parent.select(parent_key), {foreign_key: parent_key}, "left_anti"
    )
    orphan_candidates, valid_df = split_by_bloom_filter(df, orphan_keys)
    return semi_join_parent(
        orphan_candidates, foreign_key, parent, parent_key
    ).unionByName(valid_df)


def keep_valid_references(
    df: DataFrame, references: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Keep rows where every foreign key in `references` exists in its `(parent, parent_key)`."""
    for foreign_key, (parent, parent_key) in references.items():
        df = semi_join_parent(df, foreign_key, parent, parent_key)
    return df


def flag_existing(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str, flag_col: str
) -> DataFrame:
    """Set `flag_col` to whether `foreign_key` exists in `parent`. Parent keys must be unique."""
    flagged_keys = parent.selectExpr(quoted(parent_key), f"true AS {quoted(flag_col)}")
    return lookup(df, flagged_keys, {foreign_key: parent_key}).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def join_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each dimension on its join key. Unmatched fact rows are kept with nulls."""
    for join_key, dimension in dimensions.items():
        fact = lookup(fact, dimension, join_key)
    return fact


def join_role_playing_dimension(
    fact: DataFrame, dimension: DataFrame, join_key: str, roles: Sequence[str]
) -> DataFrame:
    """Left-join a dimension once per role on `<role>_<join_key>`, prefixing its columns by role."""
    for role in roles:
        prefixed = project_rename(
            dimension, {name: f"{role}_{name}" for name in dimension.columns}
        )
        fact = lookup(fact, prefixed, f"{role}_{join_key}")
    return fact


def join_matched(
    parent: DataFrame, child: DataFrame, on: str, required: str
) -> DataFrame:
    """Inner-join `child` to `parent`, dropping child rows where `on` or `required` is null."""
    return lookup(filter_not_null(child, [on, required]), parent, on, "inner")


def join_calendar(fact: DataFrame, calendar: DataFrame, date_key: str) -> DataFrame:
    """Left-join the calendar by date key. It has only one row per day, so it is broadcast."""
    return lookup(fact, F.broadcast(calendar), {date_key: "date_key"})
