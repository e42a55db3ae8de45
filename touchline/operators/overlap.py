"""Frequent pair mining: members that co-occur in the same group on many occasions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.operators.dedupe import top_n_per_group
from touchline.operators.joins import join_null_safe
from touchline.storage.scratch import materialize

# Up to this group size, enumerating all pairs is the cheapest approach.
SMALL_GROUP_THRESHOLD = 32

_GROUP_KEY = ["occasion", "group"]


def find_frequent_pairs(
    memberships: DataFrame,
    min_support: int,
    max_small_size: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return exactly the pairs `a` < `b` that share a `group` on at least `min_support` occasions.

    `memberships` has the non-null columns `occasion`, `group` and `member`, and may contain
    duplicates. Members below the minimum support are pruned first. Pairs in small groups are then
    enumerated directly. Large groups are checked only for candidate pairs: those that co-occur in
    a small group or pass the prefix filter.
    """
    df = materialize(_deduplicate_memberships(memberships))
    frequent_members = df.groupBy("member").count().where(f"count >= {min_support}")
    df = join_null_safe(df, frequent_members, "member", "left_semi")
    large_groups = materialize(
        df.groupBy(*_GROUP_KEY).count().where(f"count > {max_small_size}")
    )
    if large_groups.isEmpty():
        return _filter_by_min_support(_count_small_group_cooccurrences(df), min_support)

    large_df = materialize(join_null_safe(df, large_groups, _GROUP_KEY))
    small_counts = materialize(
        _count_small_group_cooccurrences(
            join_null_safe(df, large_groups, _GROUP_KEY, "left_anti")
        )
    )
    candidates = union_all(
        [
            small_counts.select("a", "b"),
            _prefix_filter_candidates(large_df, min_support),
        ]
    )
    pair_counts = union_all(
        [
            small_counts,
            _count_large_group_cooccurrences(candidates.distinct(), large_df),
        ]
    )
    return _filter_by_min_support(pair_counts, min_support)


def _deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships. `twice` flags members in multiple groups on the same occasion."""
    df = memberships.select(*_GROUP_KEY, "member").distinct()
    multi_group = (
        df.groupBy("occasion", "member")
        .agg(*named_exprs(twice="count(*) > 1"))
        .where("twice")
    )
    return join_null_safe(df, multi_group, ["occasion", "member"], "left")


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    """Count co-occurrences per pair, separating the occasions that could be double-counted."""
    ambiguous_occasion = named_exprs(doubtful="if(a_twice AND b_twice, occasion, NULL)")
    return pairs.groupBy("a", "b", *ambiguous_occasion).agg(
        *named_exprs(meetings="count(*)")
    )


def _filter_by_min_support(counts: DataFrame, min_support: int) -> DataFrame:
    support = named_exprs(
        shared="sum(if(doubtful IS NULL, meetings, 0)) + count(DISTINCT doubtful)"
    )
    return (
        counts.groupBy("a", "b")
        .agg(*support)
        .where(f"shared >= {min_support}")
        .drop("shared")
    )


def _count_small_group_cooccurrences(memberships: DataFrame) -> DataFrame:
    member_lists = memberships.groupBy(*_GROUP_KEY).agg(
        *named_exprs(roster="sort_array(collect_list(struct(member, twice)))")
    )
    pairs = member_lists.selectExpr(
        "*", "posexplode(roster) AS (place, first)"
    ).selectExpr(
        "occasion",
        "first.member AS a",
        "first.twice AS a_twice",
        "inline(slice(roster, place + 2, size(roster))) AS (b, b_twice)",
    )
    return _count_cooccurrences(pairs)


def _prefix_filter_candidates(memberships: DataFrame, min_support: int) -> DataFrame:
    """Use prefix filtering to find candidates among members that co-occur only in large groups.

    With groups ordered by size, two members that share k groups also share one that is among
    neither member's k - 1 largest. Those groups can therefore be skipped when generating pairs.
    """
    largest = top_n_per_group(
        memberships, ["member"], [F.desc("count"), *_GROUP_KEY], min_support - 1
    )
    prefix = join_null_safe(memberships, largest, [*_GROUP_KEY, "member"], "left_anti")
    left_df, right_df = (
        prefix.selectExpr(*_GROUP_KEY, f"member AS {side}") for side in "ab"
    )
    return join_null_safe(left_df, right_df, _GROUP_KEY).where("a < b").select("a", "b")


def _count_large_group_cooccurrences(
    pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count each pair's shared large groups, joining first on the member with fewer groups."""
    group_counts = memberships.groupBy("member").agg(*named_exprs(crowds="count(*)"))
    for side in "ab":
        pairs = join_null_safe(pairs, group_counts.toDF(side, f"{side}_crowds"), side)
    df = pairs.select(
        *named_exprs(
            a="if(a_crowds < b_crowds, a, b)", b="if(a_crowds < b_crowds, b, a)"
        )
    )
    for side, extra_join_keys in (("a", []), ("b", _GROUP_KEY)):
        side_df = memberships.selectExpr(
            *_GROUP_KEY, f"member AS {side}", f"twice AS {side}_twice"
        )
        df = join_null_safe(df, side_df, [side, *extra_join_keys])
    return _count_cooccurrences(
        df.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    )
