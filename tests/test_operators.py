"""Test relational operators, including on skewed data where one key has a third of the rows."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    final_plan,
    collect_sorted_rows,
    shuffled_bytes,
    stages_run,
    make_incompressible_rows,
)
from touchline.frames import local_frame
from touchline.operators import joins, merge, ordered
from touchline.operators.asof import as_of_join
from touchline.operators.dedupe import latest_per_key
from touchline.operators.frequencies import find_duplicate_candidates, value_counts
from touchline.session import session_settings

T1, T2, T3 = (datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_semi_join_does_not_duplicate_rows_or_match_nulls(spark):
    child_df = local_frame(spark, [(1,), (1,), (2,), (None,)], "key int")
    parent_df = local_frame(spark, [(1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(
        joins.semi_join_parent(child_df, "key", parent_df, "id")
    ) == [(1,), (1,)]
    assert collect_sorted_rows(
        joins.join_null_safe(child_df, parent_df, {"key": "id"}, "left_anti")
    ) == [(2,)]


def test_role_playing_dimension_is_joined_for_each_role(spark):
    transfers_df = local_frame(spark, [(1, 2), (3, 1)], "from_id int, to_id int")
    clubs_df = local_frame(spark, [(1, "A"), (2, "B")], "id int, name string")
    joined_df = joins.join_role_playing_dimension(
        transfers_df, clubs_df, "id", ["from", "to"]
    )
    assert collect_sorted_rows(joined_df, "from_name", "to_name") == [
        (None, "A"),
        ("A", "B"),
    ]


def test_lookup_uses_skew_join_even_when_grouped_by_join_key(spark, skewed):
    low_skew_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined_df = joins.lookup(
            skewed, spark.range(100).selectExpr("id AS key", "id AS label"), "key"
        )
        assert "skew=true" in final_plan(joined_df.groupBy("key").sum("id", "label"))


def test_latest_per_key_deduplicates_before_shuffle(skewed):
    plan = final_plan(latest_per_key(skewed, ["key"], ["id"]))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Window " in after_shuffle


@pytest.mark.parametrize("slice_rows", [2, 40])
def test_sliced_window_measures_match_native_window_functions(spark, slice_rows):
    choice = Random(slice_rows).choice
    amounts = [None, -1, 0, 5]
    df = local_frame(
        spark,
        [
            (choice([1, 1, 1, 2, None, n]), choice(range(9)), n, choice(amounts))
            for n in range(200)
        ],
        "key bigint, day int, id bigint, x bigint",
    )
    measures = {
        "number": ordered.RowNumber(),
        "so_far": ordered.RunningSum("x"),
        "total": ordered.PartitionSum("x"),
        "previous": ordered.Lag("x"),
        "known": ordered.LastNonNull("x"),
        "last_rows": ordered.RollingRowSum("x", 12),
        "last_days": ordered.RollingDaySum("x", "day", 3),
    }
    window = Window.partitionBy("key").orderBy("day", "id")
    amount = F.coalesce("x", F.lit(0))
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
        F.lag("x").over(window),
        F.last("x", ignorenulls=True).over(window),
        F.sum(amount).over(window.rowsBetween(-11, 0)),
        F.sum(amount).over(window.orderBy("day").rangeBetween(-2, 0)),
    )
    with session_settings(spark, {ordered.MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        assert collect_sorted_rows(
            ordered.compute_window_measures(df, ["key"], ["day", "id"], measures)
        ) == collect_sorted_rows(expected_df)


def test_hot_key_is_split_into_small_slices(spark, skewed):
    with session_settings(spark, {ordered.MIN_SLICE_ROWS_SETTING: "1000"}):
        boundaries = ordered.find_slice_boundaries(["key"], ["id"], skewed)
        sliced_df = ordered.assign_slices(skewed, ["key"], ["id"], *boundaries)
    assert (
        sliced_df.groupBy("key", ordered.SLICE).count().agg(F.max("count")).first()[0]
        < 5_000
    )


def test_as_of_join_never_matches_future_rows(spark):
    events_df = local_frame(
        spark,
        [
            (1, 4, "a"),
            (1, 5, "b"),
            (1, 9, "c"),
            (1, None, "d"),
            (2, 9, "e"),
        ],
        "k int, t int, id string",
    )
    history_df = local_frame(
        spark, [(1, 5, 50), (1, 8, None), (1, 10, 100)], "k int, since int, v int"
    )
    assert collect_sorted_rows(
        as_of_join(events_df, history_df, ["k"], "t", "since", "id"), "id", "since", "v"
    ) == [
        ("a", None, None),
        ("b", 5, 50),
        ("c", 8, None),
        ("d", None, None),
        ("e", None, None),
    ]


def test_high_water_mark_is_exclusive_and_supports_lookback(spark):
    schema = "key int, loaded timestamp_ntz"
    source_df = local_frame(spark, [(1, T3), (3, T2), (5, T1)], schema)
    stored_df = local_frame(spark, [(1, T1), (2, T2)], schema)

    def collect_new_keys(target_df, **options):
        return collect_sorted_rows(
            merge.filter_after_high_water_mark(
                source_df, target_df, "loaded", "loaded", **options
            ),
            "key",
        )

    assert collect_new_keys(stored_df) == [(1,)]
    assert collect_new_keys(stored_df, lookback=timedelta(days=1)) == [(1,), (3,)]
    assert collect_new_keys(stored_df.limit(0)) == [(1,), (3,), (5,)]


def test_changed_rows_compares_nulls_as_equal(spark):
    old_df = local_frame(spark, [(1, None), (2, None), (3, 3)], "key int, x int")
    new_df = local_frame(spark, [(1, None), (2, 2), (4, 4)], "key int, x int")
    changes = collect_sorted_rows(
        merge.changed_rows(old_df, new_df, ["key"]), "key", "change_type"
    )
    assert changes == [(2, "update"), (3, "delete"), (4, "insert")]


def test_value_counts_separates_tables_and_handles_special_characters_in_column_names(
    spark,
):
    first_df = local_frame(spark, [(1, "1"), (1, None)], "`a.b` int, `it's` string")
    second_df = local_frame(spark, [(1,)], "`a.b` int")
    assert collect_sorted_rows(
        value_counts({"first": first_df, "second": second_df})
    ) == [
        ("first", "a.b", "1", 2),
        ("first", "it's", None, 1),
        ("first", "it's", "1", 1),
        ("second", "a.b", "1", 1),
    ]


def test_duplicate_candidates_include_every_occurrence(spark):
    df = local_frame(
        spark,
        [(1, None), (1, None), (2, 2), (None, None), (None, None)],
        "a int, b int",
    )
    assert (
        collect_sorted_rows(find_duplicate_candidates(df, ["a", "b"]))
        == [(None, None)] * 2 + [(1, None)] * 2
    )


def test_duplicate_detection_shuffles_only_hashes_of_unique_rows(spark):
    df = make_incompressible_rows(spark, 20_000).union(
        make_incompressible_rows(spark, 3)
    )
    with stages_run(spark) as stages:
        candidates = collect_sorted_rows(find_duplicate_candidates(df, df.columns))
    assert [key for key, _ in candidates] == [0, 0, 1, 1, 2, 2]
    assert shuffled_bytes(stages) < 20_000 * 32
