"""Test that bucketed lookups sharing one shuffle return the same rows as plain lookup joins."""

from tests.support import (
    assert_matches_sql,
    final_plan,
    collect_sorted_rows,
    stages_run,
)
from touchline.operators import cells
from touchline.operators.joins import lookup
from touchline.plans.warehouse import Warehouse
from touchline.session import SUBSET_KEY_JOIN_SETTINGS, session_settings


def test_splits_skewed_bucket_and_handles_null_unmatched_and_duplicate_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "SMALL_TASK_ROWS", 100)
    fact_df = spark.range(1_000).selectExpr(
        "id",
        "if(id < 900, NULL, id % 2) club",
        "nullif(id % 7, 0) a",
        "nullif(id % 5, 0) b",
    )
    dim_a_df = spark.range(8).selectExpr("nullif(id % 6, 0) AS a", "id AS x")
    dim_b_df = spark.range(6).selectExpr("nullif(id % 4, 0) AS b", "id AS y")
    with stages_run(spark), session_settings(spark, SUBSET_KEY_JOIN_SETTINGS):
        bucketed = cells.BucketedLookup(
            fact_df, ["a", "b"], near=["club"], apart=["id"]
        )
        actual_df = bucketed.lookup(
            bucketed.lookup(bucketed.gather(bucketed.rows), dim_a_df, "a"),
            dim_b_df,
            "b",
            "inner",
        )
        assert final_plan(actual_df).count("Exchange hashpartitioning(_cell") == 3
    expected_df = lookup(lookup(fact_df, dim_a_df, "a"), dim_b_df, "b", "inner")
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert max(collect_sorted_rows(bucketed.rows.groupBy("_cell").count(), "count")) < (
        150,
    )


def test_bucketed_lookup_enriches_edge_case_appearances(spark, odd_dir):
    with stages_run(spark):
        stored_df = Warehouse(spark, odd_dir).publish("int_player_appearances")
    assert_matches_sql(stored_df, odd_dir, "int_player_appearances")
