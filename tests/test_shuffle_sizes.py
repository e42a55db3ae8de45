"""Test shuffle sizes when tables are too large to broadcast."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    shuffled_bytes,
    stages_run,
    make_incompressible_rows,
    write_synthetic_tables,
)
from touchline.frames import local_frame
from touchline.models.staging import stg_appearances
from touchline.operators.changes import count_changes
from touchline.plans.maintenance import incremental_player_appearances
from touchline.plans.trials import rebuild_changed_models
from touchline.plans.warehouse import Warehouse
from touchline.quality.declarations import keys
from touchline.quality.runner import count_failures
from touchline.quality.suite import check_stored_warehouse
from touchline.session import session_settings
from touchline.sources.raw import RawTables
from touchline.streaming.appearances import stream_upsert_appearances

NUM_ROWS = 20_000
# Lower bound on the bytes written by one shuffle of all rows.
TOTAL_ID_BYTES = NUM_ROWS * 128
# Simulate a large warehouse: clubs and competitions are broadcast, but players and games are not.
BROADCAST_CLUBS_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("league"), NUM_ROWS)


def test_appearances_are_shuffled_only_for_game_and_player_joins(spark, league, target):
    with stages_run(spark) as stages, session_settings(spark, BROADCAST_CLUBS_ONLY):
        stored_df = incremental_player_appearances(spark, league, target)
    assert_matches_sql(stored_df, league, "int_player_appearances")
    assert shuffled_bytes(stages) < 3 * TOTAL_ID_BYTES


def test_stream_upsert_limits_shuffle_and_staging_size(spark, league, target):
    broadcast_dimensions_only = {"spark.sql.autoBroadcastJoinThreshold": "500k"}
    with stages_run(spark) as stages, session_settings(
        spark, broadcast_dimensions_only
    ):
        stored_df = stream_upsert_appearances(spark, league, target, waves=1)
    assert_matches_sql(stored_df, league, "int_player_appearances")
    assert shuffled_bytes(stages) < TOTAL_ID_BYTES / 2
    staged_files = Path(target, "_backfill").rglob("*.parquet")
    assert 0 < sum(file.stat().st_size for file in staged_files) < 0.75 * TOTAL_ID_BYTES


def test_count_changes_skips_key_comparison_for_identical_loads(spark):
    old_df = make_incompressible_rows(spark, NUM_ROWS).selectExpr(
        "text", "key DIV 100 AS load", "0 AS x"
    )
    new_df = old_df.where("load > 0").selectExpr("text", "load", "int(load = 1) AS x")
    with stages_run(spark) as stages:
        counts = collect_sorted_rows(count_changes(old_df, new_df, ["text"], "load"))
    assert counts == [("delete", 100), ("none", NUM_ROWS - 200), ("update", 100)]
    assert shuffled_bytes(stages) < TOTAL_ID_BYTES / 2


def test_count_changes_compares_changed_keys_across_all_loads(spark):
    schema = "key string, load int, x int"
    common_rows = [("copied", 1, 0)] * 2 + [
        ("resent", 1, 0),
        ("withdrawn", 1, 0),
        (None, 1, 0),
    ]
    old_rows = [("withdrawn", 2, 0), ("moved", 2, 0), ("gone", None, 0), ("kept", 2, 0)]
    new_rows = [("resent", 3, 0), ("moved", 3, 0), ("new", None, 0), ("kept", 2, 0)]
    old_df, new_df = (
        local_frame(spark, common_rows + rows, schema) for rows in (old_rows, new_rows)
    )
    counts = collect_sorted_rows(count_changes(old_df, new_df, ["key"], "load"))
    assert counts == [("delete", 1), ("insert", 1), ("none", 3), ("update", 3)]


def test_staging_does_not_shuffle_appearances_of_known_players(spark, league):
    raw = RawTables(spark, league)
    missing_player_id_df = (
        raw["raw_appearances"].where("player_id = 1").drop("player_id")
    )
    appearances_df = raw["raw_appearances"].unionByName(
        missing_player_id_df, allowMissingColumns=True
    )
    duplicated_players_df = raw["raw_players"].union(raw["raw_players"])
    with stages_run(spark) as stages, session_settings(spark, BROADCAST_CLUBS_ONLY):
        staged_df = stg_appearances(
            appearances_df, raw["raw_clubs"], duplicated_players_df
        )
        assert_matches_sql(staged_df, league, "stg_appearances")
    assert shuffled_bytes(stages) < TOTAL_ID_BYTES / 4


def test_trial_rebuild_shuffles_appearances_at_most_twice(spark, league):
    production = Warehouse(spark, league)
    production.build()
    with stages_run(spark) as stages, session_settings(spark, BROADCAST_CLUBS_ONLY):
        report_df = rebuild_changed_models(
            spark, league, ["stg_appearances"], production
        )
    assert collect_sorted_rows(
        report_df.where("action = 'rebuilt'"), "production_rows", "trial_rows"
    ) == [
        (99, 99),
        (19_800, 19_800),
        (20_000, 20_000),
    ]
    assert shuffled_bytes(stages) < 3 * TOTAL_ID_BYTES


def test_production_and_trial_builds_each_shuffle_appearances_once(spark, league):
    production = Warehouse(spark, league)
    for warehouse in (production, Warehouse(spark, league, defer_to=production)):
        with stages_run(spark) as stages, session_settings(spark, BROADCAST_CLUBS_ONLY):
            stored_df = warehouse.publish("int_player_appearances")
        assert_matches_sql(stored_df, league, "int_player_appearances")
        assert shuffled_bytes(stages) < 1.5 * TOTAL_ID_BYTES


def test_performance_fact_is_not_reshuffled_after_aggregation(spark, league):
    warehouse = Warehouse(spark, league)
    warehouse.publish("int_player_appearances")
    with stages_run(spark) as stages:
        stored_df = warehouse.publish("fct_player_performance")
    assert_matches_sql(stored_df, league, "fct_player_performance")
    assert sum(stage.shuffleWriteBytes() > 0 for stage in stages) == 1


def test_uniqueness_check_uses_key_hashes(spark):
    nulls_df = local_frame(spark, [(None, None)] * 2, "key bigint, text string")
    tables = {
        "notes": make_incompressible_rows(spark, NUM_ROWS)
        .union(make_incompressible_rows(spark, 3))
        .union(nulls_df)
    }
    with stages_run(spark) as stages:
        failures = count_failures(spark, tables, keys("notes", "text", "key"))
    assert list(failures.values()) == [2, 3, 2, 3]
    assert shuffled_bytes(stages) < TOTAL_ID_BYTES / 2


def test_check_stored_warehouse_does_not_shuffle_keys(spark, league, target):
    with stages_run(spark) as stages:
        report_df = check_stored_warehouse(spark, league, target, ["source"])
    assert collect_sorted_rows(report_df.where("status = 'fail'")) == [
        ("raw_appearances", "appearance_id", "unique", 20_200, 200, "fail")
    ]
    assert shuffled_bytes(stages) < TOTAL_ID_BYTES / 2
