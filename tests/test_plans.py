"""Test the output of builds, merges and repairs, including failure recovery and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_tables import earlier_snapshot_rows
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    records,
    collect_sorted_rows,
    shuffled_bytes,
    stages_run,
    stop_once,
    make_incompressible_rows,
    write_tables,
)
from touchline.models.definitions import MODELS
from touchline.plans import builds, maintenance, repairs
from touchline.plans.incremental import materialize_incremental
from touchline.plans.master_history import player_master_history
from touchline.plans.migration import clone_tables, migrate_raw_tables, retire_namespace
from touchline.plans.refresh import refresh_from_landing
from touchline.plans.trials import diff_changed_models, rebuild_changed_models
from touchline.plans.warehouse import Warehouse
from touchline.reports.performance import compare_player_seasons
from touchline.sources.raw import RawTables, raw_tables_as_of
from touchline.storage.namespace import Namespace
from touchline.storage.table import Table

FACT = "fct_player_performance"
ENRICHED = "int_player_appearances"
NEW_YEAR = datetime(2025, 1, 1)


def test_rerun_completes_interrupted_build(spark, odd_dir, empty_dir, target):
    with stop_once(lambda table: table.path.endswith(FACT)), pytest.raises(
        SimulatedFailure
    ):
        builds.build_warehouse(spark, odd_dir, target)
    summary_df = builds.build_warehouse(spark, odd_dir, target, catalog="league")
    assert_matches_sql(summary_df, odd_dir, "build_warehouse")
    assert_matches_sql(spark.table("stg_games"), odd_dir, "stg_games")
    assert_matches_sql(spark.table(f"league_gold.{FACT}"), odd_dir, FACT)
    assert (
        spark.catalog.getTable("league_gold.dim_players").description
        == "One row per player."
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(f"league_gold.{FACT}")
    )

    comparison_df = compare_player_seasons(spark, empty_dir, warehouse=target)
    assert_matches_sql(comparison_df, odd_dir, "compare_player_seasons")
    stored_fact_df = builds.query_warehouse(
        spark.newSession(), empty_dir, f"FROM {FACT}", target
    )
    assert_matches_sql(stored_fact_df, odd_dir, FACT)


def test_published_models_are_queryable_from_new_session(spark, odd_dir, target):
    data_dictionary = builds.publish_warehouse_catalog(
        spark, odd_dir, target, catalog="all"
    ).toPandas()
    assert len(data_dictionary) == 230 and data_dictionary.model.nunique() == 18
    assert (
        data_dictionary.model_description.all()
        and data_dictionary.column_description.all()
    )
    warehouse = Warehouse(spark, odd_dir, target)
    new_session = spark.newSession()
    warehouse.attach()
    for name, model in MODELS.items():
        assert collect_sorted_rows(
            new_session.table(f"all_{model.layer}.{name}")
        ) == collect_sorted_rows(warehouse[name])


def test_view_includes_rows_loaded_after_build(spark, empty_dir, odd_dir, tmp_path):
    raw = Namespace(spark, str(tmp_path / "raw"))
    clone_tables(spark, RawTables(spark, empty_dir), raw.folder.path)
    builds.build_warehouse(spark, raw.folder.path, str(tmp_path / "live"))
    raw.table("raw_clubs").append(RawTables(spark, odd_dir)["raw_clubs"])
    clubs_df = spark.newSession().table("live_intermediate.int_clubs")
    assert_matches_sql(clubs_df, odd_dir, "stg_clubs")


def test_successive_runs_match_full_rebuild(spark, tmp_path, odd_dir, target):
    tables = earlier_snapshot_rows("raw_appearances", "raw_games")
    players = tables["raw_players"]
    clubs = tables["raw_clubs"]
    players[2]["name"], players[3]["player_id"] = "Earlier", 99
    clubs[1]["name"], clubs[3]["club_id"] = "Earlier", 77
    tables["raw_competitions"][2]["name"] = "Earlier"
    snapshot_dir = write_tables(tmp_path / "early", **tables)

    # Reverting to the earlier snapshot also removes previously loaded batches.
    for source_dir in (snapshot_dir, odd_dir, snapshot_dir):
        changes_df = builds.keep_warehouse_current(spark, source_dir, target)
        for name in (ENRICHED, FACT):
            assert_matches_sql(
                Warehouse(spark, source_dir, target).table(name).read(),
                source_dir,
                name,
            )
    assert all(
        all(counts)
        for counts in collect_sorted_rows(changes_df, "inserted", "updated", "deleted")
    )
    rerun_df = builds.keep_warehouse_current(spark, snapshot_dir, target)
    assert (
        collect_sorted_rows(rerun_df, "inserted", "updated", "deleted")
        == [(0, 0, 0)] * 2
    )


def test_master_history_distinguishes_updates_from_deletes(spark, tmp_path, target):
    jan, feb, mar, apr = (datetime(2024, month, 1) for month in (1, 2, 3, 4))
    loads = records(
        "loaded_timestamp player_id name",
        *[(jan, 1, "Ana"), (feb, 1, "Ana"), (mar, 1, "ana"), (apr, 1, "Ana")],
        *[(jan, 2, None), (mar, 2, None), (mar, 2, None), (feb, 3, "Bo")],
    )
    for run, cutoff in enumerate((feb, apr, apr)):
        loaded_rows = [row for row in loads if row["loaded_timestamp"] <= cutoff]
        source_dir = write_tables(tmp_path / str(run), player_master_loads=loaded_rows)
        history_df = player_master_history(spark, source_dir, target)
    assert collect_sorted_rows(
        history_df, "player_id", "version", "valid_from", "valid_to", "end_reason"
    ) == [
        (1, 1, jan, mar, "changed"),
        (1, 2, mar, apr, "changed"),
        (1, 3, apr, None, None),
        (2, 1, jan, feb, "removed"),
        (2, 2, mar, apr, "removed"),
        (3, 1, feb, mar, "removed"),
    ]


def test_schema_evolution_leaves_new_column_null_in_untouched_rows(
    spark, odd_dir, target
):
    snapshot = raw_tables_as_of(RawTables(spark, odd_dir), NEW_YEAR)
    maintenance.merge_with_new_column(spark, snapshot, target)
    stored_df = maintenance.merge_with_new_column(
        spark, odd_dir, target, contributions=True
    )
    flags_df = stored_df.selectExpr(
        "appearance_loaded_timestamp < '2025'", "goal_contributions IS NULL"
    )
    assert set(collect_sorted_rows(flags_df)) == {(True, True), (False, False)}


def test_quality_gate_preserves_previous_version_of_skipped_model(
    spark, odd_dir, empty_dir, target
):
    Warehouse(spark, empty_dir, target).publish(FACT)
    results = dict(
        collect_sorted_rows(
            builds.build_with_test_gates(spark, odd_dir, target), "node", "status"
        )
    )
    assert [
        results[name] for name in ("raw_appearances", FACT, "dim_competitions")
    ] == [
        "failed",
        "skipped",
        "passed",
    ]
    warehouse = Warehouse(spark, odd_dir, target)
    assert (
        warehouse.table(FACT).read().isEmpty()
        and not warehouse.table(ENRICHED).exists()
    )
    assert Table(spark, f"{target}/reports/run_results").read().count() == 25


def test_trial_build_writes_only_dependents_and_leaves_production_unchanged(
    spark, odd_dir, tmp_path
):
    production_dir = tmp_path / "production"
    trial_dir = tmp_path / "trial"
    Warehouse(spark, odd_dir, str(production_dir)).build()
    files_before = sorted(production_dir.rglob("*"))
    report_df = rebuild_changed_models(
        spark, odd_dir, ["int_clubs"], str(production_dir), str(trial_dir)
    )
    assert collect_sorted_rows(report_df.where("action = 'rebuilt'"), "model") == [
        ("dim_clubs",),
        ("int_clubs",),
    ]
    assert [path.relative_to(trial_dir) for path in trial_dir.glob("*/*")] == [
        Path("gold/dim_clubs")
    ]
    diff_df = diff_changed_models(
        spark, odd_dir, ["stg_appearances"], str(production_dir)
    )
    assert set(collect_sorted_rows(diff_df, "change_type")) == {("none",)}
    assert sorted(production_dir.rglob("*")) == files_before


def test_trial_build_rebuilds_all_models_when_production_is_missing(
    spark, odd_dir, target
):
    report_df = rebuild_changed_models(spark, odd_dir, ["int_clubs"], target)
    assert set(collect_sorted_rows(report_df, "action", "production_rows")) == {
        ("rebuilt", None)
    }


def test_incremental_run_recovers_from_failure_and_repair_backfills_gaps(
    spark, odd_dir, target
):
    snapshot = raw_tables_as_of(RawTables(spark, odd_dir), NEW_YEAR)
    maintenance.incremental_player_appearances(spark, snapshot, target)
    with stop_once(lambda table: True), pytest.raises(SimulatedFailure):
        maintenance.incremental_player_appearances(spark, odd_dir, target)
    recovered_rows, rerun_rows = (
        collect_sorted_rows(
            maintenance.incremental_player_appearances(spark, odd_dir, target)
        )
        for _ in range(2)
    )
    assert recovered_rows == rerun_rows

    assert not repairs.repair_warehouse_games(spark, odd_dir, target).isEmpty()
    assert_matches_sql(
        Warehouse(spark, odd_dir, target).table(ENRICHED).read(), odd_dir, ENRICHED
    )
    assert repairs.repair_warehouse_games(spark, odd_dir, target).isEmpty()


def test_full_refresh_overwrites_existing_rows(spark, small_dir, odd_dir, target):
    maintenance.incremental_player_appearances(spark, small_dir, target)
    stored_df = maintenance.incremental_player_appearances(
        spark, odd_dir, target, full_refresh=True
    )
    assert_matches_sql(stored_df, odd_dir, ENRICHED)


def test_merge_valuations_is_idempotent(spark, odd_dir, target):
    maintenance.merge_valuations(spark, odd_dir, target)
    rerun_df = maintenance.merge_valuations(spark, odd_dir, target)
    assert_matches_sql(rerun_df, odd_dir, "merge_valuations")


def test_updated_fact_matches_full_rebuild(spark, odd_dir, target):
    snapshot = raw_tables_as_of(
        RawTables(spark, odd_dir), NEW_YEAR, ["raw_appearances"]
    )
    Warehouse(spark, snapshot, target).build()
    Warehouse(spark, odd_dir, target).register("repaired")
    changes_df = repairs.performance_fact_changes(spark, odd_dir, target)
    assert_matches_sql(spark.newSession().table(f"repaired_gold.{FACT}"), odd_dir, FACT)
    assert set(collect_sorted_rows(changes_df, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_matches_sql(
        Warehouse(spark, odd_dir, target).table(FACT).read(), odd_dir, FACT
    )
    assert repairs.performance_fact_changes(spark, odd_dir, target).isEmpty()


def test_restarted_refresh_ingests_each_file_once(spark, odd_dir, target):
    with stop_once(lambda table: table.path.endswith(ENRICHED)), pytest.raises(
        SimulatedFailure
    ):
        refresh_from_landing(spark, odd_dir, target=target)
    fact_df = refresh_from_landing(
        spark, odd_dir, target=target, loaded_at=datetime(2026, 8, 1)
    )
    assert_matches_sql(fact_df, odd_dir, "refresh_from_landing")
    before, after = (RawTables(spark, path) for path in (odd_dir, f"{target}/raw"))
    assert (
        after["raw_player_valuations"].count()
        == before["raw_player_valuations"].count() + 3
    )


def test_migration_resumes_and_never_overwrites(spark, odd_dir, target):
    source = RawTables(spark, odd_dir)
    source["raw_games"].limit(0).write.parquet(f"{target}/raw_games.parquet")
    with stop_once(lambda table: table.path.endswith("raw_transfers")), pytest.raises(
        SimulatedFailure
    ):
        migrate_raw_tables(spark, odd_dir, target)
    report_df = migrate_raw_tables(spark, odd_dir, target)
    assert collect_sorted_rows(report_df.where("action = 'copied'"), "table_name") == [
        ("raw_transfers",)
    ]
    assert collect_sorted_rows(report_df.where("NOT matches")) == [
        ("raw_games", "exists", 40, 0, False, None)
    ]
    assert collect_sorted_rows(
        RawTables(spark, target)["raw_transfers"]
    ) == collect_sorted_rows(source["raw_transfers"])
    assert collect_sorted_rows(
        report_df.where("table_name = 'landing_lines'"), "matches"
    ) == [(True,)]


def test_namespace_is_retired_only_when_all_rows_are_migrated(spark, tmp_path):
    old, new = (Namespace(spark, str(tmp_path / name)) for name in ("old", "new"))
    paths = old.folder.path, new.folder.path
    old.table("notes").create(spark.sql("FROM VALUES ('a'), (NULL) AS t(note)"))
    old.table("tally").create(spark.sql("FROM VALUES (1), (1), (2) AS t(n)"))
    new.table("tally").create(spark.sql("FROM VALUES (1), (2), (2) AS t(n)"))
    assert collect_sorted_rows(retire_namespace(spark, *paths)) == [
        ("notes", "copied", 2, 2, 0, True, False),
        ("tally", "exists", 3, 3, 1, False, False),
    ]
    assert list(old) == ["notes", "tally"]

    new.table("tally").drop()
    with stop_once(lambda table: table.path.endswith("old/tally")), pytest.raises(
        SimulatedFailure
    ):
        retire_namespace(spark, *paths)
    assert collect_sorted_rows(retire_namespace(spark, *paths)) == [
        ("tally", "exists", 3, 3, 0, True, True)
    ]
    assert not list(old) and old.successor() and list(new) == ["notes", "tally"]
    with pytest.raises(ValueError):
        retire_namespace(spark, new.folder.path, new.folder.path)


def test_incremental_shuffle_scales_with_batch_size_not_table_size(spark, target):
    table = Table(spark, target)
    df = make_incompressible_rows(spark, 60_000)
    initial_df = df.where("key < 48000").selectExpr(
        "*", "TIMESTAMP_NTZ '2024' loaded_timestamp"
    )
    upserts_df = df.where("key >= 48000 OR key % 500 = 0").selectExpr(
        "*", "TIMESTAMP_NTZ '2025'"
    )
    table.create(initial_df)
    with stages_run(spark) as stages:
        materialize_incremental(
            lambda batch: batch, initial_df.union(upserts_df), table, ["key"]
        )
    assert shuffled_bytes(stages) < 60_000 * 10
    load_counts_df = table.read().groupBy("loaded_timestamp").count()
    assert collect_sorted_rows(load_counts_df, "count") == [(12_096,), (47_904,)]


def test_reconciliation_shuffles_only_potentially_mismatched_rows(
    spark, tmp_path, target
):
    source_dir = str(tmp_path / "source")
    source_df = make_incompressible_rows(spark, 100_000)
    modified_df = source_df.selectExpr(
        "key", "if(key IN (7, 70), upper(text), text) AS text"
    )
    clone_tables(spark, {"notes": source_df}, source_dir)
    clone_tables(spark, {"notes": modified_df}, target)
    with stages_run(spark) as stages:
        report = collect_sorted_rows(retire_namespace(spark, source_dir, target))
    assert report == [("notes", "exists", 100_000, 100_000, 2, False, False)]
    assert shuffled_bytes(stages) < 100_000 * 64
