from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    final_plan,
    collect_sorted_rows,
    shuffled_bytes,
    stages_run,
    make_incompressible_rows,
)
from touchline.frames import local_frame
from touchline.operators.merge import merge_upsert, drop_stale_updates
from touchline.session import session_settings
from touchline.sources.seed import load_seed, write_seed
from touchline.storage import table as tables
from touchline.storage.catalog import create_namespace
from touchline.storage.namespace import Namespace
from touchline.storage.scratch import Scratch, get_shared_folder
from touchline.storage.table import DELETED, Table


@pytest.fixture
def frame(spark):
    return lambda *rows, extra_ddl="": local_frame(
        spark, rows, "key int, x int" + extra_ddl
    )


@pytest.fixture
def table(spark, target, frame) -> Table:
    target_table = Table(spark, target)
    target_table.create(frame((1, 10), (2, 20), (None, 0)))
    return target_table


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda t, df: t.merge(df, ["key"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = spark.range(100).selectExpr(
        "int(id) key", "if(id < 99, 1, raise_error('stop')) x"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert collect_sorted_rows(table.read()) == [(None, 0), (1, 10), (2, 20)]


def test_create_raises_if_table_exists(table, frame):
    with pytest.raises(FileExistsError):
        table.create(frame())


def test_reader_keeps_snapshot_after_replace(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("key = 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_merge_upserts_and_deletes_by_key(table, frame):
    delete_flag_ddl = f", {DELETED} boolean"
    table.merge(
        frame(
            (None, 1, False), (2, None, True), (3, 30, False), extra_ddl=delete_flag_ddl
        ),
        ["key"],
    )
    assert collect_sorted_rows(table.read()) == [(None, 1), (1, 10), (3, 30)]
    table.merge(frame((2, 21), (3, 31)), ["key"])
    assert collect_sorted_rows(table.read()) == [(None, 1), (1, 10), (2, 21), (3, 31)]


def test_merge_rewrites_only_files_with_matching_keys(spark, table, frame):
    table.replace(spark.range(0, 400, 1, 4).selectExpr("int(id) key", "0 x"))
    (base_folder,) = table.folders()
    table.merge(frame((150, 1), (999, 1)), ["key"])
    written_counts = [
        spark.read.parquet(folder).count()
        for folder in table.folders()
        if folder != base_folder
    ]
    assert sorted(written_counts) == [2, 99]
    assert collect_sorted_rows(table.read().selectExpr("count(*)", "sum(x)")) == [
        (401, 2)
    ]


def test_reading_merged_table_needs_no_shuffle_join_or_window(spark, table, frame):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for value in range(3):
            table.merge(frame((1, value), (value + 3, 0)), ["key"])
        plan = final_plan(table.read())
    assert not any(operator in plan for operator in ("Exchange", "Join", "Window"))


def test_stale_updates_do_not_overwrite_newer_rows(table, frame):
    for batch_df in (frame((1, 9), (2, 25)), frame((2, 22))):
        table.merge(drop_stale_updates(batch_df, table.read(), ["key"], "x"), ["key"])
    assert collect_sorted_rows(table.read()) == [(None, 0), (1, 10), (2, 25)]


def test_schema_evolution_only_adds_columns(spark, table):
    updates_df = local_frame(spark, [(1, "new")], "key int, note string")
    in_memory_rows = collect_sorted_rows(
        merge_upsert(table.read(), updates_df, ["key"])
    )
    table.merge(updates_df, ["key"])
    assert (
        collect_sorted_rows(table.read())
        == in_memory_rows
        == [(None, 0, None), (1, None, "new"), (2, 20, None)]
    )
    with pytest.raises(TypeError):
        table.merge(local_frame(spark, [(1, "ten")], "key int, x string"), ["key"])


def test_table_is_compacted_when_folder_limit_is_exceeded(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table.merge(frame((2, None, True), extra_ddl=f", {DELETED} boolean"), ["key"])
    for value in range(3):
        table.merge(frame((1, value)), ["key"])
    assert len(table.folders()) <= 3
    assert collect_sorted_rows(table.read()) == [(None, 0), (1, 2)]


def test_next_append_discards_provisional_rows(table, frame):
    table.append(frame((3, 30)), provisional=True)
    assert table.read().count() == 4
    table.append(frame((4, 40)))
    assert collect_sorted_rows(table.read(), "key") == [(None,), (1,), (2,), (4,)]


def test_partitioned_table_supports_pruning_and_cross_partition_updates(table, frame):
    table.replace(
        frame((1, 10), (2, 20), (3, None)).select("x", "key"), partition_by=["x"]
    )
    assert "PartitionFilters: [isnotnull(x" in final_plan(table.read().where("x = 10"))
    table.merge(frame((1, 20)), ["key"])
    for empty_df in (frame(), table.read().where("key = 9")):
        table.merge(empty_df, ["key"])
    assert collect_sorted_rows(table.read()) == [(None, 3), (20, 1), (20, 2)]


@pytest.mark.parametrize("rows", [[], [(1, 10)]])
def test_catalog_entry_stays_in_sync_with_published_table(
    spark, tmp_path, table, frame, rows
):
    create_namespace(spark, "shop", str(tmp_path / "shop"))
    table.publish_as("shop.stock")
    table.replace(frame(*rows), partition_by=["key"])
    assert collect_sorted_rows(spark.newSession().table("shop.stock")) == rows

    table.replace(spark.range(0, 4, 1, 2).selectExpr("int(id) key", "0 x"))
    table.merge(frame((3, 1, "new"), extra_ddl=", note string"), ["key"])
    assert collect_sorted_rows(
        spark.newSession().table("shop.stock")
    ) == collect_sorted_rows(table.read())

    replacement_table = Table(spark, str(tmp_path / "heir"))
    replacement_table.create(frame((7, 7)))
    replacement_table.publish_as("shop.stock")
    table.append(frame((8, 8)))
    assert collect_sorted_rows(spark.table("shop.stock")) == [(7, 7)]


def test_drop_removes_table_without_deleting_files(spark, tmp_path, frame):
    frame((1, 1)).write.parquet(f"{tmp_path}/plain.parquet")
    namespace = Namespace(spark, str(tmp_path))
    namespace.table("own").create(frame((2, 2)))
    assert list(namespace) == ["own", "plain"]
    files = set(tmp_path.rglob("*"))
    for name in namespace:
        namespace.table(name).drop()
        with pytest.raises(FileNotFoundError):
            namespace.read(name)
    assert not list(namespace) and files <= set(tmp_path.rglob("*"))


def test_split_truncates_table_with_no_matching_rows(target, frame):
    columns_by_table = {"small": ["key"], "large": ["key", "x"]}
    for x in (100, 1):
        split_tables = tables.split_into_tables(
            frame((1, x)),
            F.expr("if(x < 10, 'small', 'large')"),
            columns_by_table,
            target,
        )
    assert (
        collect_sorted_rows(split_tables["small"].read()),
        collect_sorted_rows(split_tables["large"].read()),
    ) == ([(1,)], [])


def test_scratch_uses_shared_folder_and_cleans_up_on_exit(spark, frame):
    with Scratch(spark) as scratch:
        file_path = scratch.materialize(frame((1, 1))).inputFiles()[0]
        assert get_shared_folder(spark).removeprefix("file:") in file_path
    assert not Path(file_path.removeprefix("file:")).exists()


def test_seed_is_written_once_and_loaded_with_schema(spark, target):
    schema = "id bigint, label string"
    write_seed(local_frame(spark, [(1, 'a,"b"')], schema), target)
    write_seed(local_frame(spark, [(2, "later")], schema), target)
    assert collect_sorted_rows(load_seed(spark, target, schema)) == [(1, 'a,"b"')]


def test_large_merge_does_not_shuffle_unchanged_rows(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "FEW_KEYS", 0)
    table = Table(spark, target)
    null_key_df = spark.sql("SELECT bigint(NULL) AS key, 'old' AS text")
    table.create(make_incompressible_rows(spark, 20_000).union(null_key_df))
    keys = [None, *range(0, 21_000, 100)]
    with stages_run(spark) as stages:
        table.merge(
            local_frame(spark, [(key, "new") for key in keys], null_key_df.schema),
            ["key"],
        )
    assert shuffled_bytes(stages) < 20_000 * 10
    assert collect_sorted_rows(table.read().where("text = 'new'"), "key") == [
        (key,) for key in keys
    ]
    assert table.read().count() == 20_011
