"""Jobs that build the full warehouse from the raw tables in `data_dir`."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_DATE
from touchline.frames import map_concurrently, local_frame, run_concurrently
from touchline.models.definitions import MODELS, group_by_layer, get_layer
from touchline.operators.merge import compare_by_key
from touchline.plans.warehouse import Warehouse, catalog_name
from touchline.quality.declarations import get_checks_for_tables
from touchline.quality.runner import count_failures, build_check_report
from touchline.sources.raw import RAW_COLUMNS, Tables
from touchline.storage.catalog import materialize_view

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Maps each of the main materialized models to its minutes-played column.
_MINUTES_COLUMN_BY_MODEL = {
    "int_player_appearances": "minutes_played",
    "fct_player_performance": "total_minutes_played",
}
_CHANGES_SCHEMA = """
    model string, inserted bigint, updated bigint, deleted bigint, row_count bigint, minutes bigint
"""
_DICTIONARY_SCHEMA = """
    layer string, model string, column_name string, data_type string, row_count bigint,
    null_count bigint, model_description string, column_description string
"""


class NodeResult(NamedTuple):
    """Result for one raw table or model in a test-gated build."""

    node: str
    status: str
    failed_tests: int | None = None
    row_count: int | None = None


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    full_refresh: bool = False,
    catalog: str | None = None,
) -> DataFrame:
    """Publish all models and return the row count and distinct key count of each.

    Subsequent runs recompute only changed appearances, with the same result as a full rebuild. Each
    table is published atomically, so an interrupted build is safe to rerun. Models are registered
    in the `<catalog>_<layer>` databases; `catalog` defaults to the target directory name.
    """
    warehouse = Warehouse(spark, data_dir, target, run_date)
    warehouse.build(full_refresh=full_refresh)
    summary_df, _ = run_concurrently(
        spark, warehouse.summary, lambda: warehouse.register(catalog)
    )
    return summary_df


def keep_warehouse_current(
    spark: SparkSession,
    data_dir: Tables | str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update the warehouse at `target` and return change counts for its two main tables.

    Late-arriving games, corrections and master data changes also apply to existing appearances.
    Catalog entries registered by `build_warehouse` reflect the new rows.
    """
    warehouse = Warehouse(spark, data_dir, target, run_date)
    tables = {name: warehouse.table(name) for name in _MINUTES_COLUMN_BY_MODEL}
    before_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    warehouse.build()

    def summarize_changes(name: str) -> tuple:
        after_df = tables[name].read()
        totals = after_df.selectExpr(
            "count(*)", f"nvl(sum({_MINUTES_COLUMN_BY_MODEL[name]}), 0)"
        ).first()
        counts = {"insert": totals[0]}
        if name in before_dfs:
            diff_df = compare_by_key(before_dfs[name], after_df, [MODELS[name].key])
            counts = dict(diff_df.groupBy("change_type").count().collect())
        return (
            name,
            *(counts.get(kind, 0) for kind in ("insert", "update", "delete")),
            *totals,
        )

    changes_df = local_frame(
        spark, map_concurrently(spark, summarize_changes, tables), _CHANGES_SCHEMA
    )
    return warehouse.record("changes", changes_df, "What the latest run changed.")


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    catalog: str | None = None,
) -> DataFrame:
    """Register all models in the catalog and return the data dictionary, read from a new session.

    The warehouse at `target` is built only if it is incomplete.
    """
    warehouse = Warehouse(spark, data_dir, target, run_date)
    if not warehouse.attach():
        warehouse.build()
    catalog = warehouse.register(catalog)
    session = spark.newSession()

    def describe_model(name: str) -> list[tuple]:
        full_name = catalog_name(catalog, name)
        df = session.table(full_name)
        description = session.catalog.getTable(full_name).description
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        columns = session.sql(f"DESCRIBE {full_name}").collect()
        return [
            (
                get_layer(name),
                name,
                column,
                dtype,
                row_count,
                row_count - non_null,
                description,
                comment,
            )
            for (column, dtype, comment), non_null in zip(
                columns, non_null_counts, strict=True
            )
        ]

    entries = [
        row for rows in map_concurrently(spark, describe_model, MODELS) for row in rows
    ]
    return local_frame(spark, entries, _DICTIONARY_SCHEMA)


def build_with_test_gates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build and test layer by layer, skipping models downstream of any node that did not pass.

    A skipped model keeps its previously published version, if any.
    """
    warehouse = Warehouse(spark, data_dir, target, run_date)
    results = {name: NodeResult(name, SKIPPED) for name in (*RAW_COLUMNS, *MODELS)}
    all_failures = {}

    def run_checks(names: list[str]) -> None:
        failures, row_counts = run_concurrently(
            spark,
            lambda: count_failures(spark, warehouse, get_checks_for_tables(names)),
            lambda: warehouse.row_counts(names),
        )
        all_failures.update(failures)
        for name in names:
            failed_tests = sum(
                count > 0 for check, count in failures.items() if check.table == name
            )
            results[name] = NodeResult(
                name, FAILED if failed_tests else PASSED, failed_tests, row_counts[name]
            )

    def all_parents_passed(name: str) -> bool:
        return all(results[parent].status == PASSED for parent in MODELS[name].parents)

    run_checks(list(RAW_COLUMNS))
    for layer in group_by_layer(MODELS):
        names = list(filter(all_parents_passed, layer))
        warehouse.build(names)
        run_checks(names)

    warehouse.record(
        "test_results",
        build_check_report(spark, all_failures),
        "The latest data tests.",
    )
    schema = "node string, status string, failed_tests bigint, row_count bigint"
    results_df = local_frame(spark, results.values(), schema)
    return warehouse.record(
        "run_results", results_df, "How each node fared in the latest gated build."
    )


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run SQL with every raw table and model available by name, without triggering a build.

    Models are read from `warehouse` if they exist there, and otherwise computed on the fly.
    """
    models = Warehouse(spark, data_dir, warehouse, run_date)
    models.attach()
    for name in (*RAW_COLUMNS, *MODELS):
        materialize_view(models[name], name)
    return spark.sql(sql)
