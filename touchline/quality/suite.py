"""Jobs that run the declared data quality checks on the raw tables in `data_dir` and their models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_DATE
from touchline.frames import local_frame, run_concurrently, union_all
from touchline.models.definitions import LAYER_NAMES, MODELS, VIEW, get_layer
from touchline.plans.warehouse import Warehouse
from touchline.quality.checks import Check, Relationship
from touchline.quality.declarations import CHECKS
from touchline.quality.runner import count_failures, build_check_report
from touchline.storage.table import materialize_table


class DataTestError(RuntimeError):
    """Raised when at least one data quality check fails."""


def _filter_checks_by_layer(
    layers: Sequence[str], checks: Sequence[Check]
) -> list[Check]:
    if unknown_layers := set(layers) - set(LAYER_NAMES):
        raise ValueError(f"no such layer: {', '.join(sorted(unknown_layers))}")
    return [check for check in checks if get_layer(check.table) in layers]


def _build_layers(models: Warehouse, layers: Sequence[str]) -> Warehouse:
    models.build(name for name in MODELS if get_layer(name) in layers)
    return models


def _require_stored_tables(models: Warehouse, checks: Sequence[Check]) -> Warehouse:
    """Attach the existing warehouse. Raise if a required table is missing rather than computing it."""
    models.attach()
    required_tables = {check.table for check in checks}
    required_tables |= {
        check.parent for check in checks if isinstance(check, Relationship)
    }
    for name in sorted(required_tables & MODELS.keys()):
        if MODELS[name].stored_as != VIEW and not models.table(name).exists():
            raise FileNotFoundError(f"no table at {models.table(name).path}")
    return models


def _prepare_warehouse_and_checks(
    spark: SparkSession, data_dir: str, warehouse: str | None, layers: Sequence[str]
) -> tuple[Warehouse, list[Check]]:
    """Return the stored `warehouse` (or a scratch build if unset) and the checks for `layers`."""
    checks = _filter_checks_by_layer(layers, CHECKS)
    models = Warehouse(spark, data_dir, warehouse)
    return (
        _require_stored_tables(models, checks)
        if warehouse
        else _build_layers(models, layers)
    ), checks


def _check_layer(
    spark: SparkSession, data_dir: str, warehouse: str | None, layer: str
) -> DataFrame:
    return build_check_report(
        spark,
        count_failures(
            spark, *_prepare_warehouse_and_checks(spark, data_dir, warehouse, [layer])
        ),
    )


def _raise_on_failures(failures: dict[Check, int]) -> None:
    if failed := [
        f"{check.table}.{check.column} {check.name}"
        for check in failures
        if failures[check]
    ]:
        raise DataTestError(
            f"{len(failed)} of {len(failures)} tests failed: {', '.join(failed)}"
        )


def check_source_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys of the raw tables."""
    return _check_layer(spark, data_dir, None, "source")


def check_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staging models' keys, required columns, relationships and accepted values."""
    return _check_layer(spark, data_dir, None, "staging")


def check_gold_layer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the dimension, calendar and fact tables, as stored in `warehouse` or newly built."""
    return _check_layer(spark, data_dir, warehouse, "gold")


def run_quality_suite(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layers: Sequence[str] = LAYER_NAMES,
    strict: bool = False,
    run_date: date = RUN_DATE,
    *,
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Build the models of `layers` in scratch space, run all their checks and write one report.

    The report is written under `target` without modifying any models there. With `strict`, a
    failure raises `DataTestError` after the report is written.
    """
    checks = _filter_checks_by_layer(layers, checks)
    models = _build_layers(Warehouse(spark, data_dir, run_date=run_date), layers)
    failures = count_failures(spark, models, checks)
    results = Warehouse(spark, data_dir, target).record(
        "test_results", build_check_report(spark, failures), "The latest data tests."
    )
    if strict:
        _raise_on_failures(failures)
    return results


def check_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    layers: Sequence[str] = LAYER_NAMES,
    strict: bool = False,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Validate the published tables and views in `warehouse`.

    No models are built and only the report is written. With `strict`, a failure raises
    `DataTestError` after the report is written.
    """
    checks = _filter_checks_by_layer(layers, CHECKS)
    models = _require_stored_tables(
        Warehouse(spark, data_dir, warehouse, run_date), checks
    )
    failures, row_counts = run_concurrently(
        spark,
        lambda: count_failures(spark, models, checks),
        lambda: models.row_counts(check.table for check in checks),
    )
    report = build_check_report(spark, failures).join(
        local_frame(spark, row_counts.items(), "table_name string, tested_rows bigint"),
        "table_name",
    )
    columns = [
        "table_name",
        "column_name",
        "check_name",
        "tested_rows",
        "failures",
        "status",
    ]
    results = models.record(
        "stored_test_results", report.select(columns), "Tests of stored rows."
    )
    if strict:
        _raise_on_failures(failures)
    return results


def store_test_failures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layers: Sequence[str] = LAYER_NAMES,
    warehouse: str | None = None,
) -> DataFrame:
    """Store each check's failing records as JSON for debugging.

    Models are checked as stored in `warehouse`, or newly built. The `offender` column holds a full
    row or, for `unique` and `accepted_values`, a value with its row count.
    """
    models, checks = _prepare_warehouse_and_checks(spark, data_dir, warehouse, layers)
    failed_checks = [
        check for check, count in count_failures(spark, models, checks).items() if count
    ]
    failing_records = union_all(
        check.offenders(models).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("offender"),
        )
        for check in failed_checks or checks[:1]
    )
    return materialize_table(
        failing_records, target, "The rows and values that fail a data test."
    )
