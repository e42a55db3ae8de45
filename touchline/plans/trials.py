"""Trial builds of changed models that defer to production for all unaffected models.

`production` is the directory of a built warehouse. Its materialized models are read as is, and its
views read the raw tables in `data_dir`. Python callers may also pass a `Warehouse`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_DATE
from touchline.frames import map_concurrently, local_frame, run_concurrently, union_all
from touchline.models.definitions import MODELS, with_dependents
from touchline.operators.changes import count_changes
from touchline.plans.warehouse import Warehouse


def _open_trial_warehouse(
    spark: SparkSession,
    data_dir: str,
    production: str | Warehouse,
    trial: str | None,
    run_date: date,
) -> Warehouse:
    """Open an empty trial warehouse, deferring to production if it has a complete build."""
    if isinstance(production, str):
        production = Warehouse(spark, data_dir, production, run_date)
    prod_warehouse = production if production.attach() else None
    return Warehouse(
        spark, data_dir, trial, run_date, view_prefix="trial_", defer_to=prod_warehouse
    )


def rebuild_changed_models(
    spark: SparkSession,
    data_dir: str,
    changed: Sequence[str],
    production: str | Warehouse,
    trial: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the `changed` models and their dependents in `trial` and return per-model row counts.

    All other models are read from `production`, which is not modified. If production has no
    complete build, every model is built in the trial warehouse.
    """
    trial_warehouse = _open_trial_warehouse(
        spark, data_dir, production, trial, run_date
    )
    prod_warehouse = trial_warehouse.defer_to
    selected_models = with_dependents(changed) if prod_warehouse else list(MODELS)
    trial_warehouse.build(selected_models, full_refresh=True)
    prod_counts, trial_counts = run_concurrently(
        spark,
        lambda: prod_warehouse.row_counts(MODELS) if prod_warehouse else {},
        lambda: trial_warehouse.row_counts(selected_models),
    )
    rows = [
        (
            name,
            "rebuilt" if name in selected_models else "deferred",
            prod_counts.get(name),
            trial_counts.get(name),
        )
        for name in MODELS
    ]
    schema = "model string, action string, production_rows bigint, trial_rows bigint"
    return local_frame(spark, rows, schema)


def diff_changed_models(
    spark: SparkSession,
    data_dir: str,
    changed: Sequence[str],
    production: str | Warehouse,
    trial: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the `changed` models and their dependents in `trial` and diff them against production.

    Counts inserted, deleted and updated keys per model, as row counts alone miss value changes.
    """
    trial_warehouse = _open_trial_warehouse(
        spark, data_dir, production, trial, run_date
    )
    if trial_warehouse.defer_to is None:
        raise FileNotFoundError(f"no complete build at {production} to compare with")
    selected_models = with_dependents(changed)
    trial_warehouse.build(selected_models, full_refresh=True)

    def diff_model(name: str) -> DataFrame:
        model = MODELS[name]
        load_time_columns = (
            column
            for column in model.contract.names
            if column.endswith("loaded_timestamp")
        )
        batch_column = next(load_time_columns, model.key)
        counts_df = count_changes(
            trial_warehouse.defer_to[name],
            trial_warehouse[name],
            [model.key],
            batch_column,
        )
        return counts_df.select(F.lit(name).alias("model"), "*")

    return union_all(map_concurrently(spark, diff_model, selected_models))
