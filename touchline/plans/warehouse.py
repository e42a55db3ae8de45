"""Materialize and publish the warehouse models."""

import re
from collections.abc import Iterable
from datetime import date
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_DATE
from touchline.frames import (
    map_concurrently,
    local_frame,
    named_exprs,
    quoted,
    union_all,
)
from touchline.models.definitions import (
    INCREMENTAL,
    LAYER_NAMES,
    MODELS,
    VIEW,
    Model,
    group_by_layer,
    get_layer,
)
from touchline.models.views import build_view_query
from touchline.plans.incremental import materialize_incremental
from touchline.plans.reconcile import DIGESTS, reconcile_appearances
from touchline.quality.contract import enforce_contract
from touchline.session import SUBSET_KEY_JOIN_SETTINGS, session_settings
from touchline.sources.raw import RawTables, Tables, raw_tables
from touchline.sources.seed import load_seed, write_seed
from touchline.storage.catalog import (
    create_namespace,
    materialize_view,
    publish_view,
    build_parquet_query,
)
from touchline.storage.scratch import new_scratch_path
from touchline.storage.table import Table, materialize_table


def catalog_name(catalog: str, name: str) -> str:
    """Return the SQL name of a raw table or model, qualified with its layer's database."""
    return f"{quoted(f'{catalog}_{get_layer(name)}')}.{name}"


class Warehouse:
    """Builds models from a set of raw tables and publishes them to a target location.

    Each layer has its own namespace. Materialized models are written to `<target>/<layer>/<model>`,
    and `register` adds persistent catalog entries for all models, in one database per layer. Every
    published model is also a temporary view named `<view_prefix><model>`, where the model name's
    own prefix identifies the layer.

    Models that this warehouse has not published are read from `defer_to` if it is set, and are
    otherwise computed on demand.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Tables | str,
        target: str | None = None,
        run_date: date = RUN_DATE,
        *,
        view_prefix: str = "",
        defer_to: "Warehouse | None" = None,
    ):
        self.spark = spark
        self.raw = raw_tables(spark, raw)
        self.target = target or new_scratch_path(spark)
        self.run_date = run_date
        self.view_prefix = view_prefix
        self.defer_to = defer_to
        self._published: dict[str, DataFrame] = {}
        self._computed: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the DataFrame for a raw table or model."""
        if name not in MODELS:
            return self.raw[name]
        if name in self._published:
            return self._published[name]
        if self.defer_to is not None:
            return self.defer_to[name]
        if name not in self._computed:
            self._computed[name] = self._define(MODELS[name])
        return self._computed[name]

    def table(self, name: str) -> Table:
        """Return the table that backs a materialized model."""
        return Table(self.spark, f"{self.target}/{MODELS[name].layer}/{name}")

    def attach(self) -> bool:
        """Load the tables from a previous build. Return whether all materialized models exist."""
        materialized = [
            name for name, model in MODELS.items() if model.stored_as != VIEW
        ]
        existing = [name for name in materialized if self.table(name).exists()]
        self._published.update({name: self.table(name).read() for name in existing})
        return existing == materialized

    def build(self, names: Iterable[str] = MODELS, full_refresh: bool = False) -> None:
        """Publish the named models in layer order, running each layer's models concurrently."""
        for layer in group_by_layer(names):
            map_concurrently(
                self.spark, lambda name: self.publish(name, full_refresh), layer
            )

    def publish(self, name: str, full_refresh: bool = False) -> DataFrame:
        """Validate a model against its contract, publish it and return the published DataFrame."""
        model = MODELS[name]
        df = (
            self._define(model)
            if model.stored_as == VIEW
            else self._store(model, full_refresh)
        )
        self._published[name] = materialize_view(df, self.view_prefix + name)
        return df

    def merge_new_rows(self, name: str, full_refresh: bool = False) -> DataFrame:
        """Publish an incremental model by merging in the rows loaded after its high-water mark."""
        model, table = MODELS[name], self.table(name)
        with session_settings(self.spark, SUBSET_KEY_JOIN_SETTINGS):
            materialize_incremental(
                lambda batch_df: self._define(model, batch_df),
                self._main_input(model),
                table,
                [model.key],
                target_time=model.high_water_column,
                full_refresh=full_refresh,
                properties={"description": model.description, DIGESTS: None},
            )
        self._published[name] = materialize_view(table.read(), self.view_prefix + name)
        return self._published[name]

    def register(self, catalog: str | None = None) -> str:
        """Register the raw tables and built models in the `<catalog>_<layer>` databases.

        View models are registered as views over their parents' catalog names. A materialized
        table updates its catalog entry on every later write, so each name resolves to the current
        data in every session. Return `catalog`, which defaults to the target directory's name.
        """
        if not isinstance(self.raw, RawTables):
            raise TypeError(
                "only raw tables that are stored in a folder can be given names"
            )
        catalog = catalog or re.sub(
            r"[^a-z0-9]", "_", PurePosixPath(self.target).name.lower()
        )

        def register_relation(name: str) -> None:
            full_name = catalog_name(catalog, name)
            model = MODELS.get(name)
            if model and model.stored_as == VIEW:
                query = build_view_query(
                    model, partial(catalog_name, catalog), self.run_date
                )
                enforce_contract(self.spark.sql(query), model.contract, name)
                publish_view(
                    self.spark, full_name, query, model.contract, model.description
                )
            elif model:
                self.table(name).publish_as(full_name)
            elif parquet_path := self.raw.namespace.plain_path(name):
                query = build_parquet_query(
                    self.spark, {parquet_path: "true"}, self.raw[name].schema
                )
                publish_view(
                    self.spark, full_name, query, self.raw[name].schema, "As loaded."
                )
            else:
                self.raw.namespace.table(name).publish_as(full_name)

        for layer, names in zip(
            LAYER_NAMES, [list(self.raw), *group_by_layer(MODELS)], strict=True
        ):
            create_namespace(
                self.spark, f"{catalog}_{layer}", f"{self.target}/_catalog/{layer}"
            )
            map_concurrently(self.spark, register_relation, names)
        return catalog

    def record(self, name: str, df: DataFrame, description: str) -> DataFrame:
        """Write a report to `<target>/reports/<name>` and return the stored result."""
        return materialize_table(df, f"{self.target}/reports/{name}", description)

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named raw table or model."""
        counts = dict.fromkeys(names, 0)
        if counts:
            labels_df = union_all(
                self[name].select(F.lit(name).alias("name")) for name in counts
            )
            counts.update(labels_df.groupBy("name").count().collect())
        return counts

    def summary(self) -> DataFrame:
        """Return each model's layer, materialization, row count and distinct key count."""

        def summarize_model(model: Model) -> tuple:
            aggs = named_exprs(rows="count(*)", keys=f"count(DISTINCT {model.key})")
            return (
                model.name,
                model.layer,
                model.stored_as,
                *self[model.name].agg(*aggs).first(),
            )

        return local_frame(
            self.spark,
            map_concurrently(self.spark, summarize_model, MODELS.values()),
            "model string, layer string, stored_as string, row_count bigint, distinct_keys bigint",
        )

    def _define(self, model: Model, input_df: DataFrame | None = None) -> DataFrame:
        """Build the model from `input_df` (default: its `_main_input`) and enforce its contract."""
        if not model.parents:
            df = model.build(self.spark)
        else:
            input_df = self._main_input(model) if input_df is None else input_df
            if self._skips_layers(model):
                df = model.from_raw(self.raw, input_df)
            else:
                other_inputs = [self[parent] for parent in model.parents[1:]]
                extra_args = [self.run_date] if model.takes_run_date else []
                df = model.build(input_df, *other_inputs, *extra_args)
        return enforce_contract(df, model.contract, model.name)

    def _from_source(self, model: Model, source_df: DataFrame) -> DataFrame:
        """Build the model from the raw rows in `source_df`, recursing through its first parents."""
        if self._skips_layers(model) or model.parents[0] not in MODELS:
            return self._define(model, source_df)
        return self._define(
            model, self._from_source(MODELS[model.parents[0]], source_df)
        )

    def _skips_layers(self, model: Model) -> bool:
        """Return whether the model can build directly from raw and has no published parents."""
        is_standalone = self.defer_to is None and self._published.keys().isdisjoint(
            model.parents
        )
        return is_standalone and model.from_raw is not None

    def _main_input(self, model: Model) -> DataFrame:
        return self[model.source if self._skips_layers(model) else model.parents[0]]

    def _store(self, model: Model, full_refresh: bool) -> DataFrame:
        table = self.table(model.name)
        properties = {"description": model.description}
        if model.stored_as == INCREMENTAL:
            with session_settings(self.spark, SUBSET_KEY_JOIN_SETTINGS):
                if self.defer_to is None:
                    enrich = partial(self._from_source, model)
                    reconcile_appearances(table, self, enrich, full_refresh, properties)
                else:
                    table.replace(self._define(model), properties, model.partition_by)
        elif model.parents:
            table.replace(
                self._define(model), properties, model.partition_by, rebalance=False
            )
        else:
            table.replace(self._seed(model), properties)
        return table.read()

    def _seed(self, model: Model) -> DataFrame:
        """Load a seed from its CSV file, which the first build writes and later builds reuse."""
        path = f"{self.target}/seeds/{model.name}.csv"
        write_seed(self._define(model), path)
        seed_df = load_seed(self.spark, path, model.contract)
        return enforce_contract(seed_df, model.contract, model.name)
