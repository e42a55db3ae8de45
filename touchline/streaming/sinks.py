"""Streaming sinks that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.frames import aggregate_as_literal, local_frame, named_exprs, union_all
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.joins import join_null_safe
from touchline.operators.merge import key_bounds, within_bounds, drop_stale_updates
from touchline.storage.scratch import Scratch
from touchline.storage.table import DELETED, Properties, Table

Transform = Callable[[DataFrame], DataFrame]


def write_batches(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Properties], object],
    output_mode: str = "update",
) -> DataStreamWriter:
    """Call `write_batch(batch_df, properties)` once per micro-batch.

    The callback must commit the properties with its rows. They contain the batch ID, which is used
    to detect batches that Spark replays after a restart.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().properties.get("last_batch", -1):
            write_batch(batch_df, {"last_batch": batch_id})
        else:
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_idempotently)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


def _create_empty_batch(stream: DataFrame) -> DataFrame:
    return local_frame(stream.sparkSession, [], stream.schema)


def stream_upsert(
    stream: DataFrame,
    transform: Transform,
    table: Table,
    key: Sequence[str],
    source_time: str = "loaded_timestamp",
    target_time: str = "loaded_timestamp",
) -> DataStreamWriter:
    """Upsert `transform(batch_df)` by `key`, except where the existing row was loaded later.

    Only existing rows newer than the batch's earliest row need checking. When rows arrive in load
    order there are none, which Parquet statistics reveal without scanning the data.
    """

    def upsert_batch(batch_df: DataFrame, properties: Properties) -> None:
        newer_df = table.read().where(
            F.col(target_time) > aggregate_as_literal(batch_df, F.min(source_time))
        )
        updates_df = transform(batch_df)
        if not newer_df.isEmpty():
            updates_df = drop_stale_updates(updates_df, newer_df, key, target_time)
        table.merge(updates_df, key, properties)

    table.declare(transform(_create_empty_batch(stream)).schema)
    return write_batches(stream, table, upsert_batch)


def stream_merge_aggregates(
    stream: DataFrame,
    aggregate: Transform,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    table: Table,
    key: Sequence[str],
) -> DataStreamWriter:
    """Aggregate each batch, combine it with the existing rows for its keys, and upsert the result.

    The table must already exist.
    """

    def merge_batch(batch_df: DataFrame, properties: Properties) -> None:
        with Scratch(table.spark) as scratch:
            bounds = Observation()
            updates_df = scratch.materialize(
                aggregate(batch_df).observe(bounds, *key_bounds(key))
            )
            candidates_df = table.read().where(
                within_bounds(updates_df.select(*key).schema, bounds.get)
            )
            existing_df = join_null_safe(candidates_df, updates_df, key, "left_semi")
            table.merge(combine(updates_df, existing_df), key, properties)

    return write_batches(stream, table, merge_batch)


def stream_totals(
    stream: DataFrame,
    table: Table,
    key: Sequence[str],
    sum_exprs: Mapping[str, str],
    max_exprs: Mapping[str, str] | None = None,
    preprocess: Transform = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Maintain running sums and maxima of SQL expressions per `key` over preprocessed batches.

    The first sum must count rows, with -1 for retractions. A key is deleted when it reaches zero.
    """
    max_exprs = max_exprs or {}

    def compute_totals(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        return df.groupBy(*key).agg(
            *sums_or_zero(**{name: exprs[name] for name in sum_exprs}),
            *named_exprs(**{name: f"max({exprs[name]})" for name in max_exprs}),
        )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return compute_totals(preprocess(batch_df), {**sum_exprs, **max_exprs})

    def combine(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        totals_df = compute_totals(
            union_all([updates_df, existing_df]),
            {name: name for name in updates_df.columns},
        )
        return totals_df.withColumn(DELETED, F.col(next(iter(sum_exprs))) == 0)

    table.declare(aggregate(_create_empty_batch(stream)).schema)
    return stream_merge_aggregates(stream, aggregate, combine, table, key)
