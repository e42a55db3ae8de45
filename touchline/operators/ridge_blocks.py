"""Ridge regression iterations on packed arrays, avoiding the cost of one Spark row per term.

Equations are range-partitioned into `block`s, and unknowns are hash-partitioned into the same
number of `shard`s. Each is stored as one row of arrays and bucketed so that no iteration shuffles
it. An iteration shuffles one value to each block per unknown the block uses, and one value back.

Executor-side code is defined in nested functions, so that executors need not import this package.
"""

from collections.abc import Callable, Iterable, Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.frames import as_schema, named_exprs
from touchline.operators.joins import lookup
from touchline.storage.scratch import Scratch

_BLOCK_SCHEMA = """
    block int, lengths binary, columns binary, weights binary,
    routes array<struct<shard: int, numbers: binary>>
"""
_MESSAGE_SCHEMA = "block int, shard int, numbers binary"
_STATE_SCHEMA = (
    "shard int, vectors binary, squares double, fit double, curvature double"
)


class PackedBlockSolver:
    """A solver that packs whole equations into `blocks` blocks, sorted by the `near` columns."""

    def __init__(
        self,
        terms: DataFrame,
        targets: DataFrame,
        penalty: Column,
        scratch: Scratch,
        blocks: int,
        near: Sequence[str] = (),
    ):
        self._scratch = scratch
        self._count = blocks
        self._state = None
        order_by = [*near, "equation"]
        sorted_df = targets.repartitionByRange(blocks, *order_by).sortWithinPartitions(
            *order_by
        )
        rows = sorted_df.selectExpr(
            "equation", "target", "monotonically_increasing_id() AS row"
        )
        terms = lookup(terms, scratch.materialize(rows), "equation", "inner")
        terms = scratch.materialize(terms.select("row", "unknown", "weight", "target"))
        self._unknowns = scratch.materialize(_index_unknowns(terms, penalty, blocks))
        entries = lookup(terms, self._unknowns, "unknown", "inner")
        self._blocks = scratch.in_buckets(
            _pack_blocks(entries, blocks), "block", blocks
        )
        routes = self._sent(
            self._blocks.selectExpr("block", "inline(routes)"), "block", "shard"
        )
        shards = _pack_constants(self._unknowns).join(
            routes.toDF("shard", "routes"), "shard"
        )
        self._shards = scratch.bucketed(shards, "shard", blocks)

    def advance(self, beta: float, alpha: float) -> tuple[float, float, float]:
        """Run one iteration and return the new residual norm, rho and curvature.

        `beta` weights the previous search direction and `alpha` is the step size. Rho (`fit`) is
        the inner product of the residual and the preconditioned residual.
        """
        self._state = self._scratch.advance(
            self.next_state(beta, alpha), "shard", self._count
        )
        shard_metrics = self._state.select("squares", "fit", "curvature").collect()
        squared_norm, rho, curvature = (
            sum(row[i] for row in shard_metrics) for i in range(3)
        )
        return sqrt(squared_norm), rho, curvature

    def next_state(self, beta: float, alpha: float) -> DataFrame:
        """Return each shard's vectors after one iteration.

        These include the product of the normal matrix and the new preconditioned residual `z`.
        """

        def update_vectors(shard: dict) -> tuple:
            rhs, diagonal, penalty = np.frombuffer(shard["constants"]).reshape(3, -1)
            if "vectors" not in shard:
                return 0 * rhs, rhs, 0 * rhs, 0 * rhs, rhs / diagonal, penalty
            vectors = np.frombuffer(shard["vectors"]).reshape(5, -1)
            value, residual, direction, image, response = vectors
            direction = residual / diagonal + beta * direction
            image = response + beta * image
            value = value + alpha * direction
            residual = residual - alpha * image
            return value, residual, direction, image, residual / diagonal, penalty

        def scatter(shard: dict) -> Iterable[tuple]:
            *_, z, _ = update_vectors(shard)
            for route in shard["routes"]:
                indices = np.frombuffer(route["numbers"], np.int32)
                yield route["block"], shard["shard"], z[indices].tobytes()

        def multiply(block: dict) -> Iterable[tuple]:
            lengths, columns = (
                np.frombuffer(block[x], np.int32) for x in ("lengths", "columns")
            )
            weights = np.frombuffer(block["weights"])
            z_chunks = [np.frombuffer(message["numbers"]) for message in block["inbox"]]
            products = weights * np.concatenate(z_chunks)[columns]
            row_sums = np.add.reduceat(products, lengths.cumsum() - lengths)
            column_sums = np.bincount(columns, weights * row_sums.repeat(lengths))
            partials = np.split(
                column_sums, np.cumsum([len(chunk) for chunk in z_chunks])[:-1]
            )
            for message, partial in zip(block["inbox"], partials, strict=True):
                yield block["block"], message["shard"], partial.tobytes()

        def gather(shard: dict) -> Iterable[tuple]:
            value, residual, direction, image, z, penalty = update_vectors(shard)
            response = penalty * z
            for route, message in zip(shard["routes"], shard["inbox"], strict=True):
                indices = np.frombuffer(route["numbers"], np.int32)
                response[indices] += np.frombuffer(message["numbers"])
            vectors = np.concatenate(
                [value, residual, direction, image, response]
            ).tobytes()
            products = residual * residual, residual * z, response * z
            yield shard["shard"], vectors, *(
                float(product.sum()) for product in products
            )

        shards = (
            self._shards
            if self._state is None
            else self._shards.join(self._state, "shard")
        )
        z_df = self._sent(
            _flat_map_rows(shards, scatter, _MESSAGE_SCHEMA), "shard", "block"
        )
        sums = _flat_map_rows(
            self._blocks.drop("routes").join(z_df, "block"), multiply, _MESSAGE_SCHEMA
        )
        return _flat_map_rows(
            shards.join(self._sent(sums, "block", "shard"), "shard"),
            gather,
            _STATE_SCHEMA,
        )

    def values(self) -> DataFrame:
        """Return the current `value` of every `unknown`."""

        def unpack(shard: dict) -> Iterable[tuple]:
            yield shard["shard"], np.frombuffer(shard["vectors"]).reshape(5, -1)[0]

        values = _flat_map_rows(self._state, unpack, "shard int, numbers array<double>")
        values = values.selectExpr("shard", "posexplode(numbers) AS (place, value)")
        return self._unknowns.join(values, ["shard", "place"]).select(
            "unknown", "value"
        )

    def _sent(
        self, messages: DataFrame, sender_col: str, receiver_col: str
    ) -> DataFrame:
        """Group messages into one `inbox` array per receiver, sorted by sender."""
        inbox = F.sort_array(F.collect_list(F.struct(sender_col, "numbers"))).alias(
            "inbox"
        )
        return (
            messages.repartition(self._count, receiver_col)
            .groupBy(receiver_col)
            .agg(inbox)
        )


def _index_unknowns(terms: DataFrame, penalty: Column, num_shards: int) -> DataFrame:
    shard_window = Window.partitionBy("shard").orderBy("unknown")
    return (
        terms.groupBy("unknown")
        .agg(
            *named_exprs(
                start="double(sum(weight * target))", squares="sum(weight * weight)"
            )
        )
        .withColumn("penalty", penalty.cast("double"))
        .selectExpr("unknown", "start", "squares + penalty AS diagonal", "penalty")
        .withColumn(
            "shard", F.pmod(F.xxhash64("unknown"), F.lit(num_shards)).cast("int")
        )
        .withColumn("place", F.row_number().over(shard_window) - 1)
    )


def _pack_constants(unknowns: DataFrame) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        constants = np.concatenate(
            [shard[x].to_numpy() for x in ("start", "diagonal", "penalty")]
        )
        return pa.table(
            {"shard": shard["shard"][:1], "constants": [constants.tobytes()]}
        )

    shards = unknowns.drop("unknown").groupBy("shard")
    return shards.applyInArrow(pack_shard, "shard int, constants binary")


def _pack_blocks(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Pack terms into similarly sized blocks. `columns` indexes their unknowns in shard order."""
    arrow_schema = to_arrow_schema(as_schema(_BLOCK_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(batches)
        slots, columns = np.unique(table["slot"].to_numpy(), return_inverse=True)
        shards, offsets = np.unique(slots >> 32, return_index=True)
        indices = np.split(slots.astype(np.int32), offsets[1:])
        _, lengths = np.unique(table["row"].to_numpy(), return_counts=True)
        block = {
            "block": table["block"][0].as_py(),
            "lengths": lengths.astype(np.int32).tobytes(),
            "columns": columns.astype(np.int32).tobytes(),
            "weights": table["weight"].to_numpy().tobytes(),
            "routes": [
                (shard, chunk.tobytes())
                for shard, chunk in zip(shards.tolist(), indices)
            ],
        }
        yield pa.RecordBatch.from_pylist([block], arrow_schema)

    entry_exprs = named_exprs(
        slot="shiftleft(bigint(shard), 32) + place", weight="double(weight)"
    )
    return (
        entries.select("row", *entry_exprs)
        .repartitionByRange(num_blocks, "row")
        .sortWithinPartitions("row")
        .withColumn("block", F.spark_partition_id())
        .mapInArrow(pack_partition, _BLOCK_SCHEMA)
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results. Intended for a few large rows."""
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = [
                    dict(zip(arrow_schema.names, out, strict=True)) for out in func(row)
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)
