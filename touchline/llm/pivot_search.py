"""Exact top-k maximum inner product search over a pivot-distance index.

An extra coordinate maps all vectors onto a sphere, reducing the problem to nearest-neighbour
search. Vectors are sorted by their nearest pivot and their distance from it, then partitioned into
rings of bounded size. By the triangle inequality, a query at distance d from a pivot is at least
|d - r| from any vector at distance r, so rings outside the search radius set by its current k-th
best score can be pruned. How many are pruned depends on how clustered the vectors are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import arrays
from touchline.llm.workers import Columns, map_partitions
from touchline.storage.scratch import Scratch, materialize

# Below this squared norm, the inner product of two vectors cannot overflow a long.
MAX_SQUARED_LENGTH = 2.0**62
# Floating-point tolerance for distances, relative to the vector norms. Scores are exact.
DISTANCE_TOLERANCE = 1e-5
NO_SCORE = -(2**63)
ANNULUS_ROWS = 256
QUERIES_PER_BATCH = 1024
KMEANS_ITERATIONS = 8
_SQUARED_LENGTH = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x); null if x is null, non-finite or too large."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < math.sqrt(MAX_SQUARED_LENGTH), F.floor(scaled))

    return F.transform(embedding, quantise_component)


class SphericalSpace(NamedTuple):
    """The augmented vector space in which the index measures distances."""

    dimensions: int
    squared_radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to an integer matrix, zero-padding or truncating rows to `dimensions`."""
        values, offsets = arrays.flatten_lists(vectors)
        width = max(self.dimensions, np.diff(offsets).max(initial=0))
        rows = np.zeros((len(vectors), width), np.int64)
        rows[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
        return rows[:, : self.dimensions]

    def lifted(self, vectors: pa.Array, is_query: bool = False) -> np.ndarray:
        """Append the coordinate that maps each vector onto the sphere, or 0 for queries."""
        rows = self.matrix(vectors).astype(float)
        extra_coord = np.sqrt(
            np.maximum(self.squared_radius - (rows**2).sum(axis=1), 0)
        )
        return np.column_stack((rows, extra_coord * (not is_query)))


@dataclass(frozen=True)
class PivotIndex:
    """An index of `vectors` (`row_id`, `vec_id`, `vector`) grouped into `rings` around `pivots`."""

    vectors: DataFrame
    rings: DataFrame
    pivots: np.ndarray
    sphere: SphericalSpace

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        vec_id: Column,
        vector: Column,
        max_pivots: int = 256,
        sample_rows: int = 10_000,
        ring_rows: int = 2048,
    ) -> "PivotIndex":
        """Index every row's integer `vector`, fitting the pivots on up to `sample_rows` rows.

        Rows are skipped if their id or vector is null, a component is null, or the norm is so large
        that scores could overflow. Duplicate rows and ids are kept as separate candidates.
        """
        vectors = materialize(
            rows.select(vec_id.cast("bigint").alias("vec_id"), vector.alias("vector"))
            .where(f"vec_id IS NOT NULL AND {_SQUARED_LENGTH} < {MAX_SQUARED_LENGTH}")
            .withColumn("row_id", F.monotonically_increasing_id())
        )
        n_rows, dimensions, max_squared_norm = vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 0)", f"nvl(max({_SQUARED_LENGTH}), 0)"
        ).first()
        sphere = SphericalSpace(dimensions, max_squared_norm)
        sample = vectors.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=0).limit(
            sample_rows
        )
        points = sphere.lifted(sample.toArrow()["vector"].combine_chunks())
        pivots = _kmeans_centroids(points, min(max_pivots, 1 + 2 * n_rows // ring_rows))

        def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                distances = _pairwise_distances(sphere.lifted(batch["vector"]), pivots)
                key = {
                    "pivot": distances.argmin(axis=1),
                    "distance": distances.min(axis=1),
                }
                yield key | dict(zip(batch.column_names, batch.columns))

        def build_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                pivot = batch["pivot"].to_numpy()
                distance = batch["distance"].to_numpy()
                positions = arrays.positions_within_items(arrays.run_offsets(pivot))
                bounds = np.append(
                    np.flatnonzero(positions % ring_rows == 0), len(batch)
                )
                members = batch.drop_columns("pivot").to_struct_array()
                yield {
                    "pivot": pivot[bounds[:-1]],
                    "nearest": distance[bounds[:-1]],
                    "farthest": distance[bounds[1:] - 1],
                    "size": np.diff(bounds),
                    "members": arrays.to_list_array(members, bounds),
                }

        fields = "distance double, row_id bigint, vec_id bigint, vector array<bigint>"
        ring_schema = "pivot int, nearest double, farthest double, size int"
        ring_schema += f", members array<struct<{fields}>>"
        with Scratch(rows.sparkSession) as scratch:
            keyed = scratch.materialize(
                map_partitions(vectors, assign_pivots, f"pivot int, {fields}")
            )
            sort_cols = ("pivot", "distance", "row_id")
            sorted_vectors = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            rings = map_partitions(sorted_vectors, build_rings, ring_schema)
            rings = materialize(
                rings.withColumn("ring", F.monotonically_increasing_id())
            )
        return cls(vectors, rings, pivots, sphere)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id`, `score`.

        `queries` has `vec_id`, `vector` and a nullable `row_id` identifying an indexed row to
        exclude. Ties go to the smaller `vec_id`. A query with fewer than `k` candidates returns all
        of them, duplicate queries each get their own results, and invalid query vectors get none.
        """
        sphere, pivots = self.sphere, self.pivots

        def add_pivot_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                points = sphere.lifted(batch["vector"], is_query=True)
                distances = _pairwise_distances(points, pivots)
                yield dict(zip(batch.column_names, batch.columns)) | {
                    "span": (points**2).sum(axis=1) + sphere.squared_radius,
                    "home": distances.argmin(axis=1),
                    "apart": list(distances),
                }

        valid_queries = queries.where(f"{_SQUARED_LENGTH} < {MAX_SQUARED_LENGTH}")
        assigned = map_partitions(
            valid_queries.select("row_id", "vec_id", "vector"),
            add_pivot_distances,
            "row_id bigint, vec_id bigint, vector array<bigint>, span double, home int,"
            "apart array<double>",
        )
        assigned = materialize(
            assigned.withColumn("query", F.monotonically_increasing_id())
        )
        n_buckets = 1 + assigned.count() // QUERIES_PER_BATCH
        ring_metadata = materialize(self.rings.drop("members"))
        lower_bound = F.expr("greatest(nearest - distance, distance - farthest, 0)")

        # Search the closest ring of the nearest pivot to get each query's initial score threshold.
        seed_rings = (
            assigned.selectExpr("query", "home AS pivot", "apart[home] AS distance")
            .join(ring_metadata, "pivot")
            .groupBy("query")
            .agg(
                F.min(F.struct(F.col("size") <= k, lower_bound, "ring"))["ring"].alias(
                    "ring"
                )
            )
        )
        seed_probes = assigned.join(seed_rings, "query").withColumns(
            {"distance": F.expr("apart[home]"), "to_beat": F.lit(NO_SCORE)}
        )
        kth_best = self._best(seed_probes, k, n_buckets).where(F.col("rank") == k)
        bounded = assigned.join(
            kth_best.selectExpr("query", "score AS to_beat"), "query", "left"
        )
        radius = F.expr(
            f"sqrt(greatest(span - 2D * to_beat, 0)) + {DISTANCE_TOLERANCE} * sqrt(span)"
        )
        probes = (
            materialize(
                bounded.withColumn("to_beat", F.coalesce("to_beat", F.lit(NO_SCORE)))
            )
            .select("*", F.posexplode("apart").alias("pivot", "distance"))
            .join(ring_metadata, "pivot")
            .where((F.col("to_beat") == NO_SCORE) | (lower_bound <= radius))
        )
        return self._best(probes, k, n_buckets).drop("query")

    def _best(self, probes: DataFrame, k: int, n_buckets: int) -> DataFrame:
        """Search the (query, ring) pairs in `probes` and return each query's ranked top `k`."""
        sphere = self.sphere

        def probe_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for queries, members in zip(batch["asking"], batch["members"]):
                    yield _search_ring(queries.values, members.values, sphere, k)

        query = F.struct(
            "query", "row_id", "vec_id", "vector", "span", "distance", "to_beat"
        )
        buckets = (
            probes.groupBy("ring", F.pmod(F.xxhash64("query"), n_buckets))
            .agg(F.collect_list(query).alias("asking"))
            .join(self.rings, "ring")
            .select("asking", "members")
        )
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return (
            map_partitions(
                buckets,
                probe_rings,
                "query long, query_id long, vec_id long, score long",
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
            .select("query", "query_id", "rank", "vec_id", "score")
        )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def _kmeans_centroids(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Return between one and `max_clusters` k-means centroids."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_clusters
    ]
    for _ in range(KMEANS_ITERATIONS):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _search_ring(
    queries: pa.Array, members: pa.Array, sphere: SphericalSpace, k: int
) -> Columns:
    """Return each query's top `k` in one ring, scanning annuli nearest first with pruning."""
    query_vectors, vectors = (
        sphere.matrix(arr.field("vector")) for arr in (queries, members)
    )
    span, distance, threshold = (
        queries.field(f).to_numpy() for f in ("span", "distance", "to_beat")
    )
    if span.max() < 2**53:
        # Doubles represent every partial sum exactly in this range, and multiply much faster.
        query_vectors = query_vectors.astype(float)
        vectors = vectors.astype(float)
    excluded_row_ids = queries.field("row_id").fill_null(-1).to_numpy()
    row_ids, vec_ids, radii = (
        members.field(f).to_numpy() for f in ("row_id", "vec_id", "distance")
    )

    annuli = [slice(i, i + ANNULUS_ROWS) for i in range(0, len(members), ANNULUS_ROWS)]
    lower_bounds = [
        np.maximum(radii[a][0] - distance, distance - radii[a][-1]) for a in annuli
    ]
    top_k = np.repeat(threshold[:, None], k, axis=1)
    candidates = [np.empty((3, 0), np.int64)]
    for lower_bound, annulus in sorted(
        zip(lower_bounds, annuli), key=lambda pair: pair[0].mean()
    ):
        radius = np.sqrt(
            np.maximum(span - 2.0 * top_k[:, 0], 0)
        ) + DISTANCE_TOLERANCE * np.sqrt(span)
        active = np.flatnonzero((top_k[:, 0] == NO_SCORE) | (lower_bound <= radius))
        scores = (query_vectors[active] @ vectors[annulus].T).astype(np.int64)
        scores[excluded_row_ids[active, None] == row_ids[annulus]] = NO_SCORE
        top_k[active] = np.partition(np.hstack((top_k[active], scores)), -k)[:, -k:]
        query_idx, member_idx = np.nonzero(
            (scores >= top_k[active, :1]) & (scores > NO_SCORE)
        )
        candidates.append(
            (
                active[query_idx],
                vec_ids[annulus][member_idx],
                scores[query_idx, member_idx],
            )
        )

    query_idx, vec_id, score = np.concatenate(candidates, axis=1)
    order = np.lexsort((vec_id, -score, query_idx))
    order = order[
        arrays.positions_within_items(arrays.run_offsets(query_idx[order])) < k
    ]
    return {
        "query": queries.field("query").take(query_idx[order]),
        "query_id": queries.field("vec_id").take(query_idx[order]),
        "vec_id": vec_id[order],
        "score": score[order],
    }
