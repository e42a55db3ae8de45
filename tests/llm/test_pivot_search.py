import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.llm.pivot_search import PivotIndex, quantise


def build_index(spark, rows, **options) -> PivotIndex:
    df = local_frame(spark, rows, "vec_id bigint, embedding array<double>").repartition(
        3
    )
    df = with_conflicting_columns(df, "vector pivot ring row_id score")
    return PivotIndex.build(
        df, F.col("vec_id"), quantise(F.col("embedding")), **options
    )


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int = 10) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in rows
    ]
    results = []
    for i, (query_id, query) in enumerate(vectors):
        if query_id % query_stride == 0:
            candidates = vectors[:i] + vectors[i + 1 :]
            top_k = sorted(
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in candidates
            )[:k]
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return sorted(results)


def clustered_vectors(size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(0, 12, size)] + 0.03 * rng.normal(size=(size, 8))


@pytest.mark.parametrize("ring_rows", [7, 600])
def test_search_is_exact_with_ties_duplicates_and_varying_lengths(spark, ring_rows):
    points = clustered_vectors(900) * np.random.default_rng(1).uniform(0.2, 3, (900, 1))
    points[::3], points[20] = points[0], 0
    rows = [
        *enumerate(points.tolist()),
        (40, points[40].tolist()),
        (-20, [1.5, -1e-4]),
        (960, []),
    ]
    invalid_rows = [
        (1000, None),
        (1020, [None, 1.0]),
        (1040, [math.nan]),
        (1060, [-math.inf]),
    ]
    index = build_index(
        spark,
        [*rows, *invalid_rows, (1080, [1e30]), (None, [9.0])],
        ring_rows=ring_rows,
    )
    assert collect_sorted_rows(
        index.search(index.vectors.where("vec_id % 20 = 0"))
    ) == brute_force_top_k(rows, 20)


def test_search_prunes_distant_rings(spark, monkeypatch):
    probe_counts = []
    original_method = PivotIndex._best

    def count_probes(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_method(index, probes_df, *args)

    monkeypatch.setattr(PivotIndex, "_best", count_probes)
    rows = list(enumerate(clustered_vectors(1500).tolist()))
    index = build_index(spark, rows, ring_rows=50, max_pivots=24)
    assert collect_sorted_rows(
        index.search(index.vectors.where("vec_id % 50 = 0"))
    ) == brute_force_top_k(rows, 50)
    assert sum(probe_counts) < 0.2 * 30 * index.rings.count()


def test_search_handles_few_candidates_and_scores_beyond_double_precision(spark):
    rows = [(0, [1e6, 0.001]), (1, [1e6, 0.002]), (2, [1e6, 0.003]), (3, [-1e6, 0.0])]
    index = build_index(spark, rows)
    assert collect_sorted_rows(index.search(index.vectors)) == brute_force_top_k(
        rows, 1
    )
    external_query_df = spark.sql(
        "SELECT bigint(NULL) row_id, 9L vec_id, array(0L, 5L, 7L) vector"
    )
    assert collect_sorted_rows(index.search(external_query_df, k=2)) == [
        (9, 1, 2, 15),
        (9, 2, 1, 10),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(spark, rows)
    assert not index.search(index.vectors).collect()
