"""Approximate nearest neighbours in low dimensions, based on Zhang, Li and Jestes (EDBT 2012).

Points that are close in space are usually close along a Z-order curve. Additional rotated and
shifted curves recover the neighbours that a single curve misses. Spark sorts the points along each
curve, and each point is compared only with a fixed number of points on either side. The work is
therefore linear and free of skew, even when many points have identical coordinates.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import union_all
from touchline.operators.dedupe import top_n_per_group

NUM_CURVES = 3
SEARCH_WINDOW = 128
POINTS_PER_TASK = 50_000


def nearest_neighbours(
    points: DataFrame,
    features: Sequence[str],
    num_neighbours: int,
    num_curves: int = NUM_CURVES,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the nearest `neighbour`s of each `id`, with their rank (`place`) and exact `distance`.

    `points` should be materialized and its features standardised.
    """
    num_partitions = max(points.count() // points_per_task, 1)
    window = max(SEARCH_WINDOW, num_neighbours)

    def search_partition(batches):
        pdfs = list(batches)
        if not pdfs:
            return
        pdf = pd.concat(pdfs)
        ids = pdf["id"].to_numpy()
        coordinates = pdf[list(features)].to_numpy().T
        k = min(num_neighbours, len(ids) - 1)
        results = []
        for i in range(0, len(ids) if k else 0, window):
            query, nearby = slice(i, i + window), slice(
                max(i - window, 0), i + 2 * window
            )
            sq_dists = sum(
                (axis[query, None] - axis[None, nearby]) ** 2 for axis in coordinates
            )
            sq_dists[ids[query, None] == ids[None, nearby]] = np.inf
            top_k = np.argpartition(sq_dists, k - 1)[:, :k]
            distances = np.sqrt(np.take_along_axis(sq_dists, top_k, 1))
            results.append(
                (ids[query].repeat(k), ids[nearby][top_k].ravel(), distances.ravel())
            )
        if results:
            columns = map(np.concatenate, zip(*results))
            yield pd.DataFrame(dict(zip(["id", "neighbour", "distance"], columns)))

    candidates = union_all(
        _add_z_order_position(points.select("id", *features), features, seed)
        .repartitionByRange(num_partitions, "position", "id")
        .sortWithinPartitions("position", "id")
        .mapInPandas(search_partition, "id bigint, neighbour bigint, distance double")
        for seed in range(num_curves)
    )
    unique_candidates = candidates.repartition("id").distinct()
    return top_n_per_group(
        unique_candidates, ["id"], ["distance", "neighbour"], num_neighbours
    )


def _add_z_order_position(
    points: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Add each point's `position` on a randomly rotated and shifted Z-order curve."""
    rng = np.random.default_rng(seed)
    num_dims = len(features)
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    bits_per_dim = min(62 // num_dims, 30)

    def quantize(direction: np.ndarray) -> Column:
        projection = sum(
            float(weight) * F.col(name) for weight, name in zip(direction, features)
        )
        scaled = F.atan(projection / 4) / np.pi / 2 + rng.uniform(0.25, 0.75)
        return (scaled * 2**bits_per_dim).cast("long")

    interleaved = " + ".join(
        f"shiftleft(cell_{axis} & {2**bit}, {bit * (num_dims - 1) + axis})"
        for axis in range(num_dims)
        for bit in range(bits_per_dim)
    )
    cells = {
        f"cell_{axis}": quantize(direction) for axis, direction in enumerate(rotation)
    }
    return points.withColumns(cells).selectExpr(
        *points.columns, f"{interleaved} AS position"
    )
