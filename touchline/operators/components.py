"""Connected components by iterative graph contraction."""

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.operators.joins import join_null_safe
from touchline.storage.scratch import Scratch, materialize

# The number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` in the materialized `edges` (`a`, `b`).

    Each task finds the components of its own edges. Nodes shared between tasks link their local
    labels, and these links form the contracted graph for the next iteration. High-degree nodes and
    giant components are never collected into one task, and long chains converge in a logarithmic
    number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        levels = []
        while not levels or not edges.isEmpty():
            local_labels = scratch.materialize(
                _label_local_components(edges, seed=len(levels))
            )
            labels = local_labels.groupBy("node").agg(
                *named_exprs(component="min(label)")
            )
            label_edges = join_null_safe(local_labels, labels, "node").where(
                "label != component"
            )
            edges = scratch.materialize(
                label_edges.selectExpr("label AS a", "component AS b").distinct()
            )
            levels.append(labels)

        result = levels.pop()
        for labels in reversed(levels):
            label_mapping = result.selectExpr(
                "node AS component", "component AS merged"
            )
            result = join_null_safe(labels, label_mapping, "component", "left").select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        return materialize(result)


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hashed node of its component within each chunk of edges."""

    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = (
            chunk[cols].to_numpy().ravel() for cols in (["a", "b"], ["ha", "hb"])
        )
        nodes, first_idx, endpoint_idx = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_idx], kind="stable")
        src, dst = np.argsort(hash_order)[endpoint_idx].reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame(
            {"node": nodes[hash_order], "label": nodes[hash_order][root]}
        )

    def label_partition(batches):
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            yield label_chunk(pd.concat(chunk))

    hashed_edges = edges.select(
        "a", "b", *named_exprs(ha=f"xxhash64(a, {seed})", hb=f"xxhash64(b, {seed})")
    )
    return hashed_edges.mapInPandas(label_partition, "node bigint, label bigint")
