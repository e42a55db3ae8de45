"""PageRank on a weighted, directed graph."""

from math import ceil, log

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.frames import local_frame, named_exprs, union_all
from touchline.operators.joins import join_null_safe
from touchline.storage.scratch import Scratch, materialize

TOLERANCE = 1e-13


def page_rank(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the `score` of every `node` from materialized `edges` (`source`, `target`, `weight`).

    Scores sum to 1. Dangling nodes (no outgoing edges) distribute their score uniformly across all
    nodes. Uses power iteration, with one join and one aggregation per iteration.
    """
    max_iterations = ceil(log(TOLERANCE) / log(damping))
    with Scratch(edges.sparkSession) as scratch:
        nodes = scratch.advance(
            edges.selectExpr(
                "stack(2, source, double(weight), target, 0D) AS (node, outgoing)"
            )
            .groupBy("node")
            .agg(*named_exprs(outgoing="sum(outgoing)"))
        )
        num_nodes, num_sources = nodes.selectExpr(
            "count(*)", "count_if(outgoing > 0)"
        ).first()
        if not num_nodes:
            return local_frame(edges.sparkSession, [], "node bigint, score double")
        ranks, outflow = (
            nodes.withColumn("score", F.lit(1 / num_nodes)),
            num_sources / num_nodes,
        )
        for _ in range(max_iterations):
            contributions = join_null_safe(edges, ranks, {"source": "node"}).selectExpr(
                "target AS node", "score * weight / outgoing AS received"
            )
            score = damping * F.sum("received") + (1 - damping * outflow) / num_nodes
            metrics = Observation()
            ranks = scratch.advance(
                union_all([contributions, ranks.withColumn("received", F.lit(0.0))])
                .groupBy("node")
                .agg(
                    *named_exprs(outgoing="max(outgoing)", before="max(score)"),
                    score.alias("score")
                )
                .observe(
                    metrics,
                    *named_exprs(
                        sent="sum(score * sign(outgoing))",
                        moved="sum(abs(score - before))",
                    )
                )
            )
            outflow = metrics.get["sent"]
            if metrics.get["moved"] < TOLERANCE:
                break
        return materialize(ranks.select("node", "score"))
