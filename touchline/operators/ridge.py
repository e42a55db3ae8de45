"""Sparse ridge regression by conjugate gradients, scaling to as many unknowns as rows.

`terms` (`equation`, `unknown`, `weight`) has one row per (equation, unknown) pair. `targets`
(`equation`, `target`) has one row per equation. The solver minimises the sum of squared errors plus
an L2 term: each unknown's `penalty` times its squared value.

Iteration stops once the gradient norm is within `tolerance`. The error in each value is then
bounded by `tolerance` divided by the smallest penalty.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.operators.ridge_blocks import PackedBlockSolver
from touchline.session import SUBSET_KEY_JOIN_SETTINGS, session_settings
from touchline.storage.scratch import Scratch, materialize

MAX_STEPS = 2_000
# Approximate maximum number of terms a task holds as arrays. Blocks shrink to use idle cores.
BLOCK_TERMS = 1_500_000
SMALL_BLOCK_TERMS = 250_000
# A broadcast join would collect the entire solver state on the driver in every iteration.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

_STATE_COLUMNS = ("value", "residual", "direction", "image", "diagonal", "penalty")


def solve_ridge(
    terms: DataFrame,
    targets: DataFrame,
    penalty: Column,
    tolerance: float,
    near: Sequence[str] = (),
) -> DataFrame:
    """Solve for each `unknown`'s `value`. Terms are materialized once; no iteration shuffles them.

    Uses the Chronopoulos and Gear (1989) variant with a diagonal preconditioner, which computes all
    inner products in a single reduction. `near` lists columns of `targets` that cluster equations
    likely to share unknowns. It makes iterations cheaper and does not change the result.
    """
    spark = terms.sparkSession
    terms = terms.select("equation", "unknown", "weight")
    nnz, max_row_nnz = (
        terms.groupBy("equation").count().agg(F.sum("count"), F.max("count")).first()
    )
    with Scratch(spark) as scratch, session_settings(
        spark, SUBSET_KEY_JOIN_SETTINGS | NO_BROADCAST_SETTINGS
    ):
        if nnz and max_row_nnz <= BLOCK_TERMS:
            parallelism = min(
                spark.sparkContext.defaultParallelism, ceil(nnz / SMALL_BLOCK_TERMS)
            )
            num_blocks = max(2, parallelism, ceil(nnz / BLOCK_TERMS))
            solver = PackedBlockSolver(
                terms, targets, penalty, scratch, num_blocks, near
            )
        else:
            solver = RowwiseSolver(terms, targets, penalty, scratch)
        prev_rho = beta = alpha = 0.0
        for _ in range(MAX_STEPS):
            residual_norm, rho, curvature = solver.advance(beta, alpha)
            if residual_norm is None or residual_norm <= tolerance:
                return materialize(solver.values())
            beta = rho / prev_rho if prev_rho else 0.0
            alpha = (
                rho / (curvature - beta * rho / alpha) if prev_rho else rho / curvature
            )
            prev_rho = rho
    raise ArithmeticError(f"no solution within {MAX_STEPS} steps")


class RowwiseSolver:
    """A solver with one row per term. It is slower, but lets an equation span multiple blocks."""

    def __init__(
        self, terms: DataFrame, targets: DataFrame, penalty: Column, scratch: Scratch
    ):
        self._scratch = scratch
        self._terms = partition_into_blocks(terms, scratch)
        initial_aggs = named_exprs(
            residual="sum(weight * target)",
            squares="sum(weight * weight)",
            blocks="collect_set(block)",
        )
        self._state = scratch.advance(
            self._terms.join(targets.select("equation", "target"), "equation")
            .groupBy("unknown")
            .agg(*initial_aggs)
            .withColumn("penalty", penalty.cast("double"))
            .selectExpr(
                "*",
                "0D value",
                "0D direction",
                "0D image",
                "squares + penalty diagonal",
            )
        )

    def advance(self, beta: float, alpha: float) -> tuple[float | None, ...]:
        """Run one iteration and return the new residual norm, rho and curvature.

        `beta` weights the previous search direction and `alpha` is the step size. Rho (`fit`) is
        the inner product of the residual and the preconditioned residual.
        """
        state = _update_state(self._state, beta, alpha) if alpha else self._state
        metrics = Observation()
        metric_exprs = named_exprs(
            error="sqrt(sum(residual * residual))",
            fit="sum(residual * residual / diagonal)",
            curvature="sum(residual * response / diagonal)",
        )
        next_state = with_response(state, self._terms).observe(metrics, *metric_exprs)
        self._state = self._scratch.advance(next_state)
        return tuple(metrics.get[name] for name in ("error", "fit", "curvature"))

    def values(self) -> DataFrame:
        """Return the current `value` of every `unknown`."""
        return self._state.select("unknown", "value")


def partition_into_blocks(terms: DataFrame, scratch: Scratch) -> DataFrame:
    """Range-partition the terms into evenly sized blocks and store them bucketed by `block`."""
    keys = ["equation", "unknown"]
    partitioned_df = terms.select(*keys, "weight").repartitionByRange(*keys)
    blocked_df = scratch.materialize(
        partitioned_df.withColumn("block", F.spark_partition_id())
    )
    return scratch.bucketed(blocked_df, "block", max(1, len(blocked_df.inputFiles())))


def with_response(state: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `response`: the product of the normal matrix and the preconditioned residual.

    The terms are not shuffled. Each value is sent once to every block that uses it, and each block
    returns one partial sum per equation or unknown, so hot keys do not cause skew.
    """
    scaled = state.selectExpr(
        "explode(blocks) AS block", "unknown", "residual / diagonal AS probe"
    )
    equation_sums = (
        terms.join(scaled, ["block", "unknown"])
        .groupBy("block", "equation")
        .agg(*named_exprs(effect="sum(weight * probe)"))
        .groupBy("equation")
        .agg(*named_exprs(effect="sum(effect)", blocks="collect_list(block)"))
        # Re-create `equation` so that Spark does not shuffle the terms to match this partitioning.
        .selectExpr(
            "inline(transform(blocks, block -> (block AS block, equation)))", "effect"
        )
    )
    partials = [
        terms.join(equation_sums, ["block", "equation"])
        .groupBy("block", "unknown")
        .agg(*named_exprs(response="sum(weight * effect)")),
        state.selectExpr(
            "unknown",
            "blocks",
            *_STATE_COLUMNS,
            "penalty * residual / diagonal AS response",
        ),
    ]
    sums = {name: f"sum({name})" for name in (*_STATE_COLUMNS, "response")}
    return (
        union_all(partials)
        .groupBy("unknown")
        .agg(*named_exprs(**sums, blocks="max(blocks)"))
    )


def _update_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction_df = state.selectExpr(
        "* EXCEPT (direction, image)",
        f"residual / diagonal + {beta}D * direction AS direction",
        f"response + {beta}D * image AS image",
    )
    return direction_df.selectExpr(
        "* EXCEPT (value, residual)",
        f"value + {alpha}D * direction AS value",
        f"residual - {alpha}D * image AS residual",
    )
