"""Exact quantiles and percent ranks, computed from value counts.

Spark's exact `percentile` holds all distinct values of a group in one task, and `percent_rank`
sorts all rows of a group in one task. Running totals over value counts avoid both bottlenecks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import (
    RunningSum,
    PartitionSum,
    compute_window_measures,
)


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add per-group `rows_below` and `total_rows` to materialized counts (`value`, `row_count`)."""
    measures = {
        "rows_below": RunningSum("row_count"),
        "total_rows": PartitionSum("row_count"),
    }
    cumulative_df = compute_window_measures(counts, group_cols, ["value"], measures)
    return cumulative_df.withColumn("rows_below", F.expr("rows_below - row_count"))


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group, interpolating linearly between adjacent values."""

    def build_quantile_expr(probability: float) -> Column:
        position = f"({probability}BD * (total_rows - 1))"
        lower = f"max(if(rows_below <= floor({position}), value, NULL))"
        upper = f"max(if(rows_below <= ceil({position}), value, NULL))"
        return F.expr(f"{lower} + ({upper} - {lower}) * max(double({position} % 1))")

    quantiles = [
        build_quantile_expr(p).alias(name) for name, p in probabilities.items()
    ]
    return cumulative_counts(counts, group_cols).groupBy(*group_cols).agg(*quantiles)
