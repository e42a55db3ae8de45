"""Aggregate expressions for fact tables.

Every function except `filter_groups` returns aggregate columns, so any number of them can be
combined in a single `filter_groups` or `groupBy().agg()` call and share one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted, text_literal
from touchline.functions.numbers import rounded_ratio


def group_totals(count_alias: str, measures: Sequence[str]) -> list[Column]:
    """Count rows and sum each measure as `total_<measure>`, which is null if it has no values."""
    sums = {f"total_{name}": f"sum({quoted(name)})" for name in measures}
    return named_exprs(**{count_alias: "count(*)"}, **sums)


def sums_or_zero(**measures: str) -> list[Column]:
    """Sum each SQL expression, treating nulls as 0 and using its keyword as the alias."""
    return named_exprs(
        **{name: f"coalesce(sum({sql}), 0)" for name, sql in measures.items()}
    )


def conditional_counts(column: str, labels: Mapping[str, str]) -> list[Column]:
    """Count the rows where `column` equals each label. `labels` maps output names to labels."""
    conditions = {
        name: f"{quoted(column)} = {text_literal(label)}"
        for name, label in labels.items()
    }
    return named_exprs(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )


def average_per_row(measure: str, scale: int) -> Column:
    """Divide a measure's sum by the row count. Unlike `avg`, the denominator includes nulls."""
    return rounded_ratio(F.sum(measure), F.count("*"), scale)


def rate_per_unit(
    numerator: str, denominator: str, multiplier: int, scale: int
) -> Column:
    """Compute `multiplier * sum(numerator) / sum(denominator)`, or null if the divisor is zero."""
    return rounded_ratio(F.sum(numerator), F.sum(denominator), scale, multiplier)


def earliest_load_time(load_time_col: str) -> Column:
    """Return the earliest load timestamp in the group."""
    return F.min(load_time_col)


def filter_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    having: Column | str,
) -> DataFrame:
    """Aggregate by `group_cols` and keep the groups that satisfy `having`."""
    return df.groupBy(*group_cols).agg(*aggregates).where(having)
