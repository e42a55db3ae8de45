"""Pairwise column correlations and associations, computed from joint frequency counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import local_frame, named_exprs, union_all
from touchline.operators.frequencies import column_pairs, pair_counts
from touchline.operators.joins import join_null_safe
from touchline.operators.quantiles import cumulative_counts
from touchline.profiling.selection import MEASURES, read_raw_columns
from touchline.sources.raw import Tables
from touchline.storage.scratch import materialize

PAIR_KEY = ["table_name", "column_a", "column_b"]
PLAYER_CATEGORIES = ("country_of_citizenship", "foot", "position", "sub_position")

_SIDE_KEY = [*PAIR_KEY, "side"]


def _joint_counts(tables: Tables, cast_type: str) -> DataFrame:
    return materialize(
        union_all(
            pair_counts(df, cast_type).withColumn("table_name", F.lit(table))
            for table, df in tables.items()
            if len(df.columns) > 1
        )
    )


def _marginal_counts(joint_df: DataFrame) -> DataFrame:
    unpivoted_df = joint_df.unpivot(
        [*PAIR_KEY, "row_count"], ["a", "b"], "side", "value"
    )
    return unpivoted_df.groupBy(*_SIDE_KEY, "value").agg(
        *named_exprs(row_count="sum(row_count)")
    )


def _with_marginals(
    joint_df: DataFrame, marginals_df: DataFrame, **exprs: str
) -> DataFrame:
    """Add the marginal statistics in `exprs` to each value pair as `<name>_a` and `<name>_b`."""
    for side in ("a", "b"):
        side_df = marginals_df.where(F.col("side") == side).selectExpr(
            *PAIR_KEY,
            f"value AS {side}",
            *[f"{sql} AS {name}_{side}" for name, sql in exprs.items()],
        )
        joint_df = join_null_safe(joint_df, side_df, [*PAIR_KEY, side])
    return joint_df


def _fill_missing_pairs(tables: Tables, stats_df: DataFrame) -> DataFrame:
    """Add a zero-count row to `stats_df` for each column pair with no complete observations."""
    pairs = [
        (table, *pair) for table, df in tables.items() for pair in column_pairs(df)
    ]
    all_pairs_df = local_frame(
        stats_df.sparkSession, pairs, ", ".join(f"{name} string" for name in PAIR_KEY)
    )
    count_cols = [name for name, dtype in stats_df.dtypes if dtype == "bigint"]
    return all_pairs_df.join(stats_df, PAIR_KEY, "left").fillna(0, count_cols)


def describe_correlations(tables: Tables) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of numeric columns in a table."""
    joint_df = _joint_counts(tables, "double")
    marginals_df = materialize(_marginal_counts(joint_df))
    means_df = marginals_df.groupBy(*_SIDE_KEY).agg(
        *named_exprs(mean="sum(value * row_count) / sum(row_count)")
    )
    centred_df = _with_marginals(
        joint_df,
        materialize(
            cumulative_counts(marginals_df, _SIDE_KEY).join(
                F.broadcast(means_df), _SIDE_KEY
            )
        ),
        value="value - mean",
        rank="rows_below + (row_count - total_rows) / 2",
    )

    def build_correlation_expr(prefix: str) -> str:
        def sum_products(left: str, right: str) -> str:
            return f"sum(row_count * {prefix}_{left} * {prefix}_{right})"

        ratio = f"{sum_products('a', 'b')} / sqrt({sum_products('a', 'a')} * {sum_products('b', 'b')})"
        return f"if(min(a) < max(a) AND min(b) < max(b), {ratio}, NULL)"

    aggs = named_exprs(
        pair_count="sum(row_count)",
        pearson=build_correlation_expr("value"),
        spearman=build_correlation_expr("rank"),
    )
    return _fill_missing_pairs(tables, centred_df.groupBy(*PAIR_KEY).agg(*aggs))


def describe_associations(tables: Tables) -> DataFrame:
    """Compute chi-square and Cramér's V for each pair of categorical columns in a table.

    Chi-square is computed as the sum of `observed * (observed - expected) / expected`. Unobserved
    combinations contribute zero in this equivalent form, so they need not be enumerated.
    """
    joint_df = _joint_counts(tables, "string")
    marginals_df = materialize(_marginal_counts(joint_df))
    totals_df = marginals_df.groupBy(*PAIR_KEY).agg(
        *named_exprs(
            pair_count="sum(row_count) div 2",
            levels_a="count_if(side = 'a')",
            levels_b="count_if(side = 'b')",
        )
    )
    observed_expected_ratio = (
        "double(row_count) * pair_count / (double(rows_a) * rows_b)"
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    chi_square = f"greatest(sum(row_count * ({observed_expected_ratio} - 1)), 0)"
    stats_df = (
        _with_marginals(joint_df, marginals_df, rows="row_count")
        .join(F.broadcast(totals_df), PAIR_KEY)
        .groupBy(*totals_df.columns)
        .agg(*named_exprs(chi_square=f"if({min_dof} > 0, {chi_square}, NULL)"))
        .withColumn(
            "cramers_v", F.expr(f"sqrt(try_divide(chi_square / pair_count, {min_dof}))")
        )
    )
    return _fill_missing_pairs(tables, stats_df)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the measures of each raw table.

    Each pair uses the rows where both values are non-null. The result is null if either column is
    constant over those rows.
    """
    return describe_correlations(read_raw_columns(spark, data_dir, MEASURES))


def profile_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise association between player country, foot, position and sub-position."""
    tables = read_raw_columns(spark, data_dir, {"raw_players": PLAYER_CATEGORIES})
    return describe_associations(tables).drop("table_name")
