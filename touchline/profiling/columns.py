"""Column-level profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from touchline.operators.aggregates import sums_or_zero
from touchline.operators.dedupe import top_n_per_group
from touchline.operators.frequencies import value_counts
from touchline.profiling.selection import (
    COLUMN_KEY,
    MEASURES,
    list_columns,
    select_columns_by_type,
    per_column,
    read_raw_columns,
)
from touchline.session import limit_task_size
from touchline.sources.raw import RAW_COLUMNS, RawTables, Tables
from touchline.storage.scratch import materialize

_SKEWNESS = "if(min({x}) < max({x}), skewness({x}), NULL)"


def describe_columns(tables: Tables) -> DataFrame:
    """Count each column's rows, nulls, exact distinct values and values that occur only once."""
    stats_df = (
        value_counts(tables)
        .groupBy(*COLUMN_KEY)
        .agg(
            *sums_or_zero(
                row_count="row_count",
                null_count="if(value IS NULL, row_count, 0)",
                distinct_count="int(value IS NOT NULL)",
                single_count="int(value IS NOT NULL AND row_count = 1)",
            )
        )
    )
    return list_columns(tables).join(stats_df, COLUMN_KEY, "left").fillna(0)


def describe_numbers(tables: Tables) -> DataFrame:
    """Compute the range, moments, zero count and negative count of each numeric column.

    Skewness and kurtosis use the population formulas.
    """
    return per_column(
        select_columns_by_type(tables, NumericType),
        value_count="count({x})",
        zero_count="count_if({x} = 0)",
        negative_count="count_if({x} < 0)",
        minimum="double(min({x}))",
        maximum="double(max({x}))",
        mean="avg(double({x}))",
        std_dev="stddev_samp({x})",
        skewness=_SKEWNESS,
        kurtosis="if(min({x}) < max({x}), kurtosis({x}), NULL)",
    )


def describe_text(tables: Tables) -> DataFrame:
    """Compute length statistics and blank, padded, non-ASCII and word counts per string column.

    Lengths are measured in code points.
    """
    word_count_expr = (
        "if(contains({x}, ' '), regexp_count({x}, '[^ ]+'), int({x} != ''))"
    )
    return per_column(
        select_columns_by_type(tables, StringType),
        value_count="count({x})",
        blank_count="count_if(trim({x}) = '')",
        padded_count="count_if(trim({x}) NOT IN ('', {x}))",
        non_ascii_count="count_if(octet_length({x}) > length({x}))",
        word_count=f"coalesce(sum({word_count_expr}), 0)",
        min_length="bigint(min(length({x})))",
        max_length="bigint(max(length({x})))",
        mean_length="avg(length({x}))",
    )


def describe_top_values(tables: Tables, limit: int) -> DataFrame:
    """Return each column's most frequent values and their share of its non-null values."""
    counts_df = value_counts(tables).where("value IS NOT NULL")
    with limit_task_size(
        counts_df.sparkSession, sum(df.count() for df in tables.values())
    ):
        top_df = materialize(
            top_n_per_group(
                counts_df, COLUMN_KEY, [F.desc("row_count"), "value"], limit
            )
        )
    return top_df.join(per_column(tables, filled="count({x})"), COLUMN_KEY).selectExpr(
        *COLUMN_KEY,
        "place",
        "value AS value_text",
        "row_count AS value_count",
        "row_count / filled AS share",
    )


def describe_alerts(
    tables: Tables, missing_above: float, zeros_above: float, skewed_beyond: float
) -> DataFrame:
    """Return one row per column and data quality alert, with the metric that triggered it."""
    null_share = "null_count / row_count"
    numeric_stats_df = per_column(
        select_columns_by_type(tables, NumericType),
        zeros="avg(int({x} = 0))",
        skew=_SKEWNESS,
    )
    alert_rules = {
        "empty": ("distinct_count = 0", "distinct_count"),
        "constant": ("distinct_count = 1", "distinct_count"),
        "unique": ("distinct_count = row_count", "distinct_count"),
        "missing": (f"{null_share} > {missing_above}", null_share),
        "zeros": (f"zeros > {zeros_above}", "zeros"),
        "skewed": (f"abs(skew) > {skewed_beyond}", "skew"),
    }
    stack_args = ", ".join(
        f"'{alert}', if({condition}, double({metric}), NULL)"
        for alert, (condition, metric) in alert_rules.items()
    )
    return (
        describe_columns(tables)
        .where("row_count > 0")
        .join(numeric_stats_df, COLUMN_KEY, "left")
        .selectExpr(
            *COLUMN_KEY, f"stack({len(alert_rules)}, {stack_args}) AS (alert, measure)"
        )
        .where("measure IS NOT NULL")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row, null and exact distinct counts of every raw column."""
    return describe_columns(RawTables(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, moments, zero count and negative count of every raw measure."""
    return describe_numbers(read_raw_columns(spark, data_dir, MEASURES))


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lengths, blanks, padding, non-ASCII values and words in every raw string column."""
    return describe_text(RawTables(spark, data_dir))


def profile_top_values(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent values of each source column in raw appearances and players."""
    columns = {
        table: list(RAW_COLUMNS[table]) for table in ("raw_appearances", "raw_players")
    }
    return describe_top_values(read_raw_columns(spark, data_dir, columns), limit)


def profile_alerts(
    spark: SparkSession,
    data_dir: str,
    missing_above: float = 0.05,
    zeros_above: float = 0.5,
    skewed_beyond: float = 3.0,
) -> DataFrame:
    """Flag raw columns that are empty, constant, unique, often null, mostly zero or skewed."""
    return describe_alerts(
        RawTables(spark, data_dir), missing_above, zeros_above, skewed_beyond
    )
