"""Row-level profiling: null patterns and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted, text_literal, union_all
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.frequencies import find_duplicate_candidates
from touchline.sources.raw import RAW_COLUMNS, RawTables, Tables, scan_source


def describe_missing(tables: Tables) -> DataFrame:
    """Count each table's rows by their exact set of null columns, listed in `null_columns`."""

    def count_null_patterns(table: str, df: DataFrame) -> DataFrame:
        flags = {f"null_{index}": name for index, name in enumerate(df.columns)}
        name_exprs = ", ".join(
            f"if({flag}, {text_literal(name)}, NULL)" for flag, name in flags.items()
        )
        grouped = df.groupBy(
            *named_exprs(**{flag: f"{quoted(flags[flag])} IS NULL" for flag in flags})
        )
        return grouped.count().selectExpr(
            f"{text_literal(table)} AS table_name",
            f"concat_ws(',', {name_exprs}) AS null_columns",
            "count AS row_count",
        )

    counts_df = union_all(
        count_null_patterns(table, df) for table, df in tables.items()
    )
    totals_df = counts_df.groupBy("table_name").agg(
        *named_exprs(total="sum(row_count)")
    )
    return counts_df.join(F.broadcast(totals_df), "table_name").selectExpr(
        *counts_df.columns, "row_count / total AS share"
    )


def find_duplicate_records(
    df: DataFrame, content_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Find duplicates on `content_cols`, with row counts in `copies` and load counts in `loads`."""
    per_load_df = (
        find_duplicate_candidates(df, content_cols)
        .groupBy(*content_cols, load_col)
        .agg(*named_exprs(n="count(*)"))
    )
    counts_df = per_load_df.groupBy(*content_cols).agg(
        *named_exprs(copies="sum(n)", loads="count(*)")
    )
    return counts_df.where("copies > 1")


def describe_tables(tables: Tables) -> DataFrame:
    """Count each table's rows, columns, null cells, complete rows and duplicate rows.

    The duplicate count excludes the first occurrence of each row.
    """

    def compute_partial_stats(table: str, df: DataFrame) -> list[DataFrame]:
        label_col = F.lit(table).alias("table_name")
        null_count_expr = " + ".join(
            f"int({quoted(name)} IS NULL)" for name in df.columns
        )
        aggs = named_exprs(
            row_count="count(*)",
            column_count=f"{len(df.columns)}L",
            missing_cells=f"sum({null_count_expr})",
            complete_rows=f"count_if({null_count_expr} = 0)",
        )
        grouped = find_duplicate_candidates(df, df.columns).groupBy(
            *map(quoted, df.columns)
        )
        duplicate_counts_df = grouped.agg(*named_exprs(_surplus="count(*) - 1"))
        return [
            df.agg(label_col, *aggs),
            duplicate_counts_df.select(
                label_col, *named_exprs(duplicate_rows="_surplus")
            ),
        ]

    stats_df = union_all(
        partial_df
        for table, df in tables.items()
        for partial_df in compute_partial_stats(table, df)
    )
    return stats_df.groupBy("table_name").agg(
        *sums_or_zero(**{name: name for name in stats_df.columns[1:]})
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics per raw table."""
    return describe_tables(RawTables(spark, data_dir))


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each combination of null columns in each raw table."""
    return describe_missing(RawTables(spark, data_dir))


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appearance records that were ingested more than once with identical content."""
    appearances_df = scan_source(spark, data_dir, "raw_appearances")
    return find_duplicate_records(
        appearances_df, list(RAW_COLUMNS["raw_appearances"]), "loaded_timestamp"
    )
