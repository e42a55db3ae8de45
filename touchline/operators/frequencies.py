"""Count values across many columns and tables with one scan per table and a single shuffle."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import quoted, text_literal, union_all
from touchline.operators.hashes import find_duplicate_hashes, with_hash
from touchline.operators.joins import filter_by_keys
from touchline.storage.scratch import materialize


def value_counts(
    tables: Mapping[str, DataFrame],
    output_type: str = "string",
    earliest: str | None = None,
    only_repeated: bool = False,
) -> DataFrame:
    """Return the `row_count` of each `value`, including null, per `table_name` and `column_name`.

    Values are grouped in their original type and then cast to `output_type`. The column named by
    `earliest` is not counted; instead its minimum is returned for each value. Map-side aggregation
    means that a frequent value shuffles only one row per task. With `only_repeated`, values that
    occur once are excluded, and only their hashes are shuffled.
    """
    passthrough_cols = [earliest] if earliest else []
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if name != earliest
    ]
    dtypes = list(dict.fromkeys(dtype for _, _, dtype in columns))
    value_cols = [f"slot_{i}" for i in range(len(dtypes))]

    def unpivot_table(table: str) -> DataFrame:
        """Unpivot to one row per value, with a column index and one value column per data type."""
        stack_args = [
            ", ".join(
                [
                    str(i),
                    *(
                        _column_or_null_sql(name, dtype, target_dtype)
                        for target_dtype in dtypes
                    ),
                ]
            )
            for i, (source_table, name, dtype) in enumerate(columns)
            if source_table == table
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, {', '.join(value_cols)})"
        return tables[table].selectExpr(stack_expr, *map(quoted, passthrough_cols))

    unpivoted = union_all(map(unpivot_table, tables))
    group_cols = ["column_no", *value_cols]
    aggregates = [
        F.count("*").alias("row_count"),
        *[F.min(name).alias(name) for name in passthrough_cols],
    ]
    if only_repeated:
        counts = (
            find_duplicate_candidates(unpivoted, group_cols)
            .groupBy(*group_cols)
            .agg(*aggregates)
            .where("row_count > 1")
        )
    else:
        counts = unpivoted.groupBy(*group_cols).agg(*aggregates)
    table_names, column_names, _ = zip(*columns)
    return counts.selectExpr(
        f"elt(column_no + 1, {', '.join(map(text_literal, table_names))}) AS table_name",
        f"elt(column_no + 1, {', '.join(map(text_literal, column_names))}) AS column_name",
        f"coalesce({', '.join(f'cast({value_col} AS {output_type})' for value_col in value_cols)}) AS value",
        "row_count",
        *map(quoted, passthrough_cols),
    )


def _column_or_null_sql(column: str, dtype: str, target_dtype: str) -> str:
    return quoted(column) if dtype == target_dtype else f"cast(NULL AS {target_dtype})"


def column_pairs(df: DataFrame) -> list[tuple[str, str]]:
    """Return all pairs of column names, each in alphabetical order."""
    return list(combinations(sorted(df.columns), 2))


def pair_counts(df: DataFrame, output_type: str = "string") -> DataFrame:
    """Return the `row_count` of each non-null value pair (`a`, `b`) per `column_a` and `column_b`.

    Identical rows are pre-aggregated, so fewer rows have to be exploded into column pairs.
    """
    stack_args = [
        f"{text_literal(a)}, {text_literal(b)}, "
        f"cast({quoted(a)} AS {output_type}), cast({quoted(b)} AS {output_type})"
        for a, b in column_pairs(df)
    ]
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_rows"))
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_a, column_b, a, b)",
            "_rows",
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("column_a", "column_b", "a", "b")
        .agg(F.sum("_rows").alias("row_count"))
    )


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on `columns`, plus rare false positives from hash collisions.

    Only hashes are counted, and rows with a unique hash are rarely shuffled. Callers must follow
    up with an exact comparison, which then has few rows to process.
    """
    hashed_df = with_hash(df, columns)
    return filter_by_keys(
        hashed_df, materialize(find_duplicate_hashes(hashed_df))
    ).drop("_hash")
