"""Run data quality checks in batches and count their failures.

Running one query per check would scan each table repeatedly. Instead, single-column checks share
one value-count pass, so joins to parent tables only process distinct keys, and a table's remaining
row-level checks share one aggregation. Aggregating does not reduce the key columns of a large
table, so their uniqueness is checked separately using hashes. This runs per table, because the
combined duplicate keys of all tables would saturate the filter that selects candidate rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import map_concurrently, local_frame, named_exprs, union_all
from touchline.operators.frequencies import value_counts
from touchline.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    RowCheck,
    Unique,
)
from touchline.session import fits_broadcast_threshold
from touchline.sources.raw import Tables

PASS, FAIL = "pass", "fail"

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"
# Check type -> (failure predicate on value counts before the parent anti-join, failures per value).
_VALUE_CHECKS = {
    NotNull: ("value IS NULL", "row_count"),
    Unique: ("value IS NOT NULL AND row_count > 1", "1"),
    AcceptedValues: ("NOT array_contains(accepted, value)", "1"),
    Relationship: ("value IS NOT NULL", "row_count"),
}


def count_failures(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> dict[Check, int]:
    """Return the failure count for each check."""
    unique_checks = [check for check in checks if type(check) is Unique]
    large_tables = {
        table
        for table in _group_checks_by_table(unique_checks)
        if not fits_broadcast_threshold(tables[table])
    }
    large_key_checks = [check for check in unique_checks if check.table in large_tables]
    value_checks = [
        check
        for check in checks
        if type(check) in _VALUE_CHECKS and check not in large_key_checks
    ]
    other_checks = [check for check in checks if type(check) not in _VALUE_CHECKS]
    row_checks = [check for check in other_checks if isinstance(check, RowCheck)]
    shared_batches = [
        (_count_value_failures, value_checks),
        (_count_row_failures, row_checks),
    ]
    batches = [batch for batch in shared_batches if batch[1]]
    batches += [
        (_count_value_failures, list(table_checks.values()))
        for table_checks in _group_checks_by_table(large_key_checks).values()
    ]
    batches += [
        (_count_single_check_failures, [check])
        for check in other_checks
        if not isinstance(check, RowCheck)
    ]

    def run_batch(batch) -> dict[Check, int]:
        count_fn, batch_checks = batch
        counts = dict(count_fn(tables, batch_checks).collect())
        return {check: counts.get(index, 0) for index, check in enumerate(batch_checks)}

    failure_counts = {
        check: n
        for result in map_concurrently(spark, run_batch, batches)
        for check, n in result.items()
    }
    return {check: failure_counts[check] for check in checks}


def build_check_report(spark: SparkSession, failures: dict[Check, int]) -> DataFrame:
    """Return one row per check with its failure count and status."""
    rows = [
        (check.table, check.column, check.name, count, FAIL if count else PASS)
        for check, count in failures.items()
    ]
    return local_frame(spark, rows, REPORT_SCHEMA)


def find_orphan_values(
    tables: Tables, relationships: Sequence[Relationship], earliest: str | None = None
) -> DataFrame:
    """Return `value_counts` for orphaned foreign keys, with each relationship's `check_no`."""
    counts = _count_values_per_check(tables, relationships, earliest).where(
        "value IS NOT NULL"
    )
    return _anti_join_parents(counts, tables, relationships).drop("kind", "accepted")


def _anti_join_parents(
    counts: DataFrame, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """For `Relationship` checks, drop the values that exist in the parent table."""
    parent_refs = [
        (c.parent, c.parent_column) if isinstance(c, Relationship) else None
        for c in checks
    ]
    distinct_parents = list(dict.fromkeys(parent_refs))
    key_dfs = [
        tables[parent[0]].select(F.lit(index), F.col(parent[1]).cast("string"))
        for index, parent in enumerate(distinct_parents)
        if parent
    ]
    if not key_dfs:
        return counts
    parent_keys = union_all(df.toDF("parent_no", "value") for df in key_dfs)
    parent_index = F.get(F.lit([*map(distinct_parents.index, parent_refs)]), "check_no")
    unmatched = counts.withColumn("parent_no", parent_index).join(
        parent_keys, parent_keys.columns, "left_anti"
    )
    return unmatched.drop("parent_no")


def _group_checks_by_table(checks: Iterable[Check]) -> dict[str, dict[int, Check]]:
    grouped: dict[str, dict[int, Check]] = {}
    for index, check in enumerate(checks):
        grouped.setdefault(check.table, {})[index] = check
    return grouped


def _count_values_per_check(
    tables: Tables, checks: Sequence[Check], earliest: str | None = None
) -> DataFrame:
    """Return the value counts of each checked column, repeated for each check on that column."""
    passthrough_cols = [earliest] if earliest else []
    compared_cols = {
        (check.table, check.column)
        for check in checks
        if not isinstance(check, NotNull)
    }

    def build_value_expr(table: str, name: str) -> Column:
        """Select the column, collapsing non-null values into one if it only has not-null checks."""
        value = (
            F.col(name)
            if (table, name) in compared_cols
            else F.when(F.isnotnull(name), "")
        )
        return value.alias(name)

    projections = {
        table: tables[table].select(
            *(build_value_expr(table, name) for name in names), *passthrough_cols
        )
        for table, table_checks in _group_checks_by_table(checks).items()
        for names in [sorted({check.column for check in table_checks.values()})]
    }
    duplicates_only = all(isinstance(check, Unique) for check in checks)
    counts = value_counts(projections, earliest=earliest, only_repeated=duplicates_only)
    check_metadata = local_frame(
        counts.sparkSession,
        [
            (
                check.table,
                check.column,
                index,
                check.name,
                getattr(check, "values", None),
            )
            for index, check in enumerate(checks)
        ],
        "table_name string, column_name string, check_no int, kind string, accepted array<string>",
    )
    return counts.join(F.broadcast(check_metadata), ["table_name", "column_name"])


def _count_row_failures(tables: Tables, checks: Sequence[RowCheck]) -> DataFrame:
    def evaluate_table(table: str, table_checks: dict[int, RowCheck]) -> DataFrame:
        stack_args = ", ".join(
            f"{index}, {check.violation}" for index, check in table_checks.items()
        )
        failing_rows = tables[table].where(
            " OR ".join(f"({check.violation})" for check in table_checks.values())
        )
        return failing_rows.selectExpr(
            f"stack({len(table_checks)}, {stack_args}) AS (check_no, failed)"
        )

    results = union_all(
        evaluate_table(*group) for group in _group_checks_by_table(checks).items()
    )
    return results.where("failed").groupBy("check_no").count()


def _count_value_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN kind = '{check_type.name}' AND {predicate} THEN {count_expr}"
        for check_type, (predicate, count_expr) in _VALUE_CHECKS.items()
    )
    counts = _count_values_per_check(tables, checks).withColumn(
        "n", F.expr(f"CASE {when_clauses} END")
    )
    return (
        _anti_join_parents(counts.where("n > 0"), tables, checks)
        .groupBy("check_no")
        .sum("n")
    )


def _count_single_check_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    (check,) = checks
    return check.offenders(tables).agg(*named_exprs(check_no="0", failures="count(*)"))
