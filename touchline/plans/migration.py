"""Migrate tables between namespaces without risking data loss in the source or destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from touchline.frames import (
    map_concurrently,
    local_frame,
    named_exprs,
    quoted,
    union_all,
)
from touchline.sources.raw import Tables
from touchline.storage.namespace import Namespace
from touchline.storage.scratch import Scratch

# Number of hash buckets used to verify a copy. Each bucket is checksummed separately.
CHECKSUM_BUCKETS = 4096

_RETIREMENT_SCHEMA = """
    table_name string, action string, source_rows bigint, copy_rows bigint, missing_rows bigint,
    matches boolean
"""


def clone_tables(
    spark: SparkSession, tables: Tables, destination: str
) -> dict[str, str]:
    """Copy tables missing from `destination`. Return each table's action: `exists` or `copied`."""
    copies = Namespace(spark, destination)
    names = list(tables)
    if successor := copies.successor():
        raise FileExistsError(f"{destination} was retired in favour of {successor}")

    def clone_table(name: str) -> str:
        if name in copies:
            return "exists"
        copies.table(name).create(tables[name])
        return "copied"

    return dict(zip(names, map_concurrently(spark, clone_table, names)))


def reconcile_row_counts(sources: Tables, copies: Tables) -> DataFrame:
    """Compare source and copy row counts per table, with the copy's latest load time, if any."""

    def compute_stats(name: str) -> list[DataFrame]:
        table_name = F.lit(name).alias("table_name")
        copy_df = copies[name]
        load_time_expr = (
            "loaded_timestamp" if "loaded_timestamp" in copy_df.columns else "NULL"
        )
        return [
            sources[name].agg(table_name, *named_exprs(source="count(*)")),
            copy_df.agg(
                table_name,
                *named_exprs(
                    copy="count(*)", latest=f"max({load_time_expr}::timestamp_ntz)"
                ),
            ),
        ]

    stats_df = union_all(df for name in sources for df in compute_stats(name))
    return stats_df.groupBy("table_name").agg(
        *named_exprs(
            source_rows="sum(source)",
            copy_rows="sum(copy)",
            matches="sum(source) = sum(copy)",
            max_loaded_at="max(latest)",
        )
    )


def migrate_raw_tables(
    spark: SparkSession, data_dir: Tables | str, destination: str
) -> DataFrame:
    """Copy tables missing from `destination` and reconcile all row counts against the source.

    Discovers every table in `data_dir`, with or without a declared schema. Existing destination
    tables are never modified, even if stale; `matches` is false when the row counts differ.
    """
    sources = dict(
        Namespace(spark, data_dir) if isinstance(data_dir, str) else data_dir
    )
    if not sources:
        raise FileNotFoundError(f"no tables in {data_dir}")
    actions = clone_tables(spark, sources, destination)
    return local_frame(spark, actions.items(), "table_name string, action string").join(
        reconcile_row_counts(sources, Namespace(spark, destination)), "table_name"
    )


def retire_namespace(spark: SparkSession, data_dir: str, destination: str) -> DataFrame:
    """Copy all tables to `destination` and drop the sources only if every copy is verified.

    Every source row, including duplicates, must be in the copy; on any mismatch nothing is dropped.
    Results are appended to `<destination>/_retirements` before any drop. The tables and then the
    namespace are logically dropped for all readers; file deletion is left to retention.
    """
    source = Namespace(spark, data_dir)
    copies = Namespace(spark, destination)
    if f"{copies.folder.absolute()}/".startswith(f"{source.folder.absolute()}/"):
        raise ValueError(
            "the destination must lie outside the namespace that is retired"
        )
    if not source.folder.exists():
        raise FileNotFoundError(f"no folder at {data_dir}")
    source_tables = dict(source)
    actions = clone_tables(spark, source_tables, destination)

    def verify_copy(name: str) -> tuple:
        source_count, copy_count, missing_count = _compare_tables(
            source_tables[name], copies[name]
        )
        return (
            name,
            actions[name],
            source_count,
            copy_count,
            missing_count,
            source_count == copy_count and not missing_count,
        )

    results = map_concurrently(spark, verify_copy, actions)
    report_df = copies.table("_retirements").append(
        local_frame(spark, results, _RETIREMENT_SCHEMA)
    )
    if all_verified := all(matches for *_, matches in results):
        for name in actions:
            source.table(name).drop()
        source.retire(copies.folder.absolute())
    return report_df.withColumn("source_dropped", F.lit(all_verified))


def _compare_tables(source_df: DataFrame, copy_df: DataFrame) -> tuple[int, int, int]:
    """Return the counts of source rows, copy rows and source rows missing from the copy.

    A bucket is assumed to match if both sides have the same row count and the same sums of two
    64-bit row hashes. Only rows in the remaining buckets are shuffled and compared individually.
    """
    if sorted(source_df.dtypes) != sorted(copy_df.dtypes):
        source_count = source_df.count()
        return source_count, copy_df.count(), source_count
    columns = list(map(quoted, source_df.columns))
    row_expr = f"struct({', '.join(columns)}) AS row"
    hash_args = ", ".join(f"row.{name}, row.{name} IS NULL" for name in columns)
    combined_df = source_df.selectExpr(row_expr, "1 own", "0 copied").union(
        copy_df.selectExpr(row_expr, "0", "1")
    )
    combined_df = combined_df.selectExpr(
        "*", f"pmod(hash({hash_args}), {CHECKSUM_BUCKETS}) AS bucket"
    )
    checksum_diffs = [
        f"sum((own - copied) * xxhash64({salt}, {hash_args})::decimal(19,0))"
        for salt in (1, 2)
    ]
    mismatch_expr = " OR ".join(
        f"{diff} != 0" for diff in ["sum(own - copied)", *checksum_diffs]
    )
    # Spark's hash functions ignore null positions in nested values, so compare every row.
    if not all(isinstance(field.dataType, AtomicType) for field in source_df.schema):
        mismatch_expr = "true"
    count_exprs = named_exprs(own="sum(own)", copied="sum(copied)")
    with Scratch(source_df.sparkSession) as scratch:
        buckets_df = scratch.materialize(
            combined_df.groupBy("bucket").agg(
                *named_exprs(differs=mismatch_expr), *count_exprs
            )
        )
        totals_df = buckets_df.selectExpr(
            "nvl(sum(own), 0)", "nvl(sum(copied), 0)", "any(differs)"
        )
        source_count, copy_count, has_mismatch = totals_df.first()
        if not has_mismatch:
            return source_count, copy_count, 0
        candidates_df = combined_df.join(
            F.broadcast(buckets_df.where("differs")), "bucket", "left_semi"
        )
        row_counts_df = candidates_df.groupBy("row").agg(*count_exprs)
        return (
            source_count,
            copy_count,
            row_counts_df.selectExpr("sum(greatest(own - copied, 0))").first()[0],
        )
