"""Helpers for building DataFrames and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format a TIMESTAMP_NTZ SQL literal; `F.lit` would apply the system time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL, aliased by keyword: `df.agg(*named_exprs(total="sum(x)"))`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def aggregate_as_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly compute an aggregate and return it as a literal, enabling data skipping in scans."""
    result_df = df.agg(aggregate.alias("value"))
    return F.lit(result_df.selectExpr("string(value)").first()[0]).cast(
        result_df.schema[0].dataType
    )


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark has size statistics."""
    struct = as_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that large tables do not block small ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
