"""Publish views that SQL users can query by name.

Persistent names are backed by permanent views in the Spark catalog, because a view can be
switched to new files or a new definition in a single operation.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.frames import quoted, text_literal
from touchline.storage.files import Location

_OWNER_PROPERTY = "touchline.owner"


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view, without persisting its data."""
    df.createOrReplaceTempView(name)
    return df


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database for views if it does not exist. Its `folder` stays empty."""
    location = text_literal(Location(spark, folder).absolute())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location}")


def publish_view(
    spark: SparkSession,
    name: str,
    query: str,
    schema: StructType,
    description: str,
    owner: str = "",
) -> None:
    """Create or replace a permanent view, with column comments taken from `schema`."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} COMMENT {text_literal(field.metadata.get('comment', ''))}"
        for field in schema
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {text_literal(description)} "
        f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {text_literal(owner)}) AS {query}"
    )


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view from the catalog if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def get_view_owner(spark: SparkSession, name: str) -> str | None:
    """Return the `owner` a view was last published with, or None if the view does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER_PROPERTY)


def build_parquet_query(
    spark: SparkSession, path_filters: Mapping[str, str], schema: StructType
) -> str:
    """Build a query that unions filtered Parquet paths as `schema`. Missing columns are null."""

    def build_select(existing_columns: list[str]) -> str:
        return "SELECT " + ", ".join(
            f"{quoted(field.name) if field.name in existing_columns else 'NULL'}"
            f"::{field.dataType.simpleString()} AS {quoted(field.name)}"
            for field in schema
        )

    queries = [
        f"{build_select(existing_columns)} FROM parquet.{quoted(Location(spark, path).absolute())} WHERE {predicate}"
        for path, predicate in path_filters.items()
        if (existing_columns := _stored_columns(spark, path))
    ]
    return " UNION ALL ".join(queries) or f"{build_select([])} LIMIT 0"


def _stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the Parquet column names at `path`, or an empty list if it has no data files.

    A partitioned write of an empty DataFrame leaves a folder without data files.
    """
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
