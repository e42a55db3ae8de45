"""Helpers for selecting columns to profile and computing per-column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from touchline.frames import local_frame, quoted, text_literal, union_all
from touchline.sources.raw import RawTables, Tables

COLUMN_KEY = ["table_name", "column_name"]

# Numeric measures in the raw tables, excluding labels and identifiers.
MEASURES = {
    "raw_appearances": (
        "yellow_cards",
        "red_cards",
        "goals",
        "assists",
        "minutes_played",
    ),
    "raw_games": ("home_club_goals", "away_club_goals"),
    "raw_players": ("height_in_cm",),
    "raw_transfers": ("transfer_fee", "market_value_in_eur"),
    "raw_player_valuations": ("market_value_in_eur",),
}


def read_raw_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> Tables:
    """Read the given columns from each named raw table."""
    raw = RawTables(spark, data_dir)
    return {table: raw[table].select(*names) for table, names in columns.items()}


def select_columns_by_type(tables: Tables, dtype: type[DataType]) -> Tables:
    """Select each table's columns of type `dtype`, omitting tables that have none."""
    columns = {
        table: [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, dtype)
        ]
        for table, df in tables.items()
    }
    return {
        table: tables[table].select(*columns[table])
        for table in tables
        if columns[table]
    }


def list_columns(tables: Tables) -> DataFrame:
    """Return one row per column, with its 1-based `column_position`."""
    columns = [
        (table, name, position)
        for table, df in tables.items()
        for position, name in enumerate(df.columns, 1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return local_frame(
        spark, columns, "table_name string, column_name string, column_position bigint"
    )


def per_column(tables: Tables, **aggs: str) -> DataFrame:
    """Return one row of SQL aggregates per column, scanning each table once.

    In each expression in `aggs`, `{x}` is a placeholder for the column.
    """

    def aggregate_table(table: str, df: DataFrame) -> DataFrame:
        def build_stats_struct(name: str) -> str:
            exprs = [
                f"{sql.format(x=quoted(name))} AS {alias}"
                for alias, sql in aggs.items()
            ]
            return f"struct({text_literal(name)} AS column_name, {', '.join(exprs)})"

        wide_df = df.selectExpr(
            f"array({', '.join(map(build_stats_struct, df.columns))}) AS columns"
        )
        return wide_df.selectExpr(
            f"{text_literal(table)} AS table_name", "inline_outer(columns)"
        )

    return union_all(aggregate_table(table, df) for table, df in tables.items())
