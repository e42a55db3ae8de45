"""Streaming job that tracks player market values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.frames import named_exprs, union_all
from touchline.models.versions import VALUATION_KEY
from touchline.operators.dedupe import latest_per_key, top_n_per_group
from touchline.storage.table import Table, open_table
from touchline.streaming.feed import DEFAULT_BACKFILL_BATCHES, open_feed
from touchline.streaming.sinks import stream_merge_aggregates

SOURCE_TABLE = "raw_player_valuations"

# Date, value and load time columns for a player's current and previous valuations.
_CURRENT_COLUMNS = ("valuation_date", "market_value_in_eur", "current_loaded")
_PREVIOUS_COLUMNS = ("previous_date", "previous_value", "previous_loaded")
_VALUATION_COLUMNS = ("date", "value", "loaded")
_SCHEMA = """
    player_id bigint,
    valuation_date date, market_value_in_eur decimal(18,2), current_loaded timestamp_ntz,
    previous_date date, previous_value decimal(18,2), previous_loaded timestamp_ntz,
    value_change decimal(19,2)
"""


def _get_latest_two_valuations(entries: DataFrame) -> DataFrame:
    deduped_df = latest_per_key(
        entries, VALUATION_KEY, ["loaded", "value", "is_stored"]
    )
    return top_n_per_group(deduped_df, ["player_id"], [F.desc("date")], 2)


def _get_changed_players(news: DataFrame, stored: DataFrame) -> DataFrame:
    unpivot_expr = f"stack(2, {', '.join(_CURRENT_COLUMNS + _PREVIOUS_COLUMNS)}) AS ({', '.join(_VALUATION_COLUMNS)})"
    existing_df = stored.selectExpr(
        "player_id", unpivot_expr, "true AS is_stored"
    ).where("date IS NOT NULL")
    pivot_exprs = {
        name: f"max(if(place = {rank}, {source_column}, NULL))"
        for rank, names in enumerate([_CURRENT_COLUMNS, _PREVIOUS_COLUMNS], 1)
        for name, source_column in zip(names, _VALUATION_COLUMNS)
    }
    return (
        _get_latest_two_valuations(union_all([news, existing_df]))
        .groupBy("player_id")
        .agg(*named_exprs(**pivot_exprs, unchanged="bool_and(is_stored)"))
        .where("NOT unchanged")
        .selectExpr(
            "player_id",
            *pivot_exprs,
            "market_value_in_eur - previous_value AS value_change",
        )
    )


def build_current_valuations_writer(
    valuations: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain each player's two latest valuations, regardless of arrival order.

    Valuation dates are never deleted, so an older valuation can never re-enter the latest two. The
    table's single row per player is therefore the only state required.
    """
    entries = valuations.selectExpr(
        "player_id",
        "date",
        "market_value_in_eur AS value",
        "loaded_timestamp AS loaded",
        "false AS is_stored",
    )
    table.declare(_SCHEMA)
    return stream_merge_aggregates(
        entries.dropna(),
        _get_latest_two_valuations,
        _get_changed_players,
        table,
        ["player_id"],
    )


def stream_current_valuations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
) -> DataFrame:
    """Update each player's current and previous market value, handling late and corrected rows."""
    table = open_table(spark, target)
    feed = open_feed(
        table,
        data_dir,
        {SOURCE_TABLE: [*VALUATION_KEY, "market_value_in_eur"]},
        inbox,
        waves,
    )
    feed.run(build_current_valuations_writer(feed.stream(SOURCE_TABLE), table))
    return table.read().drop("current_loaded", "previous_loaded")
