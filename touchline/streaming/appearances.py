"""Streaming jobs that maintain tables derived from appearances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.dates import week_start
from touchline.models import direct
from touchline.models.definitions import MODELS
from touchline.models.versions import APPEARANCE_KEY
from touchline.operators.joins import flag_existing
from touchline.operators.projection import filter_not_null
from touchline.quality.contract import enforce_contract
from touchline.sources.raw import RAW_COLUMNS, RawTables, Tables
from touchline.storage.table import Table, open_table
from touchline.streaming.feed import DEFAULT_BACKFILL_BATCHES, open_feed
from touchline.streaming.sinks import stream_totals, stream_upsert
from touchline.streaming.versions import get_first_versions, get_latest_version_changes

SOURCE = "raw_appearances"

_TOTALS_COLUMNS = (
    *APPEARANCE_KEY,
    "competition_id",
    "goals",
    "assists",
    "minutes_played",
)
_WEEKLY_COLUMNS = (*APPEARANCE_KEY, "competition_id", "date", "goals", "minutes_played")
_QUALITY_COLUMNS = (
    *APPEARANCE_KEY,
    "game_id",
    "player_club_id",
    "goals",
    "assists",
    "source_file",
)


def _select_keyed_appearances(
    appearances: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return filter_not_null(appearances, APPEARANCE_KEY).select(
        *columns, "loaded_timestamp"
    )


def enriched_writer(
    appearances: DataFrame, raw: Tables, table: Table
) -> DataStreamWriter:
    """Enrich each batch from the static `raw` tables and upsert it, keeping the latest load."""
    model = MODELS["int_player_appearances"]

    def enrich(df: DataFrame) -> DataFrame:
        return enforce_contract(
            direct.enriched_appearances(raw, df), model.contract, model.name
        )

    return stream_upsert(
        appearances, enrich, table, [model.key], target_time=model.high_water_column
    )


def player_totals_writer(appearances: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain totals per player and competition. A correction retracts the values it replaces."""
    keyed_df = _select_keyed_appearances(appearances, _TOTALS_COLUMNS)
    sum_exprs = {
        "appearances": "sign",
        "goals": "sign * goals",
        "assists": "sign * assists",
        "minutes": "sign * minutes_played",
    }
    changes_df = get_latest_version_changes(
        keyed_df, APPEARANCE_KEY, "loaded_timestamp"
    )
    return stream_totals(changes_df, table, ["player_id", "competition_id"], sum_exprs)


def weekly_activity_writer(appearances: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain totals per competition and week played, using each appearance's first version."""
    keyed_df = _select_keyed_appearances(appearances, _WEEKLY_COLUMNS)
    deduped_df = get_first_versions(keyed_df, APPEARANCE_KEY, "loaded_timestamp")
    dated_df = deduped_df.where("date IS NOT NULL").withColumn(
        "week_start", week_start("date")
    )
    sum_exprs = {"appearances": "1", "goals": "goals", "minutes": "minutes_played"}
    return stream_totals(dated_df, table, ["competition_id", "week_start"], sum_exprs)


def load_quality_writer(
    appearances: DataFrame, raw: Tables, table: Table
) -> DataStreamWriter:
    """Maintain counts of invalid rows per source file."""

    def flag_foreign_keys(df: DataFrame) -> DataFrame:
        df = flag_existing(
            df, "player_club_id", raw["raw_clubs"], "club_id", "known_club"
        )
        df = flag_existing(
            df, "player_id", raw["raw_players"], "player_id", "known_player"
        )
        return flag_existing(df, "game_id", raw["raw_games"], "game_id", "known_game")

    sum_exprs = {
        "row_count": "1",
        "null_keys": "int(appearance_id IS NULL OR game_id IS NULL OR player_id IS NULL)",
        "unknown_players": "int(player_id IS NOT NULL AND NOT known_player)",
        "unknown_clubs": "int(player_club_id IS NOT NULL AND NOT known_club)",
        "unknown_games": "int(game_id IS NOT NULL AND NOT known_game)",
        "negative_measures": "int(goals < 0 OR assists < 0)",
    }
    max_exprs = {"last_loaded": "loaded_timestamp"}
    return stream_totals(
        appearances, table, ["source_file"], sum_exprs, max_exprs, flag_foreign_keys
    )


def stream_upsert_appearances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
) -> DataFrame:
    """Upsert streamed appearances and their corrections into the enriched appearance table.

    The result equals `int_player_appearances` regardless of arrival order.
    """
    table = open_table(spark, target)
    columns = [name for name in RAW_COLUMNS[SOURCE] if name != "player_name"]
    feed = open_feed(table, data_dir, {SOURCE: columns}, inbox, waves)
    feed.run(enriched_writer(feed.stream(SOURCE), RawTables(spark, data_dir), table))
    return table.read()


def stream_player_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
) -> DataFrame:
    """Update career totals per player and competition from each appearance's latest version.

    A correction retracts the values it replaces, and may move them to another competition.
    """
    table = open_table(spark, target)
    feed = open_feed(table, data_dir, {SOURCE: _TOTALS_COLUMNS}, inbox, waves)
    feed.run(player_totals_writer(feed.stream(SOURCE), table))
    return table.read()


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
) -> DataFrame:
    """Update appearances, goals and minutes per competition and week, ignoring resent rows.

    The first version of an appearance counts towards the week it was played, however late it
    arrives. Rows must arrive in load order.
    """
    table = open_table(spark, target)
    feed = open_feed(table, data_dir, {SOURCE: _WEEKLY_COLUMNS}, inbox, waves)
    feed.run(weekly_activity_writer(feed.stream(SOURCE), table))
    return table.read()


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
) -> DataFrame:
    """Count null keys, orphaned foreign keys and negative measures per incoming appearance file."""
    table = open_table(spark, target)
    feed = open_feed(table, data_dir, {SOURCE: _QUALITY_COLUMNS}, inbox, waves)
    feed.run(
        load_quality_writer(feed.stream(SOURCE), RawTables(spark, data_dir), table)
    )
    return table.read()
