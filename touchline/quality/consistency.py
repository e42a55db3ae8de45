"""Jobs that find records which are individually valid but inconsistent with other records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.models.histories import compute_transfer_windows
from touchline.models.versions import get_latest_appearances, get_latest_valuations
from touchline.operators.joins import lookup
from touchline.operators.ordered import Lag
from touchline.sources.raw import RawTables, scan_source


def reconcile_appearance_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per club, date or competition mismatch between an appearance and its game.

    The models use the appearance's values as is: an incorrect club is silently treated as the away
    side, and an incorrect competition creates a separate fact row.
    """
    raw = RawTables(spark, data_dir)
    games = raw["raw_games"].selectExpr(
        "game_id",
        "home_club_id",
        "away_club_id",
        "date AS game_day",
        "competition_id AS played_in",
    )
    comparisons = """
        stack(3,
            'player_club_id', player_club_id NOT IN (home_club_id, away_club_id),
                string(player_club_id), home_club_id || ' or ' || away_club_id,
            'date', date != game_day, string(date), string(game_day),
            'competition_id', competition_id != played_in, competition_id, played_in
        ) AS (column_name, differs, appearance_value, game_value)
    """
    return (
        lookup(
            get_latest_appearances(raw["raw_appearances"]), games, "game_id", "inner"
        )
        .selectExpr("player_id", "appearance_id", "game_id", comparisons)
        .where("differs")
        .drop("differs")
    )


def transfer_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in transfer history, where a player leaves a club other than the one last joined."""
    previous_transfer = {
        "joined_on": Lag("transfer_date"),
        "joined_club_id": Lag("to_club_id"),
    }
    transfers = compute_transfer_windows(
        scan_source(spark, data_dir, "raw_transfers"), previous_transfer
    )
    return transfers.where("from_club_id != joined_club_id").selectExpr(
        "player_id",
        *previous_transfer,
        "transfer_date AS left_on",
        "from_club_id AS left_club_id"
    )


def valuation_spikes(spark: SparkSession, data_dir: str, factor: int = 4) -> DataFrame:
    """Find likely typos: valuations at least `factor` times above or below both adjacent values."""
    valuations = get_latest_valuations(
        scan_source(spark, data_dir, "raw_player_valuations")
    )
    player_window = Window.partitionBy("player_id").orderBy("date")
    value = F.col("market_value_in_eur")
    adjacent_cols = ["previous_value", "next_value"]
    return (
        valuations.where(value > 0)
        .select(
            "player_id",
            "date",
            value,
            F.lag(value).over(player_window).alias("previous_value"),
            F.lead(value).over(player_window).alias("next_value"),
        )
        .dropna()
        .where(
            (value >= factor * F.greatest(*adjacent_cols))
            | (factor * value <= F.least(*adjacent_cols))
        )
    )
