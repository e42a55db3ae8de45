"""Staging models: add surrogate keys, standardize column names and fill defaults.

Duplicates and older versions are kept. Only games and appearances are filtered, to drop rows that
reference an unknown club or player.
"""

from datetime import date

from pyspark.sql import DataFrame

from touchline.functions.dates import age_as_of, cast_date
from touchline.functions.keys import surrogate_key
from touchline.models import contracts
from touchline.operators.joins import (
    drop_orphans,
    semi_join_parent,
    keep_valid_references,
)
from touchline.operators.projection import fill_defaults

# The default for missing text, and the ID of the "no club" placeholder.
UNKNOWN = "Unknown"
NO_CLUB_ID = 0

# Valid playing positions. The source uses `Missing` when the position is unknown.
PLAYING_POSITIONS = ("Attack", "Defender", "Goalkeeper", "Midfield")


def stg_players(raw_players: DataFrame, as_of: date | None = None) -> DataFrame:
    """Stage players with their age on `as_of`, which defaults to today."""
    players = fill_defaults(raw_players, {"foot": UNKNOWN}).withColumnsRenamed(
        {"name": "player_name", "country_of_citizenship": "nationality"}
    )
    derived_cols = {
        "player_sk": surrogate_key("player_id"),
        "date_of_birth": cast_date("date_of_birth"),
        "age_in_years": age_as_of("date_of_birth", as_of),
    }
    return players.withColumns(derived_cols).select(contracts.PLAYERS.names)


def stg_clubs(raw_clubs: DataFrame) -> DataFrame:
    """Stage clubs, leaving monetary columns as unparsed source strings."""
    clubs = fill_defaults(raw_clubs, {"coach_name": UNKNOWN})
    return clubs.withColumn("club_sk", surrogate_key("club_id")).select(
        contracts.CLUBS.names
    )


def stg_competitions(raw_competitions: DataFrame) -> DataFrame:
    """Stage competitions (leagues and cups)."""
    competitions = raw_competitions.withColumn(
        "competition_sk", surrogate_key("competition_id")
    )
    return competitions.select(contracts.COMPETITIONS.names)


def stg_games(raw_games: DataFrame, raw_clubs: DataFrame) -> DataFrame:
    """Stage games whose home and away clubs both exist."""
    club_ref = (raw_clubs, "club_id")
    games = keep_valid_references(
        raw_games, {"home_club_id": club_ref, "away_club_id": club_ref}
    )
    derived_cols = {"game_sk": surrogate_key("game_id"), "game_date": cast_date("date")}
    return games.withColumns(derived_cols).select(contracts.GAMES.names)


def stage_appearances_with_known_clubs(
    raw_appearances: DataFrame, raw_clubs: DataFrame
) -> DataFrame:
    """Stage appearances without validating `player_id`, for steps that join to players anyway."""
    appearances = fill_defaults(raw_appearances, {"player_club_id": NO_CLUB_ID})
    appearances = semi_join_parent(appearances, "player_club_id", raw_clubs, "club_id")
    derived_cols = {
        "appearance_player_sk": surrogate_key("appearance_id", "game_id", "player_id"),
        "appearance_date": cast_date("date"),
    }
    return appearances.withColumns(derived_cols).select(contracts.APPEARANCES.names)


def stg_appearances(
    raw_appearances: DataFrame, raw_clubs: DataFrame, raw_players: DataFrame
) -> DataFrame:
    """Stage appearances whose player and club exist. Games and competitions are not validated."""
    appearances = stage_appearances_with_known_clubs(raw_appearances, raw_clubs)
    return drop_orphans(appearances, "player_id", raw_players, "player_id")


def stg_transfers(raw_transfers: DataFrame) -> DataFrame:
    """Stage transfers. Rows with the same player, date and destination share a surrogate key."""
    derived_cols = {
        "player_transfer_sk": surrogate_key("player_id", "transfer_date", "to_club_id"),
        "transfer_date": cast_date("transfer_date"),
    }
    return raw_transfers.withColumns(derived_cols).select(contracts.TRANSFERS.names)


def stg_player_valuations(raw_player_valuations: DataFrame) -> DataFrame:
    """Stage valuations. Rows with the same player and date share a surrogate key."""
    derived_cols = {
        "player_valuation_sk": surrogate_key("player_id", "date"),
        "valuation_date": cast_date("date"),
    }
    return raw_player_valuations.withColumns(derived_cols).select(
        contracts.VALUATIONS.names
    )
