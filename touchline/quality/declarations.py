"""Data quality check definitions for the warehouse."""

from collections.abc import Collection

from touchline.functions.results import AWAY, DRAW, HOME, LOSS, WIN
from touchline.models.staging import PLAYING_POSITIONS, UNKNOWN
from touchline.quality.checks import (
    AcceptedValues,
    Check,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
)

# Accepted values for a player's position and preferred foot.
ACCEPTED_POSITIONS = (*PLAYING_POSITIONS, "Missing")
ACCEPTED_FOOT_VALUES = (UNKNOWN, "both", "left", "right")

_PLAYER_REF = ("stg_players", "player_id")
_CLUB_REF = ("stg_clubs", "club_id")
_COMPETITION_REF = ("stg_competitions", "competition_id")


def not_null_checks(table: str, *columns: str) -> list[Check]:
    """Build a not-null check for each column."""
    return [NotNull(table, column) for column in columns]


def keys(table: str, *columns: str) -> list[Check]:
    """Build not-null and uniqueness checks for each column individually, not as a composite key."""
    return [
        check_type(table, column)
        for column in columns
        for check_type in (NotNull, Unique)
    ]


def required_foreign_key_checks(
    table: str, column: str, parent: tuple[str, str]
) -> list[Check]:
    """Build not-null and referential integrity checks for a foreign key column."""
    return [NotNull(table, column), Relationship(table, column, *parent)]


# Unknown games in appearances and unknown clubs in transfers are expected, so neither is checked.
CHECKS = (
    *keys("raw_appearances", "appearance_id"),
    *keys("raw_games", "game_id"),
    *keys("raw_players", "player_id"),
    *keys("raw_clubs", "club_id"),
    *keys("raw_competitions", "competition_id"),
    *not_null_checks("raw_transfers", "player_id"),
    *not_null_checks("raw_player_valuations", "player_id"),
    # Staging
    *keys("stg_appearances", "appearance_player_sk"),
    *not_null_checks("stg_appearances", "game_id"),
    *required_foreign_key_checks("stg_appearances", "player_id", _PLAYER_REF),
    *required_foreign_key_checks("stg_appearances", "player_club_id", _CLUB_REF),
    Relationship("stg_appearances", "competition_id", *_COMPETITION_REF),
    *keys("stg_games", "game_sk", "game_id"),
    Relationship("stg_games", "competition_id", *_COMPETITION_REF),
    Relationship("stg_games", "home_club_id", *_CLUB_REF),
    Relationship("stg_games", "away_club_id", *_CLUB_REF),
    *keys("stg_players", "player_sk", "player_id"),
    *required_foreign_key_checks("stg_players", "current_club_id", _CLUB_REF),
    AcceptedValues("stg_players", "position", ACCEPTED_POSITIONS),
    AcceptedValues("stg_players", "foot", ACCEPTED_FOOT_VALUES),
    *keys("stg_clubs", "club_sk", "club_id"),
    *keys("stg_competitions", "competition_sk", "competition_id"),
    *keys("stg_transfers", "player_transfer_sk"),
    *required_foreign_key_checks("stg_transfers", "player_id", _PLAYER_REF),
    *keys("stg_player_valuations", "player_valuation_sk"),
    *required_foreign_key_checks("stg_player_valuations", "player_id", _PLAYER_REF),
    *required_foreign_key_checks("stg_player_valuations", "current_club_id", _CLUB_REF),
    # Intermediate
    *keys("int_players", "player_sk"),
    *keys("int_clubs", "club_sk", "club_id"),
    *keys("int_competitions", "competition_sk"),
    *keys("int_player_transfers", "player_transfer_sk"),
    *keys("int_player_appearances", "player_appearance_sk"),
    AcceptedValues("int_player_appearances", "home_away", (HOME, AWAY)),
    AcceptedValues("int_player_appearances", "outcome", (HOME, AWAY, DRAW)),
    AcceptedValues("int_player_appearances", "player_win_loss", (WIN, LOSS, DRAW)),
    # Gold
    *keys("dim_players", "player_sk", "player_id"),
    *not_null_checks("dim_players", "player_name"),
    *keys("dim_clubs", "club_sk", "club_id"),
    *not_null_checks("dim_clubs", "name"),
    *keys("dim_competitions", "competition_sk", "competition_id"),
    *keys("dim_transfer_date", "date_key", "date_day"),
    *keys("fct_player_performance", "player_performance_sk"),
    *required_foreign_key_checks(
        "fct_player_performance", "player_id", ("dim_players", "player_id")
    ),
    *required_foreign_key_checks(
        "fct_player_performance", "club_id", ("dim_clubs", "club_id")
    ),
    *not_null_checks(
        "fct_player_performance",
        "season",
        "competition_name",
        "first_appearance_loaded_timestamp",
    ),
    NonNegative(
        "fct_player_performance",
        "*",
        ("total_appearances", "total_goals", "total_assists"),
    ),
    *keys("fct_player_transfers", "player_transfer_sk"),
    *required_foreign_key_checks(
        "fct_player_transfers", "player_id", ("dim_players", "player_id")
    ),
    *required_foreign_key_checks(
        "fct_player_transfers", "transfer_date_key", ("dim_transfer_date", "date_key")
    ),
    *not_null_checks("fct_player_transfers", "transfer_date"),
)


def get_checks_for_tables(table_names: Collection[str]) -> list[Check]:
    """Return the checks declared for the given raw tables and models."""
    return [check for check in CHECKS if check.table in table_names]
