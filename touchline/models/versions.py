"""Select current, valid records from append-only event tables, which may hold many versions."""

from pyspark.sql import DataFrame

from touchline.operators.dedupe import latest_per_key, latest_values_per_key
from touchline.operators.projection import filter_not_null

APPEARANCE_KEY = ("player_id", "appearance_id")
TRANSFER_KEY = ("player_id", "transfer_date", "to_club_id")
VALUATION_KEY = ("player_id", "date")


def get_latest_appearances(appearances: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each appearance, dropping rows with null keys."""
    valid_df = filter_not_null(appearances, APPEARANCE_KEY)
    return latest_per_key(valid_df, APPEARANCE_KEY, ["loaded_timestamp"])


def get_latest_appearance_values(appearances: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the latest values of numeric or date `columns` for each appearance.

    Faster than `get_latest_appearances` when only these columns are needed.
    """
    valid_df = filter_not_null(appearances, APPEARANCE_KEY)
    return latest_values_per_key(valid_df, APPEARANCE_KEY, "loaded_timestamp", columns)


def get_latest_transfers(transfers: DataFrame) -> DataFrame:
    """Deduplicate by player, date and destination club: latest load first, then highest value."""
    order_by = [
        "loaded_timestamp",
        "transfer_fee",
        "market_value_in_eur",
        "from_club_id",
    ]
    return latest_per_key(transfers, TRANSFER_KEY, order_by)


def get_latest_valuations(valuations: DataFrame) -> DataFrame:
    """Deduplicate by player and date: latest load first, then highest value.

    Rows with a null date or value are dropped. At most one row per player and day remains, so a
    plain window partitioned by player is safe from skew afterwards.
    """
    valid_df = filter_not_null(valuations, ["date", "market_value_in_eur"])
    order_by = ["loaded_timestamp", "market_value_in_eur", "current_club_id"]
    return latest_per_key(valid_df, VALUATION_KEY, order_by)


def filter_completed_games(games: DataFrame) -> DataFrame:
    """Keep games that have both scores and two different clubs."""
    scored_games = filter_not_null(games, ["home_club_goals", "away_club_goals"])
    return scored_games.where("home_club_id != away_club_id")
