"""Intermediate models: appearances and transfers enriched with dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import years_between
from touchline.functions.keys import surrogate_key
from touchline.functions.results import classify_outcome, classify_result, classify_side
from touchline.models import contracts
from touchline.models.staging import UNKNOWN
from touchline.operators.cells import BucketedLookup, should_bucket_joins
from touchline.operators.dedupe import deduplicate_mostly_unique
from touchline.operators.joins import (
    join_matched,
    lookup,
    join_role_playing_dimension,
    join_dimensions,
)
from touchline.operators.projection import (
    fill_defaults,
    filter_not_null,
    project_rename,
)

_GAME_DETAIL_COLUMNS = (
    "season",
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
)
_DAYS_PER_BUCKET = 1_000

# Columns of an enriched appearance that are derived from its game.
GAME_COLUMNS = (
    "game_id",
    *_GAME_DETAIL_COLUMNS,
    "home_away",
    "outcome",
    "player_win_loss",
)

TRANSFER_LINEAGE = {
    "loaded_timestamp": "transfer_loaded_timestamp",
    "source_file": "transfer_source_file",
}


def int_players(stg_players: DataFrame) -> DataFrame:
    """Select the player contract columns, isolating the gold layer from staging changes."""
    return stg_players.select(contracts.PLAYERS.names)


def int_clubs(stg_clubs: DataFrame) -> DataFrame:
    """Select the club contract columns from staging."""
    return stg_clubs.select(contracts.CLUBS.names)


def int_competitions(stg_competitions: DataFrame) -> DataFrame:
    """Select the competition contract columns from staging."""
    return stg_competitions.select(contracts.COMPETITIONS.names)


def select_game_details(games: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the game columns joined to appearances on `game_id`, plus extra SQL expressions."""
    return games.selectExpr(
        "game_id", "game_id AS known_game_id", *_GAME_DETAIL_COLUMNS, *extra_exprs
    )


def add_result_columns(appearances: DataFrame) -> DataFrame:
    """Add side, outcome and result to appearances already joined to their games.

    `game_id` is set to null where no game matched.
    """
    side = classify_side(F.col("player_club_id"), F.col("home_club_id"))
    outcome = classify_outcome(F.col("home_club_goals"), F.col("away_club_goals"))
    return appearances.withColumns(
        {
            "game_id": F.col("known_game_id"),
            "home_away": side,
            "outcome": outcome,
            "player_win_loss": classify_result(side, outcome),
        }
    )


def _select_competition_details(competitions: DataFrame) -> DataFrame:
    column_mapping = {
        "competition_id": "competition_id",
        "name": "competition_name",
        "type": "competition_type",
    }
    return project_rename(competitions, column_mapping)


def with_game_results(
    appearances: DataFrame, competitions: DataFrame, games: DataFrame
) -> DataFrame:
    """Add game, result and competition columns, using the appearance's own `competition_id`."""
    enriched = join_dimensions(
        appearances.withColumnRenamed(
            "loaded_timestamp", "appearance_loaded_timestamp"
        ),
        {
            "game_id": select_game_details(games),
            "competition_id": _select_competition_details(competitions),
        },
    )
    return add_result_columns(enriched)


def _enrich_latest_appearances(
    appearances: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Join the latest version of each appearance to its game and player, dropping unknown players.

    Large joins are bucketed by club and date range, since a club's appearances over a few years
    share the same games and players.
    """
    key_cols = ["appearance_id", "player_id"]
    version_cols = ["loaded_timestamp"]
    valid_df = filter_not_null(appearances, key_cols)
    if not should_bucket_joins(games, players):
        with_games = lookup(
            deduplicate_mostly_unique(valid_df, key_cols, version_cols),
            games,
            "game_id",
        )
        return join_matched(
            players, with_games, on="player_id", required="appearance_id"
        )
    date_bucket = F.expr(f"unix_date(appearance_date) DIV {_DAYS_PER_BUCKET}")
    buckets = BucketedLookup(
        valid_df,
        ["game_id", "player_id"],
        near=["player_club_id", date_bucket],
        apart=key_cols,
    )
    latest = buckets.gather(
        deduplicate_mostly_unique(buckets.rows, key_cols, version_cols)
    )
    return buckets.lookup(
        buckets.lookup(latest, games, "game_id"), players, "player_id", "inner"
    )


def int_player_appearances(
    appearances: DataFrame,
    players: DataFrame,
    clubs: DataFrame,
    competitions: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Enrich the latest version of each appearance with player, club, competition, game and result.

    `club_name` is the club played for, whereas `club_id` is the player's current club.
    """
    # Only games and players can be too large to broadcast, so join them before adding names,
    # labels and the surrogate key.
    enriched = _enrich_latest_appearances(
        appearances.drop("player_name"),
        select_game_details(games),
        players.selectExpr(
            "player_id", "player_name", "date_of_birth", "current_club_id club_id"
        ),
    )
    club_names = project_rename(
        clubs, {"club_id": "player_club_id", "name": "club_name"}
    )
    dimensions = {
        "competition_id": _select_competition_details(competitions),
        "player_club_id": club_names,
    }
    return (
        fill_defaults(
            add_result_columns(join_dimensions(enriched, dimensions)),
            {"club_name": UNKNOWN},
        )
        .withColumnRenamed("loaded_timestamp", "appearance_loaded_timestamp")
        .withColumn(
            "appearance_age_in_years", years_between("date_of_birth", "appearance_date")
        )
        .withColumn("player_appearance_sk", surrogate_key("player_id", "appearance_id"))
        .select(contracts.PLAYER_APPEARANCES.names)
    )


def int_player_transfers(
    transfers: DataFrame, players: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Enrich every transfer with player attributes and both club names, null where unmatched."""
    with_players = lookup(
        transfers.withColumnsRenamed(TRANSFER_LINEAGE), players, "player_id"
    )
    with_club_names = join_role_playing_dimension(
        with_players,
        clubs.selectExpr("club_id", "name AS club_name"),
        "club_id",
        roles=["from", "to"],
    )
    return with_club_names.select(contracts.PLAYER_TRANSFERS.names)
