"""Build the large models directly from raw tables, for jobs that need no upstream models.

Each function returns the same rows as the layered build with fewer shuffles. This relies on the
master data tables having unique ids, which the source tests verify.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models import gold, intermediate, staging
from touchline.models.versions import get_latest_appearance_values
from touchline.operators.joins import lookup
from touchline.sources.raw import Tables


def enriched_appearances(
    raw: Tables, appearances: DataFrame | None = None
) -> DataFrame:
    """Build `int_player_appearances` from the given raw appearances (all by default).

    Skips the staging filter for unknown players, since the join to players already drops them.
    """
    if appearances is None:
        appearances = raw["raw_appearances"]
    return intermediate.int_player_appearances(
        staging.stage_appearances_with_known_clubs(appearances, raw["raw_clubs"]),
        staging.stg_players(raw["raw_players"]),
        staging.stg_clubs(raw["raw_clubs"]),
        staging.stg_competitions(raw["raw_competitions"]),
        staging.stg_games(raw["raw_games"], raw["raw_clubs"]),
    )


def performance_fact(raw: Tables, appearances: DataFrame | None = None) -> DataFrame:
    """Build `fct_player_performance` from the given raw appearances (all by default).

    Players are joined after aggregation, when even a heavily skewed player id has only one row
    per season and competition. Known competition ids are hashed to integers for deduplication,
    which needs no sort when the rows have no string values.
    """
    if appearances is None:
        appearances = raw["raw_appearances"]
    competitions = staging.stg_competitions(raw["raw_competitions"])
    competition_hash = F.xxhash64("competition_id")
    staged = lookup(
        staging.stage_appearances_with_known_clubs(appearances, raw["raw_clubs"]),
        competitions.select("competition_id", competition_hash.alias("competition_no")),
        "competition_id",
    )
    value_cols = [
        "competition_no",
        "game_id",
        "player_club_id",
        "loaded_timestamp",
        *gold.MEASURES,
    ]
    appearance_results = intermediate.with_game_results(
        get_latest_appearance_values(staged, *value_cols).withColumnRenamed(
            "competition_no", "competition_id"
        ),
        competitions.withColumn("competition_id", competition_hash),
        staging.stg_games(raw["raw_games"], raw["raw_clubs"]),
    )
    totals = gold.aggregate_performance(
        appearance_results, ["player_id", "season", "competition_name"]
    )
    players = staging.stg_players(raw["raw_players"])
    player_clubs = players.selectExpr("player_id", "current_club_id AS club_id")
    return gold.build_performance_fact_rows(
        lookup(totals, player_clubs, "player_id", "inner")
    )


def transfer_fact(raw: Tables, transfers: DataFrame | None = None) -> DataFrame:
    """Build `fct_player_transfers` from the given raw transfers (all by default).

    Skips the three upstream lookup joins, since the fact table uses none of their columns.
    """
    staged = staging.stg_transfers(
        raw["raw_transfers"] if transfers is None else transfers
    )
    return gold.fct_player_transfers(
        staged.withColumnsRenamed(intermediate.TRANSFER_LINEAGE)
    )
