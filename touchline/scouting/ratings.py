"""Club and player ratings from ridge regression on goal margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.models.versions import (
    get_latest_appearance_values,
    filter_completed_games,
)
from touchline.operators.joins import lookup
from touchline.operators.ridge import solve_ridge
from touchline.sources.raw import RawTables, scan_source
from touchline.storage.scratch import materialize

# Maximum difference between any rating and the exact solution, in goals.
ACCURACY = 0.0009
PLAYER_PENALTY = 50.0

_GOAL_MARGIN_SQL = "home_club_goals - away_club_goals"


def rate_clubs(
    games: DataFrame, penalty: float, tolerance: float = ACCURACY
) -> DataFrame:
    """Return `games` and `rating` per `period` and club, with the period's `home_advantage`.

    A game's margin is modelled as the home advantage plus the rating difference, and the L2
    `penalty` shrinks ratings towards 0. Games are pre-aggregated by home and away club, which does
    not change the solution.
    """
    pairings = materialize(
        filter_completed_games(games)
        .groupBy("period", *named_exprs(home="home_club_id", away="away_club_id"))
        .agg(*named_exprs(games="count(*)", margin=f"sum({_GOAL_MARGIN_SQL})"))
    )
    game_counts = (
        pairings.selectExpr("period", "explode(array(home, away)) AS club_id", "games")
        .groupBy("period", "club_id")
        .agg(*named_exprs(games="sum(games)"))
    )
    return game_counts.join(
        _rate_pairings(pairings, penalty, tolerance), ["period", "club_id"]
    )


def _rate_pairings(pairings: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    equations = pairings.selectExpr(
        "*", "struct(period, home, away) AS equation", "margin / sqrt(games) AS target"
    )
    design_matrix = equations.selectExpr(
        "*", "stack(3, home, 1, away, -1, bigint(NULL), 1) AS (club_id, sign)"
    ).selectExpr(
        "equation", "struct(period, club_id) AS unknown", "sign * sqrt(games) AS weight"
    )
    # The home advantage is not regularised, but a single game couples it to the ratings, giving
    # this lower bound on the smallest eigenvalue of the normal equations.
    min_eigenvalue_bound = penalty / (3 + penalty)
    penalties = F.when(F.col("unknown.club_id").isNull(), 0).otherwise(penalty)
    solution = solve_ridge(
        design_matrix, equations, penalties, tolerance * min_eigenvalue_bound
    )
    solution = solution.select("unknown.*", "value")
    home_advantages = solution.where("club_id IS NULL").selectExpr(
        "period", "value AS home_advantage"
    )
    return solution.withColumnRenamed("value", "rating").join(home_advantages, "period")


def club_strength_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Rate clubs per season, adjusting for opponents and home advantage to compare across leagues.

    A rating is the expected goal margin against an average club at a neutral venue. Ratings are
    fitted by ridge regression with the given `penalty`, so they sum to 0 within each season.
    """
    games = scan_source(spark, data_dir, "raw_games").where("season IS NOT NULL")
    ratings = rate_clubs(games.withColumnRenamed("season", "period"), penalty)
    return ratings.withColumnRenamed("period", "season")


def player_plus_minus(
    spark: SparkSession, data_dir: str, penalty: float = PLAYER_PENALTY
) -> DataFrame:
    """Compute each player's regularised adjusted plus-minus (RAPM) rating.

    The rating is the player's effect on the goal margin per 90 minutes, controlling for teammates
    and opponents. Unlike goals and assists, it also captures defensive contributions.
    """
    raw = RawTables(spark, data_dir)
    games = filter_completed_games(raw["raw_games"])
    game_clubs = games.select("game_id", "home_club_id", "away_club_id")
    appearances = get_latest_appearance_values(
        raw["raw_appearances"], "game_id", "player_club_id", "minutes_played"
    )
    signed_minutes = (
        "if(player_club_id = home_club_id, minutes_played, -minutes_played)"
    )
    design_matrix = materialize(
        lookup(appearances, game_clubs, "game_id", "inner")
        .where("minutes_played > 0 AND player_club_id IN (home_club_id, away_club_id)")
        .groupBy(*named_exprs(equation="game_id", unknown="player_id"))
        .agg(
            *named_exprs(
                weight=f"sum({signed_minutes}) / 90",
                rows="count(*)",
                minutes="sum(minutes_played)",
            )
        )
    )
    margins = games.selectExpr(
        "game_id AS equation", "competition_id", f"{_GOAL_MARGIN_SQL} AS target"
    )
    ratings = solve_ridge(
        design_matrix, margins, F.lit(penalty), ACCURACY * penalty, ["competition_id"]
    )
    totals = design_matrix.groupBy("unknown").agg(
        *named_exprs(appearances="sum(rows)", minutes="sum(minutes)")
    )
    return totals.join(ratings, "unknown").withColumnsRenamed(
        {"unknown": "player_id", "value": "rating"}
    )
