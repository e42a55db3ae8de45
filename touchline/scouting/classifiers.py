"""Classifiers for game outcomes and player positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.functions.results import AWAY, DRAW, HOME, classify_outcome
from touchline.models.staging import PLAYING_POSITIONS
from touchline.operators.joins import lookup
from touchline.operators.projection import filter_not_null
from touchline.scouting.learning import clamp, fit_classifier, publish
from touchline.scouting.ratings import rate_clubs
from touchline.scouting.styles import compute_style_features
from touchline.sources.raw import RawTables, scan_source
from touchline.storage.scratch import materialize

OUTCOMES = (HOME, DRAW, AWAY)
FIRST_TEST_SEASON = 2025
# Shrink club ratings with a prior equivalent to this many draws against average opponents.
PRIOR_GAMES = 8.0
# Rating tolerance in goals. This is enough for forecasting and needs far fewer solver iterations.
RATING_ACCURACY = 0.05

# Hold out one in every N players to evaluate the position classifier.
HOLDOUT_INTERVAL = 5


def predict_game_outcome(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    season: int = FIRST_TEST_SEASON,
) -> DataFrame:
    """Predict home, draw and away probabilities from `season` onwards, training on earlier seasons.

    Clubs are rated as of the start of each season, and that season's games calibrate rating
    differences to probabilities. This prevents a game's result from leaking into its own features.
    Clubs with no earlier games get an average rating in both training and prediction.
    """
    outcome = classify_outcome(F.col("home_club_goals"), F.col("away_club_goals"))
    games = filter_not_null(
        scan_source(spark, data_dir, "raw_games"),
        ["season", "home_club_goals", "away_club_goals"],
    ).withColumn("outcome", outcome)
    is_train = f"season < {season}"
    train_seasons = [
        row.season
        for row in games.where(is_train).select("season").distinct().collect()
    ]
    periods_sql = ", ".join(f"{period}L" for period in [*train_seasons, season])
    later_periods_sql = (
        f"explode(filter(array({periods_sql}), start -> start > season))"
    )
    history_by_period = games.where(is_train).selectExpr(
        "*", f"{later_periods_sql} period"
    )
    ratings = materialize(rate_clubs(history_by_period, PRIOR_GAMES, RATING_ACCURACY))

    rated_games = games.withColumn("period", F.least("season", F.lit(season)))
    for side in (HOME, AWAY):
        side_ratings = ratings.selectExpr(
            "period", f"club_id AS {side}_club_id", f"rating AS {side}_rating"
        )
        rated_games = lookup(rated_games, side_ratings, ["period", f"{side}_club_id"])
    rating_diff = "round(nvl(home_rating, 0) - nvl(away_rating, 0), 2)"
    predict_proba = fit_classifier(
        rated_games.where(is_train), [clamp(rating_diff, -4, 4)], "outcome", OUTCOMES
    )

    class_priors = games.where(is_train).agg(
        *named_exprs(**{x: f"avg(int(outcome = '{x}'))" for x in OUTCOMES})
    )
    predictions = predict_proba(rated_games.where(f"NOT {is_train}")).selectExpr(
        "game_id",
        "outcome",
        *[f"chances[{index}] AS p_{x}" for index, x in enumerate(OUTCOMES)],
    )

    def build_log_loss_sql(probabilities: list) -> str:
        cases = " ".join(
            f"WHEN '{x}' THEN {p or 'NULL'}" for x, p in zip(OUTCOMES, probabilities)
        )
        return f"-avg(ln(CASE outcome {cases} END))"

    return publish(
        predictions,
        target,
        "log loss",
        rows="count(*)",
        model=build_log_loss_sql([f"p_{x}" for x in OUTCOMES]),
        baseline=build_log_loss_sql(list(class_priors.first())),
    )


def impute_player_position(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each regular player's position from their stats, height and preferred foot.

    `split` indicates whether the player's position was used for training (`train`), was held out
    for evaluation (`test`), or is missing or invalid (`impute`).
    """
    raw = RawTables(spark, data_dir)
    known_position = F.when(
        F.col("position").isin(*PLAYING_POSITIONS), F.col("position")
    )
    is_holdout = F.col("player_id") % HOLDOUT_INTERVAL == 0
    split = (
        F.when(known_position.isNull(), "impute")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    attributes = raw["raw_players"].select(
        "player_id",
        split.alias("split"),
        known_position.alias("known_position"),
        "height_in_cm",
        "foot",
    )
    players = materialize(
        compute_style_features(raw["raw_appearances"]).join(attributes, "player_id")
    )
    features = [
        *[
            f"sqrt({clamp(f'{name}_per_90', 0, 2)}) - 0.3"
            for name in ("goals", "assists", "cards")
        ],
        f"{clamp('minutes_per_appearance', 0, 90)} - 70",
        "if(height_in_cm BETWEEN 140 AND 220, height_in_cm - 182, NULL)",
        *[f"lower(trim(foot)) = '{foot}'" for foot in ("left", "both")],
    ]
    train_df = players.where("split = 'train'")
    predict_proba = fit_classifier(
        train_df, features, "known_position", PLAYING_POSITIONS
    )
    predicted_index = F.expr("int(array_position(chances, array_max(chances)))")
    predictions = predict_proba(players).select(
        "player_id",
        "split",
        "known_position",
        F.element_at(F.lit(list(PLAYING_POSITIONS)), predicted_index).alias(
            "predicted_position"
        ),
    )

    def build_accuracy_sql(prediction_sql: str) -> str:
        return (
            f"avg(int(known_position = {prediction_sql})) FILTER (WHERE split = 'test')"
        )

    return publish(
        predictions,
        target,
        "accuracy",
        rows="count_if(split = 'test')",
        model=build_accuracy_sql("predicted_position"),
        baseline=f"greatest({', '.join(build_accuracy_sql(repr(name)) for name in PLAYING_POSITIONS)})",
    )
