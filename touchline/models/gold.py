"""Gold layer: dimension and fact tables for reporting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import date_key, season_label
from touchline.functions.keys import surrogate_key
from touchline.functions.numbers import MINUTES_PER_GAME
from touchline.functions.results import DRAW, LOSS, WIN
from touchline.models import contracts
from touchline.operators import aggregates

# The first and last day of the calendar dimension.
CALENDAR_START = date(1990, 1, 1)
CALENDAR_END = date(2030, 12, 31)

PERFORMANCE_GRAIN = ("player_id", "club_id", "season", "competition_name")
MEASURES = ("yellow_cards", "red_cards", "goals", "assists", "minutes_played")


def dim_players(int_players: DataFrame) -> DataFrame:
    """One row per player."""
    return int_players.select(contracts.PLAYER_DIMENSION.names)


def dim_clubs(int_clubs: DataFrame) -> DataFrame:
    """One row per club."""
    return int_clubs.select(contracts.CLUB_DIMENSION.names)


def dim_competitions(int_competitions: DataFrame) -> DataFrame:
    """One row per league or cup."""
    return int_competitions.select(contracts.COMPETITION_DIMENSION.names)


def dim_transfer_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """One row per day from `start` through `end`, with its date key and transfer season."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        season_label("date_day").alias("transfer_season"),
    )


def aggregate_performance(appearances: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate totals, rates and results by `grain`, for groups with a season and positive minutes."""
    scoring_rate = aggregates.rate_per_unit(
        "goals", "minutes_played", MINUTES_PER_GAME, scale=1
    )
    result_by_column = {"games_won": WIN, "games_lost": LOSS, "games_drawn": DRAW}
    first_load_time = aggregates.earliest_load_time("appearance_loaded_timestamp")
    agg_exprs = [
        *aggregates.group_totals("total_appearances", MEASURES),
        *aggregates.conditional_counts("player_win_loss", result_by_column),
        aggregates.average_per_row("minutes_played", scale=0).alias(
            "avg_mins_per_appearance"
        ),
        scoring_rate.alias("avg_goals_per_90_mins"),
        first_load_time.alias("first_appearance_loaded_timestamp"),
    ]
    with_season = appearances.where("season IS NOT NULL")
    return aggregates.filter_groups(
        with_season, grain, agg_exprs, having="total_minutes_played > 0"
    )


def build_performance_fact_rows(totals: DataFrame) -> DataFrame:
    """Add the surrogate key to the performance totals and select the fact table's columns."""
    totals_with_key = totals.withColumn(
        "player_performance_sk", surrogate_key(*PERFORMANCE_GRAIN)
    )
    return totals_with_key.select(contracts.PERFORMANCE_FACT.names)


def fct_player_performance(int_player_appearances: DataFrame) -> DataFrame:
    """One row per player, current club, season and competition name; same-name competitions merge."""
    return build_performance_fact_rows(
        aggregate_performance(int_player_appearances, PERFORMANCE_GRAIN)
    )


def fct_player_transfers(int_player_transfers: DataFrame) -> DataFrame:
    """One row per source transfer record, with its date key for the calendar dimension."""
    with_date_key = int_player_transfers.withColumn(
        "transfer_date_key", date_key("transfer_date")
    )
    return with_date_key.select(contracts.TRANSFER_FACT.names)
