"""Jobs that build a single model from the raw tables in `data_dir`.

Each job validates the model's contract, publishes it under its name and returns the published rows.
Materialized models are written under `target`, or to scratch space if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import RUN_DATE
from touchline.plans.warehouse import Warehouse


def _publish(warehouse: Warehouse, *model_names: str) -> DataFrame:
    """Publish the models in order with a full refresh and return the last one."""
    return [warehouse.publish(name, full_refresh=True) for name in model_names][-1]


def stg_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage appearances whose player and club exist, adding a surrogate key.

    A null club ID defaults to 0 before the check. Duplicates and older versions are kept, and game
    and competition references are not validated.
    """
    return _publish(Warehouse(spark, data_dir), "stg_appearances")


def stg_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage games whose home and away clubs both exist, adding a surrogate key."""
    return _publish(Warehouse(spark, data_dir), "stg_games")


def stg_players(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage players with a surrogate key, their age and a default for `foot`."""
    return _publish(Warehouse(spark, data_dir, run_date=run_date), "stg_players")


def stg_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage clubs with a surrogate key and a default for `coach_name`."""
    return _publish(Warehouse(spark, data_dir), "stg_clubs")


def stg_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage competitions (leagues and cups) with a surrogate key."""
    return _publish(Warehouse(spark, data_dir), "stg_competitions")


def stg_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all source transfers, keyed by player, date and destination club."""
    return _publish(Warehouse(spark, data_dir), "stg_transfers")


def stg_player_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all source valuations, keyed by player and date."""
    return _publish(Warehouse(spark, data_dir), "stg_player_valuations")


def int_players(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish all player attributes with a stable schema for the gold layer."""
    return _publish(
        Warehouse(spark, data_dir, run_date=run_date), "stg_players", "int_players"
    )


def int_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all club attributes with a stable schema for the gold layer."""
    return _publish(Warehouse(spark, data_dir), "stg_clubs", "int_clubs")


def int_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all competition attributes with a stable schema for the gold layer."""
    return _publish(Warehouse(spark, data_dir), "stg_competitions", "int_competitions")


def int_player_appearances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each appearance's latest version with player, club, competition, game and result."""
    return _publish(Warehouse(spark, data_dir, target), "int_player_appearances")


def int_player_transfers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish all transfers with player attributes and both club names."""
    return _publish(
        Warehouse(spark, data_dir, run_date=run_date), "int_player_transfers"
    )


def dim_players(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the player dimension and its two upstream views."""
    warehouse = Warehouse(spark, data_dir, target, run_date)
    return _publish(warehouse, "stg_players", "int_players", "dim_players")


def dim_clubs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the club dimension and its two upstream views."""
    return _publish(
        Warehouse(spark, data_dir, target), "stg_clubs", "int_clubs", "dim_clubs"
    )


def dim_competitions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the competition dimension and its two upstream views."""
    warehouse = Warehouse(spark, data_dir, target)
    return _publish(
        warehouse, "stg_competitions", "int_competitions", "dim_competitions"
    )


def fct_player_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the main fact table: totals, rates and results per player, season and competition.

    Rows are keyed by the player's current club and by the competition's name. Appearances without a
    season and groups without positive minutes are excluded. Rates are rounded half away from zero.
    """
    return _publish(Warehouse(spark, data_dir, target), "fct_player_performance")


def fct_player_transfers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the transfer fact table: fee, market value and date key of every source transfer.

    Rows are not filtered or deduplicated, so the data tests can report duplicates and unknown
    players or clubs.
    """
    return _publish(Warehouse(spark, data_dir, target), "fct_player_transfers")
