"""League standings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.models import staging
from touchline.models.versions import filter_completed_games
from touchline.operators.joins import semi_join_parent
from touchline.sources.raw import RawTables

POINTS_PER_WIN = 3


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs in each league season by points, goal difference and goals scored.

    Only games with a season, both scores and two distinct known clubs are included.
    """
    raw = RawTables(spark, data_dir)
    leagues = raw["raw_competitions"].where("type = 'league'")
    games = filter_completed_games(
        staging.stg_games(raw["raw_games"], raw["raw_clubs"])
    )
    unpivot_clubs_sql = """
        stack(2, home_club_id, home_club_goals, away_club_goals,
                 away_club_id, away_club_goals, home_club_goals) AS (club_id, scored, conceded)
    """
    aggregations = {
        "played": "count(*)",
        "won": "count_if(scored > conceded)",
        "drawn": "count_if(scored = conceded)",
        "lost": "count_if(scored < conceded)",
        "goals_for": "sum(scored)",
        "goals_against": "sum(conceded)",
    }
    partition_keys = ["competition_id", "season"]
    totals = (
        semi_join_parent(games, "competition_id", leagues, "competition_id")
        .where("season IS NOT NULL")
        .selectExpr(*partition_keys, unpivot_clubs_sql)
        .groupBy(*partition_keys, "club_id")
        .agg(*named_exprs(**aggregations))
        .withColumn("points", F.expr(f"{POINTS_PER_WIN} * won + drawn"))
    )
    ranking_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("points"),
        F.expr("goals_against - goals_for"),
        F.desc("goals_for"),
        "club_id",
    )
    rank = F.row_number().over(ranking_window).cast("long").alias("place")
    return totals.select(*partition_keys, "club_id", rank, *aggregations, "points")
