"""Player performance reports by season, competition, club and age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.defaults import MIN_MINUTES
from touchline.frames import named_exprs
from touchline.functions.numbers import per_90
from touchline.models import direct
from touchline.models.staging import PLAYING_POSITIONS
from touchline.models.versions import (
    get_latest_appearances,
    get_latest_appearance_values,
    get_latest_transfers,
)
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.dedupe import top_n_per_group
from touchline.operators.joins import join_null_safe, lookup
from touchline.operators.quantiles import cumulative_counts
from touchline.plans.warehouse import Warehouse
from touchline.sources.raw import RawTables, scan_source
from touchline.storage.scratch import materialize
from touchline.storage.table import materialize_table

_FACT_TOTALS = {
    "appearances": "total_appearances",
    "goals": "total_goals",
    "assists": "total_assists",
    "minutes": "total_minutes_played",
}


def load_performance_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    """Read the performance fact table from `warehouse` if given, or build it from raw tables."""
    if warehouse:
        return (
            Warehouse(spark, data_dir, warehouse).table("fct_player_performance").read()
        )
    return direct.performance_fact(RawTables(spark, data_dir))


def _read_players(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return scan_source(spark, data_dir, "raw_players").selectExpr("player_id", *columns)


def compare_player_seasons(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each player's stats per season and the change from their previous season.

    Rates are recomputed from the totals because the fact table's rates are rounded. The previous
    season is the player's most recent earlier one, even if it is not consecutive.
    """
    season_totals = (
        load_performance_fact(spark, data_dir, warehouse)
        .groupBy("player_id", "season")
        .agg(*named_exprs(competitions="count(*)"), *sums_or_zero(**_FACT_TOTALS))
    )
    player_window = Window.partitionBy("player_id").orderBy("season")
    return season_totals.withColumns(
        {
            "goals_per_90": per_90("goals"),
            "assists_per_90": per_90("assists"),
            "previous_season": F.lag("season").over(player_window),
            "goals_change": F.col("goals") - F.lag("goals").over(player_window),
            "minutes_change": F.col("minutes") - F.lag("minutes").over(player_window),
        }
    )


def player_career_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up player stats by competition, with career subtotals and a grand total.

    `grain` identifies the aggregation level, since a competition name may itself be null.
    """
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'competition' WHEN 1 THEN 'career' ELSE 'all' END"
    totals = (
        load_performance_fact(spark, data_dir, warehouse)
        .rollup("player_id", "competition_name")
        .agg(
            *named_exprs(grain=grain_sql, seasons="count(DISTINCT season)"),
            *sums_or_zero(**_FACT_TOTALS, games_won="games_won"),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)").withColumns(
        {
            "goals_per_90": per_90("goals"),
            "win_share": F.expr("games_won / appearances"),
        }
    )


def top_scorers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, limit: int = 10
) -> DataFrame:
    """Rank top scorers per season and competition, breaking ties by assists, then fewer minutes."""
    metric_columns = [
        "total_goals",
        "total_assists",
        "total_minutes_played",
        "avg_goals_per_90_mins",
    ]
    scorers = (
        load_performance_fact(spark, data_dir, warehouse)
        .where("competition_name IS NOT NULL AND total_goals > 0")
        .select("season", "competition_name", "player_id", *metric_columns)
    )
    order_by = [
        F.desc("total_goals"),
        F.desc("total_assists"),
        "total_minutes_played",
        "player_id",
    ]
    ranked = top_n_per_group(scorers, ["season", "competition_name"], order_by, limit)
    return ranked.join(
        _read_players(spark, data_dir, "name AS player_name"), "player_id"
    ).select(
        "season",
        "competition_name",
        "place",
        "player_id",
        "player_name",
        *metric_columns,
    )


def position_percentiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Compute percentile ranks by position and season, so non-attackers are compared fairly.

    A percentile is the fraction of other players in the group with a strictly lower value. Ranks
    are derived from cumulative value counts to avoid sorting a whole peer group in one task.
    """
    season_totals = (
        load_performance_fact(spark, data_dir, warehouse)
        .groupBy("player_id", "season")
        .agg(*sums_or_zero(**_FACT_TOTALS, games_won="games_won"))
        .where(f"minutes >= {min_minutes}")
    )
    positions = _read_players(spark, data_dir, "position").where(
        F.col("position").isin(*PLAYING_POSITIONS)
    )
    player_metrics = materialize(
        season_totals.join(positions, "player_id").select(
            "player_id",
            "season",
            "position",
            "minutes",
            per_90("goals + assists").alias("contributions_per_90"),
            *named_exprs(win_share="games_won / appearances"),
        )
    )
    group_keys = ["season", "position"]
    percentile_columns = {
        "contributions_per_90": "contributions_percentile",
        "win_share": "win_percentile",
    }
    value_counts = (
        player_metrics.unpivot(group_keys, list(percentile_columns), "figure", "value")
        .groupBy(*group_keys, "figure", "value")
        .agg(*named_exprs(row_count="count(*)"))
    )
    ranks = materialize(
        cumulative_counts(materialize(value_counts), [*group_keys, "figure"])
    )
    ranked = player_metrics
    for metric, percentile_column in percentile_columns.items():
        metric_ranks = ranks.where(F.col("figure") == metric).selectExpr(
            *group_keys,
            f"value AS {metric}",
            "total_rows AS peers",
            f"rows_below / greatest(total_rows - 1, 1) AS {percentile_column}",
        )
        ranked = join_null_safe(
            ranked.drop("peers"), metric_ranks, [*group_keys, metric]
        )
    return ranked.select(*player_metrics.columns, "peers", *percentile_columns.values())


def player_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the career dashboard table, with one row of performance and transfer stats per player.

    Counts default to 0 for players with no appearances or transfers. `best_season` is the season
    with the most goals, with ties going to the latest.
    """
    career_totals = (
        load_performance_fact(spark, data_dir, warehouse)
        .groupBy("player_id", "season")
        .agg(*sums_or_zero(**_FACT_TOTALS))
        .groupBy("player_id")
        .agg(
            *named_exprs(seasons="count(*)"),
            *sums_or_zero(**{name: name for name in _FACT_TOTALS}),
            *named_exprs(best_season="max(struct(goals, season)).season"),
        )
    )
    transfer_totals = (
        get_latest_transfers(scan_source(spark, data_dir, "raw_transfers"))
        .groupBy("player_id")
        .agg(
            *named_exprs(
                transfers="count(*)",
                total_fees="sum(transfer_fee)::decimal(38,2)",
                highest_fee="max(transfer_fee)",
                last_transfer_date="max(transfer_date)",
            )
        )
    )
    dashboard = (
        _read_players(spark, data_dir, "name AS player_name")
        .join(career_totals, "player_id", "left")
        .join(transfer_totals, "player_id", "left")
        .fillna(0, ["seasons", *_FACT_TOTALS, "transfers"])
    )
    return materialize_table(
        dashboard, target, "One row per player for the career dashboard."
    )


def performance_by_club_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's season totals by competition and the club they played for.

    The performance fact table attributes every season to the player's current club instead.
    Grouping by competition ID keeps competitions with the same name separate.
    """
    raw = RawTables(spark, data_dir)
    margin_sql = "home_club_goals - away_club_goals AS margin"
    games = raw["raw_games"].selectExpr(
        "game_id", "season", "home_club_id", "away_club_id", margin_sql
    )
    # 1 for the home club and -1 for the away club; null if the club matches neither or both.
    margin_sign_sql = """
        nullif(if(player_club_id = home_club_id, 1, 0) - if(player_club_id = away_club_id, 1, 0), 0)
    """
    return (
        lookup(
            get_latest_appearances(raw["raw_appearances"]), games, "game_id", "inner"
        )
        .where("season IS NOT NULL")
        .withColumn("lead", F.expr(f"margin * {margin_sign_sql}"))
        .groupBy("player_id", "player_club_id", "season", "competition_id")
        .agg(
            *named_exprs(appearances="count(*)"),
            *sums_or_zero(goals="goals", assists="assists", minutes="minutes_played"),
            per_90("coalesce(sum(goals), 0)", "sum(minutes_played)").alias(
                "goals_per_90"
            ),
            *named_exprs(
                games_won="count_if(lead > 0)", games_drawn="count_if(lead = 0)"
            ),
            *named_exprs(games_lost="count_if(lead < 0)"),
        )
    )


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playing time and scoring by position and age (appearance year minus birth year)."""
    sum_columns = {"minutes": "minutes_played", "goals": "goals", "assists": "assists"}
    # Pre-aggregate to one row per player and year, so count(*) by age counts distinct players.
    yearly_totals = (
        get_latest_appearance_values(
            scan_source(spark, data_dir, "raw_appearances"),
            "date",
            *sum_columns.values(),
        )
        .groupBy("player_id", *named_exprs(year="year(date)"))
        .agg(*named_exprs(appearances="count(*)"), *sums_or_zero(**sum_columns))
    )
    players = _read_players(spark, data_dir, "position", "year(date_of_birth) AS born")
    return (
        yearly_totals.join(players, "player_id")
        .withColumn("age", F.expr("bigint(year - born)"))
        .where("age IS NOT NULL")
        .groupBy("position", "age")
        .agg(
            *named_exprs(players="count(*)"),
            *sums_or_zero(**{n: n for n in ("appearances", *sum_columns)}),
        )
        .withColumns(
            {"goals_per_90": per_90("goals"), "assists_per_90": per_90("assists")}
        )
    )
