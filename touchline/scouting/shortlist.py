"""Shortlist affordable transfer targets that fill gaps in each club's squad."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import MIN_MINUTES, RUN_DATE
from touchline.frames import named_exprs
from touchline.functions.dates import age_as_of
from touchline.models.staging import NO_CLUB_ID
from touchline.models.versions import get_latest_transfers
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.dedupe import latest_per_key, top_n_per_group
from touchline.operators.joins import semi_join_parent, lookup
from touchline.reports.performance import load_performance_fact
from touchline.sources.raw import RawTables, Tables
from touchline.storage.scratch import materialize

# Target number of players per position, counting only those with enough recent minutes.
TARGET_SQUAD_DEPTH = {"Goalkeeper": 2, "Defender": 7, "Midfield": 6, "Attack": 5}
RECENT_YEARS = 3
MAX_AGE = 31

# Prices and budgets are bucketed on a log scale, with this many buckets per power of ten.
_PRICE_BUCKETS_PER_DECADE = 10
_MAX_PRICE_BUCKET = 16 * _PRICE_BUCKETS_PER_DECADE


def _score_eligible_players(
    raw: Tables, fact_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the `quality` and latest market value of players with enough recent minutes.

    Quality is the average of two z-scores within the player's position: goal involvements per
    minute and points per game. Goalkeepers are scored on points only. Scores based on fewer
    minutes are shrunk towards zero.
    """
    agg_exprs = sums_or_zero(
        minutes="total_minutes_played",
        games="total_appearances",
        involvements="nvl(total_goals, 0) + nvl(total_assists, 0)",
        points="3 * games_won + games_drawn",
    )
    recent_df = fact_df.where(
        F.col("season").between(run_date.year - RECENT_YEARS, run_date.year)
    )
    players_df = (
        raw["raw_players"]
        .where(F.col("position").isin(*TARGET_SQUAD_DEPTH))
        .select(
            "player_id",
            F.col("name").alias("player_name"),
            "current_club_id",
            "position",
            age_as_of("date_of_birth", run_date).alias("age"),
        )
    )
    metrics_df = materialize(
        recent_df.groupBy("player_id")
        .agg(*agg_exprs)
        .where(f"minutes >= {MIN_MINUTES}")
        .join(players_df, "player_id")
        .selectExpr(
            *players_df.columns,
            "minutes",
            "involvements / minutes attack",
            "points / games form",
        )
    )
    position_stats_df = metrics_df.groupBy("position").agg(
        *[F.avg(name).alias(f"{name}_mean") for name in ("attack", "form")],
        *[F.stddev_pop(name).alias(f"{name}_spread") for name in ("attack", "form")],
    )
    attack_z, form_z = (
        f"nvl(try_divide({x} - {x}_mean, {x}_spread), 0)" for x in ("attack", "form")
    )
    score_sql = f"if(position = 'Goalkeeper', {form_z}, ({attack_z} + {form_z}) / 2)"
    valuations_df = raw["raw_player_valuations"].where(
        (F.col("market_value_in_eur") > 0) & (F.col("date") <= run_date)
    )
    latest_valuations_df = latest_per_key(
        valuations_df,
        ["player_id"],
        ["date", "loaded_timestamp", "market_value_in_eur"],
    )
    return (
        metrics_df.join(F.broadcast(position_stats_df), "position")
        .selectExpr(
            *players_df.columns,
            f"{score_sql} * minutes / (minutes + {MIN_MINUTES}) AS quality",
        )
        .join(
            latest_valuations_df.select("player_id", "market_value_in_eur"),
            "player_id",
            "left",
        )
    )


def _compute_squad_needs(
    raw: Tables, players_df: DataFrame, run_date: date
) -> DataFrame:
    """Compute the `budget`, player shortfall and current quality for each club and position.

    A club's budget is the greater of its highest recent transfer fee and the market value of its
    most valuable player.
    """
    is_recent = F.col("transfer_date").between(
        F.add_months(F.lit(run_date), -12 * RECENT_YEARS), run_date
    )
    fees_df = (
        get_latest_transfers(raw["raw_transfers"])
        .where(is_recent)
        .select("to_club_id", "transfer_fee")
    )
    amounts_df = fees_df.union(
        players_df.select("current_club_id", "market_value_in_eur")
    )
    budgets_df = (
        amounts_df.toDF("club_id", "amount")
        .where(f"amount > 0 AND club_id != {NO_CLUB_ID}")
        .groupBy("club_id")
        .agg(*named_exprs(budget="max(amount)"))
    )
    depth_map = F.create_map(
        *[F.lit(x) for entry in TARGET_SQUAD_DEPTH.items() for x in entry]
    )
    squads_df = players_df.groupBy(
        F.col("current_club_id").alias("club_id"), "position"
    ).agg(*named_exprs(depth="count(*)", squad_quality="avg(quality)"))
    return (
        semi_join_parent(budgets_df, "club_id", raw["raw_clubs"], "club_id")
        .select("*", F.explode(depth_map).alias("position", "wanted"))
        .join(squads_df, ["club_id", "position"], "left")
        .fillna(0, ["depth", "squad_quality"])
        .withColumn("players_short", F.expr("greatest(wanted - depth, 0)"))
    )


def rank_affordable_players(
    needs_df: DataFrame, players_df: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` external players by `appeal` within `budget`, per club and position.

    Each price bucket is pruned to `2 * limit` candidates with at most `limit` per club, which
    always retains the top `limit` from outside any one club. A club is joined to the candidates
    from all cheaper buckets, plus those in its own bucket that are within budget. For the latter,
    the bucket is subdivided using the clubs' budgets as boundaries. This keeps the result exact
    without a cross join of clubs and players.
    """
    order_by = [F.desc("appeal"), "player_id"]

    def prune_candidates(df: DataFrame, *extra_keys: str) -> DataFrame:
        group_keys = ["position", "step", *extra_keys]
        per_club_df = top_n_per_group(
            df, [*group_keys, "current_club_id"], order_by, limit
        )
        return top_n_per_group(per_club_df, group_keys, order_by, 2 * limit).drop(
            "place", *extra_keys
        )

    def add_price_bucket(df: DataFrame, amount_col: str) -> DataFrame:
        return df.withColumn(
            "step", F.floor(_PRICE_BUCKETS_PER_DECADE * F.log10(amount_col))
        )

    bucketed_df = add_price_bucket(players_df, "market_value_in_eur")
    needs_df = materialize(add_price_bucket(needs_df, "budget"))
    higher_buckets = F.explode(
        F.sequence(F.col("step") + 1, F.lit(_MAX_PRICE_BUCKET + 1))
    )
    cheaper_df = prune_candidates(
        prune_candidates(bucketed_df).withColumn("step", higher_buckets)
    )
    budgets_df = needs_df.groupBy("position", "step").agg(
        *named_exprs(budgets="collect_set(budget)")
    )
    min_sufficient_budget = F.expr(
        "array_min(filter(budgets, budget -> budget >= market_value_in_eur))"
    )
    same_bucket_df = lookup(
        bucketed_df, budgets_df, ["position", "step"], "inner"
    ).withColumn("budgets", min_sufficient_budget)
    candidates_df = needs_df.join(
        cheaper_df.unionByName(prune_candidates(same_bucket_df, "budgets")),
        ["position", "step"],
    )
    affordable_df = candidates_df.where(
        "market_value_in_eur <= budget AND NOT current_club_id <=> club_id"
    )
    return top_n_per_group(affordable_df, ["club_id", "position"], order_by, limit)


def transfer_target_shortlist(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
    per_position: int = 3,
) -> DataFrame:
    """Rank each club's best affordable transfer targets that add squad depth or quality.

    The `score` is the sum of the `upgrade` over the club's current players in that position, 1/20
    for each year below `MAX_AGE`, and the unfilled fraction of the position's target depth.
    """
    raw = RawTables(spark, data_dir)
    fact_df = load_performance_fact(spark, data_dir, warehouse)
    players_df = materialize(_score_eligible_players(raw, fact_df, run_date))
    candidates_df = players_df.where(
        f"age BETWEEN 16 AND {MAX_AGE} AND market_value_in_eur > 0"
    ).selectExpr("*", f"quality + ({MAX_AGE} - age) / 20 AS appeal")
    targets_df = (
        rank_affordable_players(
            _compute_squad_needs(raw, players_df, run_date), candidates_df, per_position
        )
        .withColumn("upgrade", F.expr("quality - squad_quality"))
        .withColumn("score", F.expr("appeal - squad_quality + players_short / wanted"))
        .where("upgrade > 0 OR players_short > 0")
    )
    max_targets = per_position * len(TARGET_SQUAD_DEPTH)
    return top_n_per_group(
        targets_df, ["club_id"], [F.desc("score"), "player_id"], max_targets
    ).select(
        *[
            "club_id",
            "place",
            "player_id",
            "player_name",
            "position",
            "age",
            "current_club_id",
        ],
        *["market_value_in_eur", "budget", "players_short", "upgrade", "score"],
    )
