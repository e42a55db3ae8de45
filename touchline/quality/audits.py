"""Audit jobs that report data quality issues in the raw tables under `data_dir` for remediation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.models import staging
from touchline.models.versions import (
    TRANSFER_KEY,
    VALUATION_KEY,
    get_latest_appearances,
    get_latest_appearance_values,
)
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.frequencies import find_duplicate_candidates, value_counts
from touchline.operators.joins import flag_existing, join_dimensions
from touchline.operators.projection import fill_defaults
from touchline.quality.checks import Relationship
from touchline.quality.declarations import ACCEPTED_FOOT_VALUES, ACCEPTED_POSITIONS
from touchline.quality.runner import find_orphan_values
from touchline.session import limit_task_size
from touchline.sources.raw import RAW_COLUMNS, RawTables, Tables
from touchline.storage.scratch import new_scratch_path
from touchline.storage.table import split_into_tables

_PLAYER_REF = ("raw_players", "player_id")
_CLUB_REF = ("raw_clubs", "club_id")
_COMPETITION_REF = ("raw_competitions", "competition_id")

RAW_RELATIONSHIPS = (
    Relationship("raw_appearances", "player_id", *_PLAYER_REF),
    Relationship("raw_appearances", "player_club_id", *_CLUB_REF),
    Relationship("raw_appearances", "game_id", "raw_games", "game_id"),
    Relationship("raw_appearances", "competition_id", *_COMPETITION_REF),
    Relationship("raw_games", "home_club_id", *_CLUB_REF),
    Relationship("raw_games", "away_club_id", *_CLUB_REF),
    Relationship("raw_games", "competition_id", *_COMPETITION_REF),
    Relationship("raw_players", "current_club_id", *_CLUB_REF),
    Relationship("raw_transfers", "player_id", *_PLAYER_REF),
    Relationship("raw_transfers", "from_club_id", *_CLUB_REF),
    Relationship("raw_transfers", "to_club_id", *_CLUB_REF),
    Relationship("raw_player_valuations", "player_id", *_PLAYER_REF),
    Relationship("raw_player_valuations", "current_club_id", *_CLUB_REF),
)

# Maps each quarantine reason to its SQL predicate. Reasons are reported in this order.
QUARANTINE_RULES = {
    "null_appearance_id": "appearance_id IS NULL",
    "null_game_id": "game_id IS NULL",
    "null_player_id": "player_id IS NULL",
    "unknown_player": "player_id IS NOT NULL AND NOT known_player",
    "unknown_club": "NOT known_club",
    "unknown_game": "game_id IS NOT NULL AND NOT known_game",
    "unknown_competition": "competition_id IS NOT NULL AND NOT known_competition",
    "negative_measure": "goals < 0 OR assists < 0",
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the appearance, transfer and valuation tables.

    `key_text` is the `|`-delimited key. `versions` counts distinct records, ignoring lineage
    columns, so a value of 1 indicates exact duplicates.
    """
    raw = RawTables(spark, data_dir)

    def find_duplicates(
        table_name: str, key_cols: tuple[str, ...], predicate: str = "true"
    ) -> DataFrame:
        versions = (
            find_duplicate_candidates(raw[table_name].where(predicate), key_cols)
            .groupBy(*RAW_COLUMNS[table_name])
            .agg(
                *named_exprs(
                    n="count(*)",
                    first="min(loaded_timestamp)",
                    last="max(loaded_timestamp)",
                )
            )
        )
        key_text = F.array_join(
            F.array(*[F.col(column).cast("string") for column in key_cols]), "|", ""
        )
        return (
            versions.groupBy(
                F.lit(table_name).alias("table_name"), key_text.alias("key_text")
            )
            .agg(
                *named_exprs(row_count="sum(n)", versions="count(*)"),
                *named_exprs(first_loaded="min(first)", last_loaded="max(last)"),
            )
            .where("row_count > 1")
        )

    return union_all(
        [
            find_duplicates(
                "raw_appearances",
                ("appearance_id",),
                predicate="appearance_id IS NOT NULL",
            ),
            find_duplicates("raw_transfers", TRANSFER_KEY),
            find_duplicates("raw_player_valuations", VALUATION_KEY),
        ]
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orphaned foreign key values, including in relationships that no check covers.

    Strings are compared exactly and nulls are ignored. `first_loaded` is the earliest load
    timestamp of each orphaned value.
    """
    orphans = find_orphan_values(
        RawTables(spark, data_dir), RAW_RELATIONSHIPS, earliest="loaded_timestamp"
    )
    return orphans.select(
        "table_name",
        "column_name",
        F.col("value").alias("missing_value"),
        F.get(
            F.lit([relationship.parent for relationship in RAW_RELATIONSHIPS]),
            "check_no",
        ).alias("parent_table"),
        "row_count",
        F.col("loaded_timestamp").alias("first_loaded"),
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid `position` and `foot` values, each with a row count and a sample player ID."""
    players = RawTables(spark, data_dir)["raw_players"].select(
        "position", "foot", "player_id"
    )
    value = F.col("value")
    is_accepted = F.when(
        F.col("column_name") == "foot", value.isin(*ACCEPTED_FOOT_VALUES)
    )
    return (
        value_counts({"raw_players": players}, earliest="player_id")
        .where(~is_accepted.otherwise(value.isin(*ACCEPTED_POSITIONS)))
        .selectExpr(
            "column_name",
            "value AS bad_value",
            "row_count",
            "player_id first_player_id",
        )
    )


def _with_known_club(raw: Tables) -> DataFrame:
    """Add a `known_club` flag to the raw appearances, using the same rule as staging."""
    appearances = raw["raw_appearances"].withColumn("club_id", F.col("player_club_id"))
    appearances = fill_defaults(appearances, {"club_id": staging.NO_CLUB_ID})
    return flag_existing(
        appearances, "club_id", raw["raw_clubs"], "club_id", "known_club"
    )


def quarantine_appearances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the raw appearances into the tables `clean` and `quarantine`, and return the latter.

    Each input row is written to exactly one table. `reasons` lists all the `QUARANTINE_RULES` that
    a row violates.
    """
    raw = RawTables(spark, data_dir)
    appearances = _with_known_club(raw)
    for parent in ("competition", "player", "game"):
        join_key = f"{parent}_id"
        appearances = flag_existing(
            appearances, join_key, raw[f"raw_{parent}s"], join_key, f"known_{parent}"
        )
    reason_exprs = [
        F.when(F.expr(predicate), reason)
        for reason, predicate in QUARANTINE_RULES.items()
    ]
    columns = raw["raw_appearances"].columns
    with limit_task_size(spark, raw["raw_appearances"].count()):
        tables = split_into_tables(
            appearances.select(
                *columns, F.concat_ws(",", *reason_exprs).alias("reasons")
            ),
            F.expr("if(reasons = '', 'clean', 'quarantine')"),
            {"clean": columns, "quarantine": [*columns, "reasons"]},
            target or new_scratch_path(spark),
        )
    return tables["quarantine"].read()


def appearance_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances included in or dropped from the performance fact, by source file and reason.

    The superseded count is the eligible row count minus the deduplicated row count, which avoids
    ranking every copy of a heavily duplicated appearance. The player lookup runs last, so it only
    joins against the aggregated counts.
    """
    raw = RawTables(spark, data_dir)
    group_cols = ["source_file", "player_id"]
    appearances = _with_known_club(raw)
    pre_dedup_status = (
        "if(known_club, nvl2(appearance_id, 'superseded', 'no_id'), 'unknown_club')"
    )
    pre_dedup_counts = appearances.groupBy(
        *group_cols, *named_exprs(fate=pre_dedup_status)
    ).agg(*named_exprs(n="count(*)"))

    games = staging.stg_games(raw["raw_games"], raw["raw_clubs"])
    latest_appearances = join_dimensions(
        get_latest_appearances(appearances.where("known_club")),
        {
            "game_id": games.selectExpr("game_id", "season", "true AS known_game"),
            "competition_id": raw["raw_competitions"].select("competition_id", "name"),
        },
    )
    fact_grain_window = Window.partitionBy("player_id", "season", "name")
    post_dedup_status = """
        CASE WHEN known_game IS NULL THEN 'no_game' WHEN season IS NULL THEN 'no_season'
             WHEN total_minutes > 0 THEN 'counted' ELSE 'no_minutes' END
    """
    post_dedup_counts = (
        latest_appearances.groupBy(*group_cols, "season", "name", "known_game")
        .agg(*named_exprs(kept="count(*)", minutes="sum(minutes_played)"))
        .withColumn("total_minutes", F.sum("minutes").over(fact_grain_window))
        .selectExpr(
            *group_cols,
            f"stack(2, {post_dedup_status}, kept, 'superseded', -kept) AS (fate, n)",
        )
    )

    counts = flag_existing(
        union_all([pre_dedup_counts, post_dedup_counts]),
        "player_id",
        raw["raw_players"],
        "player_id",
        "known_player",
    )
    final_status = "if(known_player OR fate = 'unknown_club', fate, 'unknown_player')"
    totals = counts.groupBy("source_file", *named_exprs(fate=final_status)).agg(
        *named_exprs(row_count="sum(n)")
    )
    return totals.where("row_count > 0")


def reconcile_game_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game and club where the sum of player goals differs from the recorded score.

    A positive `difference` suggests missing appearances or own goals; a negative one suggests
    incorrect data. Sides with a null score are excluded.
    """
    raw = RawTables(spark, data_dir)
    unpivot_expr = """
        stack(2, 'home', home_club_id, home_club_goals, 'away', away_club_id, away_club_goals)
        AS (side, club_id, score)
    """
    club_scores = (
        raw["raw_games"]
        .where("home_club_id != away_club_id")
        .selectExpr("game_id", unpivot_expr)
    )
    player_goal_totals = (
        get_latest_appearance_values(
            raw["raw_appearances"], "game_id", "player_club_id", "goals"
        )
        .groupBy("game_id", F.col("player_club_id").alias("club_id"))
        .agg(*sums_or_zero(player_goals="goals"), *named_exprs(appearances="count(*)"))
    )
    return (
        club_scores.join(player_goal_totals, ["game_id", "club_id"], "left")
        .fillna(0, ["player_goals", "appearances"])
        .select(*club_scores.columns, "player_goals", "appearances")
        .withColumn("difference", F.expr("score - player_goals"))
        .where("difference != 0")
    )
