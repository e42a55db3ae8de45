"""Jobs that repair stored rows behind the high-water mark, which incremental loads skip."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models import direct, staging
from touchline.models.gold import PERFORMANCE_GRAIN
from touchline.models.intermediate import (
    GAME_COLUMNS,
    select_game_details,
    add_result_columns,
)
from touchline.models.versions import APPEARANCE_KEY, get_latest_appearance_values
from touchline.operators.joins import semi_join_parent, lookup
from touchline.operators.merge import changed_rows
from touchline.operators.projection import fill_defaults
from touchline.plans.warehouse import Warehouse
from touchline.sources.raw import RawTables, Tables, filter_by_load_time
from touchline.storage.scratch import materialize
from touchline.storage.table import DELETED, Table, open_table

_LOAD_TIME_COLUMN = "appearance_loaded_timestamp"
_FACT_KEY = "player_performance_sk"


def _build_game_lookup(raw: Tables) -> DataFrame:
    games_df = staging.stg_games(raw["raw_games"], raw["raw_clubs"])
    return select_game_details(games_df, "loaded_timestamp AS game_loaded")


def backfill_late_games(table: Table, merge_keys: list[str], raw: Tables) -> DataFrame:
    """Backfill game details for stored appearances whose game arrived late.

    These rows have a null `game_id`, so it is recovered from the raw row they were built from. Only
    repaired rows are written. Returns those rows with the number of days each game was late.
    """
    stored_df = table.read()
    appearances_df = fill_defaults(
        raw["raw_appearances"], {"player_club_id": staging.NO_CLUB_ID}
    )
    source_df = appearances_df.selectExpr(
        *APPEARANCE_KEY,
        f"loaded_timestamp AS {_LOAD_TIME_COLUMN}",
        "game_id",
        "player_club_id",
    )
    with_late_games_df = lookup(
        source_df, _build_game_lookup(raw), "game_id", "inner"
    ).where(f"game_loaded > {_LOAD_TIME_COLUMN}")
    unmatched_df = stored_df.where("game_id IS NULL").drop(*GAME_COLUMNS)
    join_keys = [*APPEARANCE_KEY, _LOAD_TIME_COLUMN]
    repaired_df = materialize(
        add_result_columns(unmatched_df.join(with_late_games_df.distinct(), join_keys))
    )
    table.merge(repaired_df.select(stored_df.columns), merge_keys)
    return repaired_df.selectExpr(
        *APPEARANCE_KEY,
        *["game_id", "season", "home_away", "player_win_loss"],
        f"bigint(datediff(game_loaded, {_LOAD_TIME_COLUMN})) AS days_late",
    )


def get_point_in_time_appearances(raw: Tables) -> DataFrame:
    """Return the latest version of each appearance with game details as of its load time."""
    staged_df = staging.stg_appearances(
        raw["raw_appearances"], raw["raw_clubs"], raw["raw_players"]
    )
    games_df = _build_game_lookup(raw)
    is_game_loaded = F.col("game_loaded") <= F.col("loaded_timestamp")
    latest_df = get_latest_appearance_values(
        staged_df, "game_id", "player_club_id", "loaded_timestamp"
    )
    point_in_time_df = lookup(latest_df, games_df, "game_id").withColumns(
        {name: F.when(is_game_loaded, F.col(name)) for name in games_df.columns}
    )
    return add_result_columns(point_in_time_df).selectExpr(
        *APPEARANCE_KEY, *GAME_COLUMNS, f"loaded_timestamp AS {_LOAD_TIME_COLUMN}"
    )


def repair_late_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the appearance results table if needed and backfill its late-arriving games.

    Incremental loads never reprocess rows behind the high-water mark, so these appearances would
    permanently count as away draws. Returns the repaired rows; a rerun returns none.
    """
    raw = RawTables(spark, data_dir)
    table = open_table(spark, target)
    if not table.exists():
        table.create(get_point_in_time_appearances(raw))
    return backfill_late_games(table, list(APPEARANCE_KEY), raw)


def repair_warehouse_games(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Backfill late-arriving games in the enriched appearances of the warehouse at `target`."""
    warehouse = Warehouse(spark, data_dir, target)
    table = warehouse.table("int_player_appearances")
    return backfill_late_games(table, ["player_appearance_sk"], warehouse.raw)


def update_performance_fact(
    table: Table, raw: Tables, since: datetime | None
) -> DataFrame:
    """Update the fact table with appearances loaded from `since` onward.

    An appearance's season or competition can change, but its player cannot, so only players with
    new rows are recomputed. Returns the `changed_rows` diff.
    """
    new_appearances_df = filter_by_load_time(raw["raw_appearances"], since, None)
    affected_players_df = materialize(new_appearances_df.select("player_id").distinct())

    def filter_affected_players(df: DataFrame) -> DataFrame:
        return semi_join_parent(df, "player_id", affected_players_df, "player_id")

    recomputed_df = direct.performance_fact(
        raw, filter_affected_players(raw["raw_appearances"])
    )
    changes_df = materialize(
        changed_rows(filter_affected_players(table.read()), recomputed_df, [_FACT_KEY])
    )
    deleted_expr = f"change_type = 'delete' AS {DELETED}"
    table.merge(
        changes_df.selectExpr("inline(array(coalesce(new, old)))", deleted_expr),
        [_FACT_KEY],
    )
    return changes_df


def performance_fact_changes(
    spark: SparkSession,
    data_dir: Tables | str,
    target: str,
    since: datetime | None = None,
) -> DataFrame:
    """Apply new appearances to the performance fact table at `target` and return the changes.

    `since` is the load time cutoff, and defaults to the latest one recorded in the fact table.
    """
    warehouse = Warehouse(spark, data_dir, target)
    raw = warehouse.raw
    table = warehouse.table("fct_player_performance")
    since = (
        since or table.read().agg(F.max("first_appearance_loaded_timestamp")).first()[0]
    )
    metrics = {
        "appearances": "appearances",
        "goals": "goals",
        "minutes": "minutes_played",
    }
    return update_performance_fact(table, raw, since).selectExpr(
        _FACT_KEY,
        "change_type",
        *[f"coalesce(new, old).{name} AS {name}" for name in PERFORMANCE_GRAIN],
        *[
            f"{side}.total_{metric} AS {side}_{alias}"
            for alias, metric in metrics.items()
            for side in ("old", "new")
        ],
    )
