"""Incrementally update the enriched appearances so that they match a full rebuild.

A high-water mark detects new appearances, but not late-arriving games or renamed players. The table
therefore stores a digest of every game, player, club, competition and load it was built from. Each
run compares these digests with the sources and recomputes only the affected appearances.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.models.staging import NO_CLUB_ID
from touchline.models.versions import APPEARANCE_KEY
from touchline.operators.joins import join_null_safe, semi_join_parent, filter_by_keys
from touchline.operators.projection import fill_defaults, filter_not_null
from touchline.sources.raw import Tables
from touchline.storage.scratch import Scratch
from touchline.storage.table import DELETED, Properties, Table

# Table property that holds the digest directory. Other writers must set it to None.
DIGESTS = "digests"
_KEY_COLUMN = "player_appearance_sk"
_LOAD_TIME_COLUMN = "loaded_timestamp"
_DIGEST_SCHEMA = "link string, id string, digest bigint"
# Maps each appearance foreign key to its (lookup model, join key, selected columns).
_LOOKUPS = {
    "player_id": (
        "stg_players",
        "player_id",
        "player_name, date_of_birth, current_club_id",
    ),
    "player_club_id": ("stg_clubs", "club_id", "name"),
    "competition_id": ("stg_competitions", "competition_id", "name, type"),
    "game_id": (
        "stg_games",
        "game_id",
        "season, home_club_id, away_club_id, home_club_goals, away_club_goals",
    ),
}


def reconcile_appearances(
    table: Table,
    sources: Tables,
    enrich: Callable[[DataFrame], DataFrame],
    full_refresh: bool = False,
    properties: Properties | None = None,
) -> None:
    """Update `table` to equal `enrich` applied to all raw appearances, in a single commit.

    `sources` provides the raw appearances and the staging models. Loads are tracked only by
    timestamp and row count, so rows modified in place require a `full_refresh`.
    """
    appearances_df = sources["raw_appearances"]
    previous_dir = table.current().properties.get(DIGESTS)
    digest_dir = f"_digests/{uuid4().hex}"
    _compute_digests(sources).write.parquet(f"{table.path}/{digest_dir}")
    properties = {**(properties or {}), DIGESTS: digest_dir}
    if full_refresh or previous_dir is None:
        table.replace(enrich(appearances_df), properties)
        return

    reader = table.spark.read.schema(_DIGEST_SCHEMA)
    old_digests_df, new_digests_df = (
        reader.parquet(f"{table.path}/{subdir}")
        for subdir in (previous_dir, digest_dir)
    )
    # These timestamp strings sort chronologically. Loads after the high-water mark take precedence
    # over all stored rows.
    high_water_mark = (
        old_digests_df.where(F.col("link") == _LOAD_TIME_COLUMN)
        .agg(F.max("id"))
        .first()[0]
    )
    is_new = (
        F.col(_LOAD_TIME_COLUMN) > F.lit(high_water_mark).cast("timestamp_ntz")
        if high_water_mark
        else F.lit(True)
    )
    with Scratch(table.spark) as scratch:
        changed_df = scratch.materialize(
            old_digests_df.union(new_digests_df)
            .groupBy("link", "id", "digest")
            .agg(*named_exprs(sides="count(*)"))
            .where(
                (F.col("sides") == 1)
                & (
                    (F.col("link") != _LOAD_TIME_COLUMN)
                    | (F.col("id") <= high_water_mark)
                )
            )
        )
        join_keys = [row.link for row in changed_df.select("link").distinct().collect()]
        if not join_keys:
            table.merge(enrich(appearances_df.where(is_new)), [_KEY_COLUMN], properties)
            return
        stored_df = table.read()
        historical_df = appearances_df.where(~is_new)
        affected_keys_df = _find_affected_keys(
            changed_df, join_keys, historical_df, stored_df
        )
        stale_keys_df = scratch.materialize(
            filter_not_null(affected_keys_df, APPEARANCE_KEY)
        )
        versions_df = filter_by_keys(historical_df, stale_keys_df)
        upserts_df = scratch.materialize(
            enrich(versions_df.unionByName(appearances_df.where(is_new)))
        )
        stored_keys_df = filter_by_keys(
            stored_df.select(_KEY_COLUMN, *APPEARANCE_KEY), stale_keys_df
        )
        deletes_df = join_null_safe(
            stored_keys_df, upserts_df.select(_KEY_COLUMN), _KEY_COLUMN, "left_anti"
        )
        table.merge(
            union_all([upserts_df, deletes_df.withColumn(DELETED, F.lit(True))]),
            [_KEY_COLUMN],
            properties,
        )


def _compute_digests(sources: Tables) -> DataFrame:
    load_counts_df = sources["raw_appearances"].groupBy(_LOAD_TIME_COLUMN).count()
    return union_all(
        [
            load_counts_df.selectExpr(
                f"'{_LOAD_TIME_COLUMN}' AS link",
                f"string({_LOAD_TIME_COLUMN}) AS id",
                "count AS digest",
            ),
            *(
                sources[model].selectExpr(
                    f"'{foreign_key}' AS link",
                    f"string({primary_key}) AS id",
                    f"xxhash64(to_json(struct({columns}))) AS digest",
                )
                for foreign_key, (model, primary_key, columns) in _LOOKUPS.items()
            ),
        ]
    )


def _find_affected_keys(
    changed_df: DataFrame,
    join_keys: list[str],
    historical_df: DataFrame,
    stored_df: DataFrame,
) -> DataFrame:
    """Return the keys of appearances with any version that references an id in `changed_df`."""
    source_df = fill_defaults(historical_df, {"player_club_id": NO_CLUB_ID})
    candidates = [(join_key, source_df) for join_key in join_keys]
    if _LOAD_TIME_COLUMN in join_keys:
        # Rows deleted from the source can only be found in the stored table.
        candidates.append(
            (
                _LOAD_TIME_COLUMN,
                stored_df.withColumnRenamed(
                    "appearance_loaded_timestamp", _LOAD_TIME_COLUMN
                ),
            )
        )

    def find_matching_keys(join_key: str, df: DataFrame) -> DataFrame:
        typed_id = F.col("id").cast(df.schema[join_key].dataType)
        ids_df = changed_df.where(F.col("link") == join_key).select(
            F.when(F.col("link") == join_key, typed_id)
        )
        return semi_join_parent(df, join_key, ids_df.toDF("id"), "id").select(
            *APPEARANCE_KEY
        )

    return union_all(
        find_matching_keys(*candidate) for candidate in candidates
    ).distinct()
