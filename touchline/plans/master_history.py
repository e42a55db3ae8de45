"""SCD Type 2 history of the player master data, where each load is a full snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import local_frame, named_exprs, union_all
from touchline.operators.dedupe import latest_per_key
from touchline.sources.raw import RAW_COLUMNS, raw_schema
from touchline.storage.namespace import Namespace
from touchline.storage.table import Table, open_table

_ATTRIBUTES = list(RAW_COLUMNS["raw_players"])[1:]
_TYPED_ATTRIBUTES = ", ".join(
    f"{name} {RAW_COLUMNS['raw_players'][name]}" for name in _ATTRIBUTES
)
_SCHEMA = f"""
    player_id bigint, version bigint, {_TYPED_ATTRIBUTES},
    valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, end_reason string
"""
_APPLIED_THROUGH_PROPERTY = "applied_through"


def read_master_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained player master snapshots, falling back to the current `raw_players`."""
    tables = Namespace(spark, data_dir)
    name = "player_master_loads" if "player_master_loads" in tables else "raw_players"
    return tables.read(name, raw_schema("raw_players"))


def apply_master_loads(table: Table, loads_df: DataFrame) -> None:
    """Close and insert versions for all loads after the last applied one, in a single commit.

    Needs only those loads and each player's latest stored version. Each player's window partition
    has at most one row per load.
    """
    table.declare(_SCHEMA)
    if applied_through := table.current().properties.get(_APPLIED_THROUGH_PROPERTY):
        loads_df = loads_df.where(
            F.col("loaded_timestamp") > F.lit(applied_through).cast("timestamp_ntz")
        )
    load_times = sorted(
        row[0] for row in loads_df.select("loaded_timestamp").distinct().collect()
    )
    if not load_times:
        return
    load_index_df = local_frame(
        table.spark, enumerate(load_times, 1), "load int, valid_from timestamp_ntz"
    )
    snapshots_df = (
        loads_df.selectExpr("player_id", *_ATTRIBUTES, "loaded_timestamp AS valid_from")
        .distinct()
        .join(F.broadcast(load_index_df), "valid_from")
    )
    # Treat an open version as load 0. A closed one gets -1, so that no new load can extend it.
    stored_df = latest_per_key(table.read(), ["player_id"], ["version"]).selectExpr(
        "player_id",
        *_ATTRIBUTES,
        "valid_from",
        "version stored",
        "if(is_current, 0, -1) load",
    )

    player_window = Window.partitionBy("player_id")
    load_window = player_window.orderBy("load")
    attributes = F.struct(*_ATTRIBUTES)
    version_starts_df = (
        union_all([snapshots_df, stored_df])
        .withColumns(
            {
                "load_before": F.lag("load").over(load_window),
                "unchanged": F.lag(attributes).over(load_window).eqNullSafe(attributes),
                "last_listed": F.max("load").over(player_window),
                "first_version": F.coalesce(
                    F.max("stored").over(player_window), F.lit(1)
                ),
            }
        )
        .where("NOT (unchanged AND load_before = load - 1)")
    )
    versions_df = version_starts_df.withColumns(
        {
            "version": F.col("first_version") + F.row_number().over(load_window) - 1,
            "ended_by": F.coalesce(
                F.lead("load_before").over(load_window), "last_listed"
            )
            + 1,
            "next_start": F.lead("load").over(load_window),
        }
    ).join(F.broadcast(load_index_df.toDF("ended_by", "valid_to")), "ended_by", "left")
    upserts_df = versions_df.where(
        "load > 0 OR load = 0 AND valid_to IS NOT NULL"
    ).select(
        *["player_id", "version", *_ATTRIBUTES, "valid_from", "valid_to"],
        *named_exprs(
            is_current="valid_to IS NULL",
            end_reason="CASE WHEN next_start = ended_by THEN 'changed' "
            "WHEN valid_to IS NOT NULL THEN 'removed' END",
        ),
    )
    table.merge(
        upserts_df,
        ["player_id", "version"],
        {_APPLIED_THROUGH_PROPERTY: load_times[-1].isoformat(" ")},
    )


def player_master_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply new master snapshots to an SCD Type 2 table with one row per player and version.

    `valid_to` is exclusive. `end_reason` is `changed` or `removed`; both columns are null for a
    current version. A player who reappears or reverts to earlier values gets a new `version`.
    """
    table = open_table(spark, target)
    apply_master_loads(table, read_master_loads(spark, data_dir))
    return table.read()
