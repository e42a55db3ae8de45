"""Jobs that load landing files into the raw tables using their declared schemas.

`data_dir` is either a landing folder or a folder of tables with the files archived in
`landing_lines`. Tables are written under `target`, or to scratch space if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_TIME
from touchline.frames import timestamp_ntz_literal
from touchline.ingest import validation
from touchline.ingest.loader import RawTableLoader, with_lineage
from touchline.operators.joins import flag_existing
from touchline.sources.csv_files import CsvFiles, parse_csv_lines
from touchline.sources.landing import read_matching_lines, open_landing
from touchline.sources.raw import RAW_COLUMNS, TABLES_WITH_ID, scan_source
from touchline.storage.scratch import Scratch, new_scratch_path
from touchline.storage.table import Table


def load_landing_zone(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
    merge_by_id: bool = False,
) -> DataFrame:
    """Append every valid new file to its raw table and return each file's load status.

    With `merge_by_id`, tables that have an id are upserted on it instead. This prevents duplicates
    when master data is redelivered.
    """
    upsert_tables = TABLES_WITH_ID if merge_by_id else ()
    loader = RawTableLoader(
        spark, target or new_scratch_path(spark), merged=upsert_tables
    )
    return loader.load(open_landing(spark, data_dir), loaded_at)


def reload_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
    pattern: str | None = None,
) -> DataFrame:
    """Overwrite one raw table with the records from all its valid files.

    Files are selected by the glob `pattern`, such as `players.csv` or `2026-*/p*.csv`. By default
    they are selected by the table's naming convention, such as `players_7.csv`.
    """
    if pattern:
        lines = read_matching_lines(spark, data_dir, pattern)
        if lines.isEmpty():
            raise FileNotFoundError(f"no lines in {data_dir}/{pattern}")
    else:
        file_name_regex = validation.file_pattern_for_tables([table])
        folder = open_landing(spark, data_dir, file_name_regex)
        lines = folder.lines(folder.names(file_name_regex))
    with Scratch(spark) as scratch:
        lines = scratch.materialize(parse_csv_lines(lines))
        status_df = validation.with_status(
            validation.declared_files(lines, scratch, table)
        )
        valid_headers = scratch.materialize(
            status_df.where(F.col("status") == validation.LOADED)
        )
        records = with_lineage(
            CsvFiles(lines, valid_headers).typed(RAW_COLUMNS[table]), loaded_at
        )
        return Table(spark, f"{target or new_scratch_path(spark)}/{table}").replace(
            records
        )


def load_appearance_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite `raw_appearances` with the typed records from all valid appearance files.

    A file with a missing column or any bad record is rejected in full, so a partial load is never
    mistaken for a complete one.
    """
    return reload_table(spark, data_dir, "raw_appearances", target, loaded_at)


def upsert_players_from_landing(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert new player files into the master table and return each player with its merge `action`.

    The table is seeded from `raw_players` in `data_dir` if it does not exist. Files are read from
    `landing`, which defaults to the archive in `data_dir`.
    """
    name = "raw_players"
    loader = RawTableLoader(
        spark, target or new_scratch_path(spark), tables=[name], merged=[name]
    )
    players = loader.table(name)
    if not players.exists():
        players.create(scan_source(spark, data_dir, name))
    before_df = players.read()
    folder = open_landing(
        spark, landing or data_dir, validation.file_pattern_for_tables([name])
    )
    loaded_files = loader.load(folder, loaded_at).where(
        F.col("status") == validation.LOADED
    )

    after_df = flag_existing(
        players.read(), "player_id", before_df, "player_id", "known"
    )
    after_df = flag_existing(
        after_df, "source_file", loaded_files, "file_name", "delivered"
    )
    is_upserted = F.col("delivered") & F.expr(
        f"loaded_timestamp = {timestamp_ntz_literal(loaded_at)}"
    )
    action = (
        F.when(~is_upserted, "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    return after_df.select(*before_df.columns, action.alias("action"))
