"""Streaming ingestion of landing files."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.defaults import RUN_TIME
from touchline.ingest.loader import RawTableLoader
from touchline.ingest.validation import file_pattern_for_tables
from touchline.operators.joins import join_null_safe
from touchline.sources.landing import (
    contains_archive,
    add_line_positions,
    read_archive,
    read_line_stream,
    extract_archive,
)
from touchline.sources.raw import raw_schema
from touchline.storage.files import Location
from touchline.storage.scratch import new_scratch_path
from touchline.streaming.feed import process_available_data

DEFAULT_FILE_BATCHES = 2


def stream_ingest(
    folder: str, loader: RawTableLoader, loaded_at: datetime | None = None
) -> DataStreamWriter:
    """Load each file that arrives in `folder` for one of the loader's tables, exactly once.

    Rejected files are recorded in `loader.log()` and do not stop the stream. Without `loaded_at`,
    rows are stamped with their batch's processing time.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        loader.load_lines(add_line_positions(batch_df), loaded_at or now)

    file_filter = F.col("file_name").rlike(
        rf"\A{file_pattern_for_tables(loader.tables)}\z"
    )
    writer = (
        read_line_stream(loader.spark, folder)
        .where(file_filter)
        .writeStream.foreachBatch(load_batch)
    )
    checkpoint = f"{loader.target}/_checkpoints/{'-'.join(loader.tables)}"
    return writer.option("checkpointLocation", checkpoint)


def _ingest_archive(
    archive_df: DataFrame, loader: RawTableLoader, loaded_at: datetime, waves: int
) -> None:
    """Extract new archived files to a watched folder in batches, running the stream after each."""
    backfill_dir = Location(loader.spark, f"{loader.target}/_backfill")
    landing_dir = backfill_dir / "delivered"
    landing_dir.make_folder()
    writer = stream_ingest(landing_dir.path, loader, loaded_at)
    if landing_dir.names():
        # Process the backlog first so that the log includes every previously delivered file.
        process_available_data(loader.spark, writer)
        archive_df = join_null_safe(archive_df, loader.log(), "file_name", "left_anti")
    for batch_index in range(waves):
        batch_name = f"wave-{uuid4().hex}"
        files_df = archive_df.where(
            F.pmod(F.xxhash64("file_name"), waves) == batch_index
        )
        extract_archive(files_df, (backfill_dir / batch_name).path)
        (backfill_dir / batch_name).move_to(landing_dir / batch_name)
        process_available_data(loader.spark, writer)


def stream_ingest_valuations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
    waves: int = DEFAULT_FILE_BATCHES,
) -> DataFrame:
    """Append each new valuation file to `<target>/raw_player_valuations`, exactly once.

    `data_dir` is the landing folder to watch, or holds an archive whose files arrive in `waves`.
    """
    table_name = "raw_player_valuations"
    loader = RawTableLoader(
        spark, target or new_scratch_path(spark), tables=[table_name]
    )
    loader.table(table_name).declare(raw_schema(table_name))
    if contains_archive(spark, data_dir):
        archive_df = read_archive(
            spark, data_dir, file_pattern_for_tables([table_name])
        )
        _ingest_archive(archive_df, loader, loaded_at, waves)
    else:
        process_available_data(spark, stream_ingest(data_dir, loader, loaded_at))
    return loader.table(table_name).read()
