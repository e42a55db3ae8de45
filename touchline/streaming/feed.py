"""Streaming sources for the raw tables."""

from collections.abc import Mapping, Sequence
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.frames import map_concurrently
from touchline.functions.dates import epoch_micros
from touchline.operators.joins import join_null_safe
from touchline.session import session_settings
from touchline.sources.raw import LINEAGE_COLUMNS, Tables, raw_schema, scan_source
from touchline.storage.files import Location
from touchline.storage.scratch import materialize
from touchline.storage.table import COMPRESSION, Table

DEFAULT_BACKFILL_BATCHES = 3
ROWS_PER_PARTITION = 500_000
# Session config that limits the bytes read from an inbox per micro-batch, oldest file first.
BATCH_BYTES_SETTING = "spark.touchline.maxBatchBytes"

# Unless the session overrides it, state is stored in RocksDB so that it can exceed the heap size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query with `STATE_SETTINGS`, then restore the session config.

    The shuffle partition count is fixed on first start: `num_partitions`, or else the session's.
    """
    with _stream_start_lock:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if num_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
        with session_settings(spark, settings):
            return writer.start()


def process_available_data(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Start the query from its checkpoint, process all available data, and stop it."""
    query = start(spark, writer.trigger(availableNow=True), num_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class Feed:
    """A streaming source for Parquet files arriving under `<inbox>/<raw table>`."""

    def __init__(self, spark: SparkSession, inbox: str):
        self.spark = spark
        self.inbox = Location(spark, inbox)

    def stream(self, name: str) -> DataFrame:
        """Read one raw table as a stream, using its declared schema."""
        (self.inbox / name).make_folder()
        reader = self.spark.readStream.schema(raw_schema(name)).option(
            "recursiveFileLookup", True
        )
        return reader.options(**self._limits()).parquet((self.inbox / name).path)

    def run(self, writer: DataStreamWriter) -> None:
        """Run the writer's query until all available data is processed."""
        process_available_data(self.spark, writer)

    def _limits(self) -> dict[str, str]:
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, None)
        return {"maxBytesPerTrigger": max_bytes} if max_bytes else {}


class Backfill(Feed):
    """A feed that replays stored tables in load order, in `waves` batches staged in `folder`.

    Each run delivers only the source files that earlier runs have not. Batch boundaries split the
    first table's new rows roughly evenly.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Tables, waves: int):
        super().__init__(spark, f"{folder}/delivered")
        self._folder = Location(spark, folder)
        self._tables = tables
        self._waves = waves

    def run(self, writer: DataStreamWriter) -> None:
        """Stage new rows, then move each batch to the inbox and process it in turn."""
        new_dfs = {name: self._undelivered(name) for name in self._tables}
        load_time = epoch_micros("loaded_timestamp")
        quantiles = [index / self._waves for index in range(1, self._waves + 1)]
        first_df = next(iter(new_dfs.values()))
        row_count, bounds = first_df.agg(
            F.count("*"), F.percentile_approx(load_time, quantiles, 100)
        ).first()
        batch_col = sum(
            ((load_time > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
        )
        run_id = uuid4().hex
        staging_dir = self._folder / f"waiting-{run_id}"

        def stage_table(name: str) -> None:
            staging_writer = (
                new_dfs[name].withColumn("wave", batch_col).write.partitionBy("wave")
            )
            staging_writer.parquet((staging_dir / name).path, compression=COMPRESSION)

        map_concurrently(self.spark, stage_table, new_dfs)
        for index in range(self._waves if row_count else 1):
            for name in new_dfs:
                partition_dir = staging_dir / name / f"wave={index}"
                if partition_dir.exists():
                    partition_dir.move_to(self.inbox / name / f"wave-{run_id}-{index}")
            process_available_data(self.spark, writer, self._partitions(row_count))
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)

    def _limits(self) -> dict[str, str]:
        """Return no size limit, so that each backfill batch runs as a single micro-batch.

        Files within a batch are not in load order. Increase `waves` for smaller batches.
        """
        return {}

    def _undelivered(self, name: str) -> DataFrame:
        df, folder = self._tables[name], self.inbox / name
        if not folder.names():
            return df
        reader = self.spark.read.schema(df.schema).option("recursiveFileLookup", True)
        delivered_df = reader.parquet(folder.path).select(*LINEAGE_COLUMNS).distinct()
        return join_null_safe(
            df, materialize(delivered_df), list(LINEAGE_COLUMNS), "left_anti"
        )

    def _partitions(self, row_count: int) -> int | None:
        """Return a shuffle partition count for `row_count`, or None if the session sets one.

        State keeps its initial partition count, so set it explicitly if the history will grow.
        """
        if self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None):
            return None
        return max(
            row_count // ROWS_PER_PARTITION, self.spark.sparkContext.defaultParallelism
        )


def open_feed(
    table: Table,
    data_dir: str,
    columns: Mapping[str, Sequence[str]],
    inbox: str | None,
    waves: int,
) -> Feed:
    """Return the feed for `table`: `inbox` if given, or a backfill of the required raw columns."""
    spark = table.spark
    if inbox:
        return Feed(spark, inbox)
    tables = {
        name: scan_source(spark, data_dir, name).select(
            sorted({*required, *LINEAGE_COLUMNS})
        )
        for name, required in columns.items()
    }
    return Backfill(spark, f"{table.path}/_backfill", tables, waves)
