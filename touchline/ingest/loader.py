"""Strict, idempotent loading: each file is loaded atomically and only once, or rejected in full."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.frames import (
    map_concurrently,
    local_frame,
    named_exprs,
    timestamp_ntz_literal,
    union_all,
)
from touchline.ingest import validation
from touchline.ingest.validation import ALREADY_LOADED, EMPTY, IGNORED, LOADED
from touchline.operators.dedupe import latest_per_key
from touchline.operators.projection import filter_not_null
from touchline.sources.csv_files import CsvFiles, parse_csv_lines
from touchline.sources.landing import LandingFolder
from touchline.sources.raw import RAW_COLUMNS, raw_schema
from touchline.storage.files import Location
from touchline.storage.scratch import Scratch
from touchline.storage.table import Table

_LOG_SCHEMA = (
    "file_name string, table_name string, status string, loaded_timestamp timestamp_ntz"
)
_LOADED_FILTER = f"status = '{LOADED}'"


def with_lineage(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Append the load timestamp and source file to typed CSV records, dropping internal columns."""
    return records.selectExpr(
        "* EXCEPT (_file_name, _position)",
        f"{timestamp_ntz_literal(loaded_at)} AS loaded_timestamp",
        "_file_name AS source_file",
    )


@dataclass(frozen=True)
class RawTableLoader:
    """Loads the landing files for `tables` into the raw tables under `target`.

    Records are appended by default. Tables listed in `merged` are upserted on their id, which is
    the table's first column.

    Each load first logs the validation status of every file. Each table then commits its rows and
    the load id atomically, so a run can tell which files were loaded even if the last run failed.
    """

    spark: SparkSession
    target: str
    tables: Sequence[str] = tuple(RAW_COLUMNS)
    merged: Collection[str] = ()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.target}/{name}")

    def load(self, folder: LandingFolder, loaded_at: datetime) -> DataFrame:
        """Load the folder's new files and return each file's table, status and loaded row count."""
        matching_names = set(
            folder.names(validation.file_pattern_for_tables(self.tables))
        )
        new_names = self._new_among(matching_names)
        load_results = self.load_lines(folder.lines(sorted(new_names)), loaded_at)

        def build_fallback_row(name: str) -> tuple:
            if name not in matching_names:
                return name, None, IGNORED
            return (
                name,
                validation.parse_table_name(name),
                EMPTY if name in new_names else ALREADY_LOADED,
            )

        schema = "file_name string, table_name string, fallback string"
        listing_df = local_frame(
            self.spark, map(build_fallback_row, folder.names()), schema
        )
        return listing_df.join(load_results, "file_name", "left").selectExpr(
            "file_name",
            "table_name",
            "coalesce(status, fallback) AS status",
            "coalesce(rows_loaded, 0) AS rows_loaded",
        )

    def load_lines(self, lines: DataFrame, loaded_at: datetime) -> DataFrame:
        """Load the lines of complete files. Return status and row count per file with a header."""
        load_id = uuid4().hex
        with Scratch(self.spark) as scratch:
            files = validation.declared_files(
                scratch.materialize(parse_csv_lines(lines)), scratch
            )
            status_df, tables_to_load = self._log_verdicts(files, loaded_at, load_id)
            valid_files = CsvFiles(files.lines, status_df.where(_LOADED_FILTER))

            def write_table(name: str) -> DataFrame:
                if name in tables_to_load:
                    return self._publish(name, valid_files, loaded_at, load_id)
                self.table(name).declare(raw_schema(name))
                return local_frame(self.spark, [], "source_file string")

            written_dfs = map_concurrently(self.spark, write_table, self.tables)
        source_files = union_all(
            df.selectExpr("source_file AS file_name") for df in written_dfs
        )
        row_counts = source_files.groupBy("file_name").agg(
            *named_exprs(rows_loaded="count(*)")
        )
        return status_df.select("file_name", "status").join(
            row_counts, "file_name", "left"
        )

    def log(self, load_ids: Sequence[str] = ("*",)) -> DataFrame:
        """Read the file statuses of the given loads (all by default), including rejected files."""
        if not Location(self.spark, self._log_path("")).exists():
            return local_frame(self.spark, [], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            *map(self._log_path, load_ids)
        )

    def _log_path(self, load_id: str) -> str:
        return f"{self.target}/_loads/{load_id}"

    def _log_verdicts(
        self, files: CsvFiles, loaded_at: datetime, load_id: str
    ) -> tuple[DataFrame, list[str]]:
        """Validate the files and log their statuses. Return the statuses and the tables to load."""
        status_df = validation.with_status(files)
        if (loaded_files := self._loaded_files()) is not None:
            already_loaded_df = loaded_files.withColumn("repeat", F.lit(ALREADY_LOADED))
            status_df = status_df.join(already_loaded_df, "file_name", "left")
            status_df = status_df.withColumn(
                "status", F.coalesce("repeat", "status")
            ).drop("repeat")
        status_df = status_df.withColumn(
            "loaded_timestamp", F.expr(timestamp_ntz_literal(loaded_at))
        )
        observation = Observation()
        path = self._log_path(load_id)
        metrics = named_exprs(
            tables=f"collect_set(if({_LOADED_FILTER}, table_name, NULL))"
        )
        status_df.observe(observation, *metrics).write.parquet(path)
        return self.spark.read.schema(status_df.schema).parquet(path), list(
            observation.get["tables"]
        )

    def _applied_entries(self, name: str) -> list[str]:
        return self.table(name).current().properties.get("loads", [])

    def _loaded_files(self) -> DataFrame | None:
        """Return the names of files committed to their tables, or None before the first load."""
        logs = [
            self.log(load_ids).where(F.col("table_name") == name)
            for name in self.tables
            if (load_ids := self._applied_entries(name))
        ]
        return (
            union_all(logs).where(_LOADED_FILTER).select("file_name") if logs else None
        )

    def _new_among(self, file_names: set[str]) -> set[str]:
        """Return the file names not yet loaded, without collecting the load log to the driver."""
        loaded_files = self._loaded_files()
        if loaded_files is None:
            return file_names
        listing_df = local_frame(
            self.spark, [(name,) for name in file_names], "file_name string"
        )
        return {
            row.file_name
            for row in listing_df.join(loaded_files, "file_name", "left_anti").collect()
        }

    def _publish(
        self, name: str, valid_files: CsvFiles, loaded_at: datetime, load_id: str
    ) -> DataFrame:
        files = CsvFiles(
            valid_files.lines.where(
                F.col("file_name").startswith(validation.file_prefix(name))
            ),
            valid_files.headers.where(F.col("table_name") == name),
        )
        records = files.typed(RAW_COLUMNS[name])
        properties = {"loads": [*self._applied_entries(name), load_id]}
        if name not in self.merged:
            return self.table(name).append(with_lineage(records, loaded_at), properties)
        key = records.columns[:1]
        latest_df = latest_per_key(
            filter_not_null(records, key), key, ["_file_name", "_position"]
        )
        return self.table(name).merge(
            with_lineage(latest_df, loaded_at), key, properties
        )
