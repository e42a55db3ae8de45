"""Parquet tables with atomic writes.

Vanilla Spark can neither merge into a Parquet table nor overwrite one safely. Here every write goes
to a new subdirectory, and only then is a small numbered commit file added that lists the active
files. Readers use the latest commit, so a failed or interrupted write has no effect, and a read is
always a plain scan. Committed files are never modified or deleted. A table supports one writer at a
time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.frames import as_schema, local_frame, quoted, text_literal, union_all
from touchline.operators.joins import join_null_safe, split_by_bloom_filter
from touchline.operators.merge import key_bounds, widen_schema, within_bounds
from touchline.storage import catalog
from touchline.storage.files import Location
from touchline.storage.scratch import Scratch, new_scratch_path

# A table that would exceed this many folders has the smaller half of them compacted into one.
MAX_FOLDERS = 32
# Above this many keys, a merge cannot rely on a broadcast join and applies a Bloom filter first.
FEW_KEYS = 10_000
# Unlike the default codec, zstd halves the size of the hex keys that dominate a model's files.
COMPRESSION = "zstd"

# Boolean tombstone column: a merge deletes the key of any row where it is true.
DELETED = "_deleted"
_FILE_NAME = "_metadata.file_name"

Properties = Mapping[str, Any]
# Maps each data folder to the names of its files that merges have replaced.
Folders = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Without a `schema`, the table does not exist in it."""

    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    folders: Folders = field(default_factory=dict)
    provisional: str | None = None
    names: Sequence[str] = ()
    properties: Properties = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else StructType()

    def widened(self, rows: DataFrame) -> "Commit":
        """Return a copy with the schema evolved to include any new columns in `rows`."""
        return replace(self, schema=widen_schema(self.columns, rows.schema).jsonValue())

    def with_folders(
        self, added: Folders, removed: Sequence[str | None] = ()
    ) -> "Commit":
        """Return a copy that excludes the `removed` folders and includes the `added` ones."""
        retained = {
            folder: files
            for folder, files in self.folders.items()
            if folder not in removed
        }
        return replace(self, folders={**retained, **added})


class Table:
    """A versioned Parquet table stored at `path`.

    The `properties` passed to a write are committed atomically with its rows and persist until
    overwritten. They hold descriptions and let a job track which input it has processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Location(spark, f"{path}/_commits")
        self._last_seen: int | None = None

    def exists(self) -> bool:
        return self.current().schema is not None

    def current(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        number = self._newest_number()
        return (
            Commit(**json.loads(self._commit_file(number).read_text()))
            if number
            else Commit()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._published())

    def folders(self) -> list[str]:
        """Return the active data folders. Retention may delete any other data folder."""
        return [self._resolve(folder) for folder in self.current().folders]

    def declare(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so that it can be read before its first write."""
        if not self.exists():
            self.adopt([], as_schema(schema))

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.replace(rows)

    def replace(
        self,
        rows: DataFrame,
        properties: Properties | None = None,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them, read back from storage.

        Without `rebalance`, each task writes a file to every partition it has rows for. This
        avoids a shuffle when there are few partitions and the rows have just been shuffled.
        """
        commit = replace(
            self.current(), schema=rows.schema.jsonValue(), partition_by=partition_by
        )
        commit = replace(commit, folders=self._write(commit, rows, rebalance))
        self._commit(commit, properties)
        return self._scan(commit)

    def adopt(self, folders: Sequence[str], schema: StructType) -> None:
        """Replace the table's data with unpartitioned Parquet `folders`, relative to its path."""
        commit = replace(self.current(), schema=schema.jsonValue(), partition_by=())
        self._commit(replace(commit, folders=dict.fromkeys(folders, ())))

    def append(
        self,
        rows: DataFrame,
        properties: Properties | None = None,
        provisional: bool = False,
    ) -> DataFrame:
        """Append `rows`, adding any new columns, and return those rows read back from storage.

        `provisional` rows are removed by the next append.
        """
        commit = self.current().widened(rows)
        added = self._write(commit, rows)
        commit = self._tidied(
            commit.with_folders({}, [commit.provisional])
        ).with_folders(added)
        self._commit(
            replace(commit, provisional=min(added) if provisional else None), properties
        )
        return self._scan(commit, added)

    def merge(
        self, rows: DataFrame, key: Sequence[str], properties: Properties | None = None
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by `key`. A row flagged `DELETED` deletes its key.

        Only the key columns are scanned to find files with matching keys, and only those files are
        rewritten. Each batch has its own files, so updates to recent rows do not touch old files.
        New columns are added, and are null in unchanged rows. Returns the upserted rows, read back
        from storage.
        """
        commit = self.current().widened(rows.drop(DELETED))
        bounds = Observation()
        rows = rows.observe(bounds, *key_bounds(key))
        with Scratch(self.spark) as scratch:
            # A partitioned write shuffles, and Spark loses observations below an empty shuffle.
            if DELETED in rows.columns or commit.partition_by:
                batch_df = scratch.materialize(rows)
                added = self._write(commit, _drop_deleted_rows(batch_df))
            else:
                added = self._write(commit, rows)
                batch_df = self._scan(commit, added)
            if row_count := bounds.get.get("rows", 1):
                keys = batch_df.select(*key)
                in_bounds = within_bounds(keys.schema, bounds.get)
                commit = self._without(
                    commit, keys, in_bounds, row_count > FEW_KEYS, scratch
                )
                commit = self._tidied(commit).with_folders(added)
        self._commit(commit, properties)
        return self._scan(commit, added)

    def drop(self) -> None:
        """Drop the table, leaving its files for retention to delete."""
        commit = self.current()
        self._commit(Commit(commit.number, names=commit.names))

    def publish_as(self, name: str) -> None:
        """Register the table and its description as a catalog view that later writes refresh."""
        commit = self._published()
        if name not in commit.names:
            self._store(replace(commit, names=[*commit.names, name]))
        self._point(name, commit)

    def _commit_file(self, number: int) -> Location:
        return self._commits / f"{number:012d}.json"

    def _newest_number(self) -> int:
        """Return the latest commit number, listing commits once and then probing for newer ones."""
        if self._last_seen is None:
            numbers = [name.removesuffix(".json") for name in self._commits.names()]
            self._last_seen = max(map(int, filter(str.isdigit, numbers)), default=0)
        while self._commit_file(next_number := self._last_seen + 1).exists():
            self._last_seen = next_number
        return self._last_seen

    def _published(self) -> Commit:
        commit = self.current()
        if commit.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return commit

    def _commit(self, commit: Commit, properties: Properties | None = None) -> None:
        """Publish `commit` as the next version and refresh the views this table still owns."""
        commit = replace(commit, properties={**commit.properties, **(properties or {})})
        self._store(commit)
        for name in commit.names:
            if catalog.get_view_owner(self.spark, name) == self._commits.absolute():
                self._point(name, commit)

    def _store(self, commit: Commit) -> None:
        """Write the next commit file. Fails if another writer committed since `commit` was read."""
        next_commit = replace(commit, number=commit.number + 1)
        self._commit_file(next_commit.number).create_text(
            json.dumps(asdict(next_commit))
        )

    def _point(self, name: str, commit: Commit) -> None:
        if commit.schema is None:
            catalog.drop_view(self.spark, name)
            return
        path_filters = {
            self._resolve(folder): _active_files_predicate(replaced_files)
            for folder, replaced_files in commit.folders.items()
        }
        query = catalog.build_parquet_query(self.spark, path_filters, commit.columns)
        description = commit.properties.get("description", "")
        owner = self._commits.absolute()
        catalog.publish_view(
            self.spark, name, query, commit.columns, description, owner
        )

    def _resolve(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def _write(
        self, commit: Commit, rows: DataFrame, rebalance: bool = True
    ) -> Folders:
        folder = _new_data_folder_name()
        if commit.partition_by:
            if not set(commit.partition_by) <= set(rows.columns):
                rows = union_all([rows, self._scan(commit, {})])
            # Write few, evenly sized files: Spark splits large partitions and coalesces small ones.
            rows = rows.hint("rebalance", *commit.partition_by) if rebalance else rows
        writer = rows.write.partitionBy(*commit.partition_by)
        writer.parquet(self._resolve(folder), compression=COMPRESSION)
        return {folder: ()}

    def _scan(
        self, commit: Commit, folders: Folders | None = None, *extra_columns: Column
    ) -> DataFrame:
        """Read the given folders (all by default), pruning replaced files from the scan."""
        folders = commit.folders if folders is None else folders
        if not folders:
            return local_frame(self.spark, [], commit.columns)

        def scan_group(group: list[str]) -> DataFrame:
            df = self.spark.read.schema(commit.columns).parquet(
                *map(self._resolve, group)
            )
            replaced_files = [name for folder in group for name in folders[folder]]
            df = (
                df.where(_active_files_predicate(replaced_files))
                if replaced_files
                else df
            )
            return df.select(*map(quoted, commit.columns.names), *extra_columns)

        # Partition discovery supports only one root at a time, and puts partition columns last.
        groups = (
            [[folder] for folder in folders] if commit.partition_by else [list(folders)]
        )
        return union_all(map(scan_group, groups))

    def _without(
        self,
        commit: Commit,
        keys: DataFrame,
        in_bounds: Column,
        use_bloom: bool,
        scratch: Scratch,
    ) -> Commit:
        """Delete `keys` by rewriting their files. Only rows satisfying `in_bounds` can match."""
        if not commit.folders:
            return commit
        existing_df = self._scan(commit, None, F.col(_FILE_NAME).alias("_file"))
        candidates_df = (
            split_by_bloom_filter(existing_df.where(in_bounds), keys)[0]
            if use_bloom
            else existing_df.where(in_bounds)
        )
        matched_df = join_null_safe(candidates_df, keys, keys.columns, "left_semi")
        if use_bloom:
            matched_df = scratch.materialize(matched_df.select(*keys.columns, "_file"))
            keys = matched_df.drop("_file")
        affected_files = {
            row._file for row in matched_df.select("_file").distinct().collect()
        }
        if not affected_files:
            return commit
        affected_df = existing_df.where(F.col("_file").isin(affected_files)).drop(
            "_file"
        )
        maybe_matched_df, *unmatched_dfs = (
            split_by_bloom_filter(affected_df, keys) if use_bloom else [affected_df]
        )
        retained_df = union_all(
            [
                join_null_safe(maybe_matched_df, keys, keys.columns, "left_anti"),
                *unmatched_dfs,
            ]
        )
        folders = dict(self._write(commit, retained_df))
        for folder, replaced_files in commit.folders.items():
            files = {
                path.rsplit("/")[-1]
                for path in self._scan(commit, {folder: ()}).inputFiles()
            }
            if files - affected_files - set(replaced_files):
                folders[folder] = sorted(files & affected_files.union(replaced_files))
        return replace(commit, folders=folders)

    def _tidied(self, commit: Commit) -> Commit:
        if len(commit.folders) < MAX_FOLDERS:
            return commit
        sizes = {
            folder: Location(self.spark, self._resolve(folder)).size()
            for folder in commit.folders
        }
        smallest = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
        to_compact = {folder: commit.folders[folder] for folder in smallest}
        compacted = self._write(commit, self._scan(commit, to_compact))
        return commit.with_folders(compacted, list(to_compact))


def _new_data_folder_name() -> str:
    return f"data-{uuid4().hex}"


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.where(f"{DELETED} IS NOT TRUE").drop(DELETED)
        if DELETED in rows.columns
        else rows
    )


def _active_files_predicate(replaced_files: Sequence[str]) -> str:
    file_literals = ", ".join(map(text_literal, replaced_files))
    return f"{_FILE_NAME} NOT IN ({file_literals})" if replaced_files else "true"


def open_table(spark: SparkSession, target: str | None) -> Table:
    """Return the table at `target`, or a new scratch table if no target is given."""
    return Table(spark, target or new_scratch_path(spark))


def materialize_table(
    rows: DataFrame, target: str | None, description: str = ""
) -> DataFrame:
    """Overwrite the table at `target`, or a scratch table, with `rows` and read them back."""
    return open_table(rows.sparkSession, target).replace(
        rows, {"description": description}
    )


def split_into_tables(
    rows: DataFrame,
    table_name: Column,
    columns: Mapping[str, Sequence[str]],
    target: str,
) -> dict[str, Table]:
    """Overwrite several tables under `target` in one pass, each with its own rows and `columns`."""
    spark = rows.sparkSession
    shared_dir = _new_data_folder_name()
    rows.withColumn("part", table_name).write.partitionBy("part").parquet(
        f"{target}/{shared_dir}"
    )
    partition_dirs = Location(spark, f"{target}/{shared_dir}").names()
    tables = {name: Table(spark, f"{target}/{name}") for name in columns}
    for name, table in tables.items():
        folders = (
            [f"../{shared_dir}/part={name}"] if f"part={name}" in partition_dirs else []
        )
        table.adopt(folders, rows.select(*columns[name]).schema)
    return tables
