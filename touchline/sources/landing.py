"""Read files that are awaiting ingestion in the landing folder.

A landed file is either a plain file or, if Spark wrote it, a `file_name=<name>` partition folder
whose part files contain its lines in order. Both are read in splits, so file size is not a limit.
Names that start with `_` or `.` are in-progress uploads and are skipped.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import local_frame
from touchline.operators.joins import lookup
from touchline.storage.files import Location
from touchline.storage.scratch import Scratch, new_scratch_path

ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"

_LINES_SCHEMA = "file_name string, position struct<part: int, offset: bigint, line: bigint>, line_text string"
_PARTS_PREFIX = "file_name="
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def contains_archive(spark: SparkSession, data_dir: str) -> bool:
    """Return whether `data_dir` contains an archive, rather than being a landing folder itself."""
    if not Location(spark, data_dir).exists():
        raise FileNotFoundError(f"no folder at {data_dir}")
    return Location(spark, f"{data_dir}/landing_lines.parquet").exists()


def read_archive(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Read the `landing_lines` table, which stores a landing folder's files as one row per line.

    If `pattern` is given, only return files whose name fully matches that regular expression.
    """
    archive_df = spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )
    return (
        archive_df.where(F.col("file_name").rlike(rf"\A(?:{pattern})\z"))
        if pattern
        else archive_df
    )


def extract_archive(archive_df: DataFrame, folder: str) -> None:
    """Write archived lines as files in a new `folder`. Large files are split across tasks."""
    # Readers strip a byte order mark at the start of a part file, so prepend an empty line to it.
    line_sql = r"if(startswith(line_text, '\uFEFF'), '\r\n' || line_text, line_text) AS line_text"
    (
        archive_df.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .selectExpr(line_sql, "file_name")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\r\n")
    )


class LandingFolder:
    """The files in the landing folder at `path`, listed once at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        visible_entries = [
            name for name in Location(spark, path).names() if name[0] not in "_."
        ]
        self.entries = {_parse_file_name(entry): entry for entry in visible_entries}

    def names(self, pattern: str = "(?s).*") -> list[str]:
        """Return the sorted file names that fully match the regular expression."""
        return sorted(name for name in self.entries if re.fullmatch(pattern, name))

    def lines(self, file_names: Iterable[str]) -> DataFrame:
        """Read the lines of the given files, in the schema returned by `add_line_positions`."""
        paths = [
            f"{self.path}/{_escape_glob(self.entries[name])}" for name in file_names
        ]
        if not paths:
            return local_frame(self.spark, [], _LINES_SCHEMA)
        return add_line_positions(
            _add_file_metadata(self.spark.read.options(**_TEXT_OPTIONS).text(paths))
        )


def open_landing(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> LandingFolder:
    """Open `data_dir` as a landing folder, or extract its archive to scratch space and open that.

    Pass `pattern` to avoid extracting files that will not be read.
    """
    if not contains_archive(spark, data_dir):
        return LandingFolder(spark, data_dir)
    extract_path = new_scratch_path(spark)
    extract_archive(read_archive(spark, data_dir, pattern), extract_path)
    return LandingFolder(spark, extract_path)


def read_matching_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The lines of the files that a pattern such as `*/players.csv` picks below `folder`.

    `file_name` is a file's whole path here, since files in different folders may share a name.
    """
    parent, _, name = f"{_escape_glob(folder)}/{pattern}".rpartition("/")
    candidate_globs = (f"{parent}/{name}", f"{parent}/{_PARTS_PREFIX}{name}")
    paths = [path for path in candidate_globs if Location(spark, path).matches_any()]
    if not paths:
        return local_frame(spark, [], _LINES_SCHEMA)
    input_glob = paths[0] if len(paths) == 1 else f"{parent}/{{{_PARTS_PREFIX},}}{name}"
    text_df = spark.read.options(**_TEXT_OPTIONS).text(input_glob)
    return add_line_positions(_add_file_metadata(text_df, whole_path=True))


def read_numbered_lines(
    spark: SparkSession, data_dir: str, pattern: str, scratch: Scratch
) -> DataFrame:
    """Read matching files from an archive or landing folder, with human-readable line numbers."""
    if contains_archive(spark, data_dir):
        return read_archive(spark, data_dir, pattern)
    folder = LandingFolder(spark, data_dir)
    lines_df = scratch.materialize(folder.lines(folder.names(pattern))).select(
        "*", "position.*"
    )
    split_keys = ["file_name", "part", "offset"]
    cumulative_window = Window.partitionBy("file_name").orderBy("part", "offset")
    line_offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("line").alias("last"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return lookup(
        lines_df, scratch.materialize(line_offsets_df), split_keys, "inner"
    ).selectExpr("file_name", "line + shift AS line_no", "line_text")


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving in `folder`. Each micro-batch contains whole files."""
    return _add_file_metadata(spark.readStream.options(**_TEXT_OPTIONS).text(folder))


def add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_text` and a `position` that orders the lines within each file.

    Positions depend on how Spark splits the files on each read, so materialize them before use.
    """
    position_sql = (
        "struct(part, offset, monotonically_increasing_id() AS line) AS position"
    )
    return lines_df.selectExpr("file_name", position_sql, "line_text")


def _parse_file_name(entry: str) -> str:
    return (
        unquote(entry[len(_PARTS_PREFIX) :])
        if entry.startswith(_PARTS_PREFIX)
        else entry
    )


def _escape_glob(name: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", name)


def _unquote(encoded: Column) -> Column:
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def _add_file_metadata(text_df: DataFrame, whole_path: bool = False) -> DataFrame:
    metadata_df = text_df.select(
        _unquote(F.col("_metadata.file_name")).alias("leaf"),
        _unquote(F.substring_index("_metadata.file_path", "/", -2)).alias("tail"),
        _unquote(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )
    is_part_file = F.col("tail").startswith(_PARTS_PREFIX)
    partition_value = F.substr(
        F.substring_index("tail", "/", 1), F.lit(len(_PARTS_PREFIX) + 1)
    )
    part_number = F.substring_index(
        F.substring_index("leaf", "-", 2), "-", -1
    ).try_cast("int")
    file_name = F.when(is_part_file, _unquote(partition_value)).otherwise(F.col("leaf"))
    parent_path = F.regexp_replace("path", rf"(/{_PARTS_PREFIX}[^/]*)?/[^/]*\z", "/")
    return metadata_df.select(
        (F.concat(parent_path, file_name) if whole_path else file_name).alias(
            "file_name"
        ),
        F.when(is_part_file, part_number).otherwise(0).alias("part"),
        "offset",
        "line_text",
    )
