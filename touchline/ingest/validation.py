"""Validation of landing files against the declared schemas of the raw tables."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import local_frame, union_all
from touchline.functions.csv_text import matches_dynamic_type
from touchline.operators.dedupe import first_per_key
from touchline.sources.csv_files import CsvFiles, read_headers
from touchline.sources.landing import read_numbered_lines
from touchline.sources.raw import RAW_COLUMNS
from touchline.storage.scratch import Scratch
from touchline.storage.table import materialize_table

# File load statuses.
LOADED = "loaded"
ALREADY_LOADED = "already_loaded"
IGNORED = "ignored"
EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"

# A file named like `players_7.csv` maps to the table `raw_players`.
LANDING_FILE_PATTERN = r"(?s)(.*)_[0-9]+\.csv"


def parse_table_name(file_name: str) -> str | None:
    """Derive the target table name from a file name, without checking that the table exists."""
    match = re.fullmatch(LANDING_FILE_PATTERN, file_name)
    return f"raw_{match[1]}" if match else None


def file_prefix(table: str) -> str:
    """Return the name prefix of a table's landing files."""
    return table.removeprefix("raw_") + "_"


def file_pattern_for_tables(tables: Iterable[str]) -> str:
    """Build a regex matching the landing file names of the given declared tables."""
    return rf"(?:{'|'.join(map(file_prefix, tables))})[0-9]+\.csv"


def declared_files(
    lines: DataFrame, scratch: Scratch, table: str | None = None
) -> CsvFiles:
    """Return the files that map to a declared table, with its `table_name` and `declared` types.

    The target table is derived from each file name, unless `table` overrides it for all files.
    """
    schemas = local_frame(
        lines.sparkSession,
        [(name, list(columns.items())) for name, columns in RAW_COLUMNS.items()],
        "table_name string, declared map<string, string>",
    )
    entity_name = F.regexp_extract("file_name", rf"\A{LANDING_FILE_PATTERN}\z", 1)
    target_table = F.lit(table) if table else F.concat(F.lit("raw_"), entity_name)
    headers = read_headers(lines).withColumn("table_name", target_table)
    return CsvFiles(
        lines, scratch.materialize(headers.join(F.broadcast(schemas), "table_name"))
    )


def _missing_columns() -> Column:
    return F.array_except(F.map_keys("declared"), "header")


def _with_declared_types(files: CsvFiles) -> CsvFiles:
    """Add each header field's declared type, which is null for a field that is not loaded."""
    is_first_occurrence = "array_position(header, name) = index + 1"
    types = f"transform(header, (name, index) -> if({is_first_occurrence}, declared[name], NULL))"
    return files.annotated("types", types)


def find_validation_errors(files: CsvFiles) -> DataFrame:
    """Find values that do not match their declared type and records with the wrong field count.

    Field count errors have a null `index` and `column_name`.
    """
    return (
        _with_declared_types(files)
        .cells()
        .selectExpr(
            "*", "types[index] AS declared_type", "header[index] AS column_name"
        )
        .where(f"index IS NULL OR NOT {matches_dynamic_type('value', 'declared_type')}")
    )


def with_status(files: CsvFiles) -> DataFrame:
    """Return the headers with each file's load `status` under strict validation."""
    has_missing_columns = F.size(_missing_columns()) > 0
    type_checks = f"zip_with(fields, types, (value, kind) -> {matches_dynamic_type('value', 'kind')})"
    invalid_files = (
        _with_declared_types(
            CsvFiles(files.lines, files.headers.where(~has_missing_columns))
        )
        .records()
        .where(f"fields IS NULL OR array_contains({type_checks}, false)")
        .select("file_name", F.lit(BAD_RECORD).alias("status"))
        .distinct()
    )
    status = F.when(has_missing_columns, BAD_HEADER).otherwise(
        F.coalesce("status", F.lit(LOADED))
    )
    return files.headers.join(invalid_files, "file_name", "left").withColumn(
        "status", status
    )


def _read_numbered_files(
    spark: SparkSession, data_dir: str, scratch: Scratch
) -> CsvFiles:
    lines = read_numbered_lines(
        spark, data_dir, file_pattern_for_tables(RAW_COLUMNS), scratch
    )
    return declared_files(lines.withColumnRenamed("line_no", "position"), scratch)


def landing_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the records that would fail a strict load, each with its first validation error.

    The `reason` is `field_count` or `bad_value`; the latter reports the leftmost invalid column.
    Line numbers are included so the data provider can fix the file.
    """
    with Scratch(spark) as scratch:
        errors = find_validation_errors(_read_numbered_files(spark, data_dir, scratch))
        bad_records = first_per_key(
            errors, ["file_name", "position"], ["index"]
        ).selectExpr(
            "file_name",
            "position AS line_no",
            "if(index IS NULL, 'field_count', 'bad_value') AS reason",
            "column_name",
            "value AS bad_value",
            "line_text",
        )
        return materialize_table(
            bad_records, target, "Landed records that cannot be loaded."
        )


def check_landing_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's missing, extra and mistyped columns, ignoring column order.

    This detects schema drift before a load rejects the files. `misfits` is the number of values in
    a mistyped column that do not match the declared type.
    """
    files = _read_numbered_files(spark, data_dir, Scratch(spark))
    extra_columns = F.array_except("header", F.map_keys("declared"))
    column_mismatches = files.headers.withColumn(
        "column_name", F.explode(F.concat(_missing_columns(), extra_columns))
    ).selectExpr(
        "file_name",
        "column_name",
        "if(map_contains_key(declared, column_name), 'missing', 'extra') AS finding",
        "declared[column_name] AS declared_type",
    )
    type_mismatches = (
        find_validation_errors(files)
        .where("index IS NOT NULL")
        .groupBy(
            "file_name",
            "column_name",
            F.lit("mistyped").alias("finding"),
            "declared_type",
        )
        .agg(F.count("*").alias("misfits"))
    )
    return union_all([column_mismatches, type_mismatches])
