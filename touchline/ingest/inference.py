"""CSV loading with schema inference: column names come from the header, types from a full scan."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import RUN_TIME
from touchline.frames import (
    map_concurrently,
    local_frame,
    named_exprs,
    quoted,
    union_all,
)
from touchline.functions.csv_text import infer_narrowest_type
from touchline.ingest.loader import with_lineage
from touchline.ingest.validation import LANDING_FILE_PATTERN, LOADED, parse_table_name
from touchline.operators.dedupe import latest_per_key
from touchline.operators.frequencies import value_counts
from touchline.sources.csv_files import CSV_FILE_PATTERN, CsvFiles
from touchline.sources.landing import read_matching_lines, open_landing
from touchline.sources.raw import LINEAGE_COLUMNS
from touchline.storage.scratch import Scratch, new_scratch_path
from touchline.storage.table import Table, materialize_table

_DESCRIPTION_SCHEMA = """
    table_name string, column_position bigint, column_name string, data_type string,
    loaded_from string, row_count bigint, null_count bigint
"""
_RELOAD_SCHEMA = """
    table_name string, status string, column_name string, data_type string,
    row_count bigint, null_count bigint, distinct_count bigint
"""


def infer_field_types(files: CsvFiles) -> DataFrame:
    """Return the `inferred_type` and `null_count` for each file and field `index`.

    A file containing records with the wrong field count gets an extra row with a null `index`.
    """
    return (
        files.cells()
        .groupBy("file_name", "index")
        .agg(
            *named_exprs(
                inferred_type=infer_narrowest_type("value"),
                null_count="count(*) - count(value)",
            )
        )
    )


def infer_landing_schemas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each CSV file's columns in order, with the narrowest type that fits all their values.

    Inference does not sample, so a single non-conforming value widens the type. Records with the
    wrong field count are skipped, and columns with no values default to string.
    """
    folder = open_landing(spark, data_dir, CSV_FILE_PATTERN)
    with Scratch(spark) as scratch:
        files = CsvFiles.snapshot(folder.lines(folder.names(CSV_FILE_PATTERN)), scratch)
        schemas = files.per_column(infer_field_types(files)).fillna(
            {"inferred_type": "string", "null_count": 0}
        )
        return materialize_table(
            schemas, target, "The inferred columns of the landed files."
        )


def reload_with_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite each table with its latest well-formed file and return stored column statistics.

    Each file would overwrite the previous one, so only the last by file name is written.
    """
    folder = open_landing(spark, data_dir, LANDING_FILE_PATTERN)
    target = target or new_scratch_path(spark)
    with Scratch(spark) as scratch:
        files = CsvFiles.snapshot(
            folder.lines(folder.names(LANDING_FILE_PATTERN)), scratch
        )
        summaries = map_concurrently(
            spark,
            lambda schema: _reload_table(files, schema, target, loaded_at),
            _latest_schema_per_table(files).collect(),
        )
    return local_frame(
        spark, [row for rows in summaries for row in rows], _DESCRIPTION_SCHEMA
    )


def reload_named_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    patterns: Sequence[str],
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite each table with the files matching its pattern and return stored column statistics.

    A table's schema is the union of its files' columns, with types inferred across all files. Any
    record with the wrong field count sets the status to `aborted`. A table whose status is
    `aborted` or `no_files` is left unchanged.
    """
    target = target or new_scratch_path(spark)

    def reload_from_pattern(table_spec: tuple[str, str]) -> list[tuple]:
        table_name, pattern = table_spec
        with Scratch(spark) as scratch:
            files = CsvFiles.snapshot(
                read_matching_lines(spark, data_dir, pattern), scratch
            )
            types = _infer_common_types(files)
            if not types or None in types:
                return [(table_name, "aborted" if types else "no_files", *[None] * 5)]
            columns = dict(zip(_deduplicate_column_names(types), types.values()))
            records = with_lineage(files.typed(columns, types), loaded_at)
            stored_df = Table(spark, f"{target}/{table_name}").replace(records)
        row_count = stored_df.count()
        stats = _non_null_and_distinct_counts(stored_df.drop(*LINEAGE_COLUMNS))
        return [
            (
                table_name,
                LOADED,
                field,
                dtype,
                row_count,
                row_count - non_null_count,
                distinct_count,
            )
            for (field, dtype), (non_null_count, distinct_count) in zip(
                types.items(), stats, strict=True
            )
        ]

    summaries = map_concurrently(
        spark, reload_from_pattern, zip(tables, patterns, strict=True)
    )
    return local_frame(
        spark, [row for rows in summaries for row in rows], _RELOAD_SCHEMA
    )


def _infer_common_types(files: CsvFiles) -> dict[str | None, str]:
    """Infer a type for each field name across all files. A None key indicates malformed records."""
    is_first_occurrence = "array_position(header, header[index]) = index + 1"
    values = files.cells().where(f"index IS NULL OR {is_first_occurrence}")
    cells = union_all(
        [
            values.selectExpr("index", "header[index] AS name", "value"),
            files.headers.selectExpr("posexplode(header) AS (index, name)"),
        ]
    )
    types = cells.groupBy("name").agg(
        *named_exprs(kind=infer_narrowest_type("value"), place="min(index)")
    )
    return dict(types.orderBy("place", "name").select("name", "kind").collect())


def _non_null_and_distinct_counts(df: DataFrame) -> list[tuple[int, int]]:
    """Return the non-null count and distinct count of each column."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    frequencies = value_counts({"rows": renamed_df}).where("value IS NOT NULL")
    counts = frequencies.groupBy("column_name").agg(F.sum("row_count"), F.count("*"))
    stats_by_column = {name: stats for name, *stats in counts.collect()}
    return [tuple(stats_by_column.get(name, (0, 0))) for name in renamed_df.columns]


def _latest_schema_per_table(files: CsvFiles) -> DataFrame:
    """Return the name, header and field types of each table's latest well-formed file."""
    file_types = (
        infer_field_types(files)
        .groupBy("file_name")
        .agg(
            *named_exprs(
                malformed="bool_or(index IS NULL)",
                types="array_sort(collect_list(struct(index, inferred_type))).inferred_type",
            )
        )
    )
    candidates = (
        files.headers.join(file_types, "file_name", "left")
        .where("malformed IS NOT TRUE")
        .withColumn("subject", F.regexp_extract("file_name", LANDING_FILE_PATTERN, 1))
    )
    return latest_per_key(candidates, ["subject"], ["file_name"]).select(
        "file_name", "header", "types"
    )


def _deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Append `_` to empty, reserved or duplicate names until they are unique, ignoring case."""
    used_names = {"", "_file_name", "_position", *LINEAGE_COLUMNS}
    names = []
    for name in header:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def _reload_table(
    files: CsvFiles, schema: Row, target: str, loaded_at: datetime
) -> list[tuple]:
    """Overwrite a table with one file and return a summary row for each stored column."""
    table_name = parse_table_name(schema.file_name)
    types = schema.types or ["string"] * len(schema.header)
    records = files.where(F.col("file_name") == schema.file_name).typed(
        dict(zip(_deduplicate_column_names(schema.header), types)),
        range(1, len(types) + 1),
    )
    table = Table(records.sparkSession, f"{target}/{quote(table_name, safe='')}")
    stored_df = table.replace(with_lineage(records, loaded_at))

    count_exprs = [F.count(quoted(name)) for name in stored_df.columns]
    row_count, *non_null_counts = stored_df.agg(F.count("*"), *count_exprs).first()
    columns = zip([*schema.header, *LINEAGE_COLUMNS], stored_df.dtypes, non_null_counts)
    return [
        (
            table_name,
            position,
            name,
            dtype.removesuffix("_ntz"),
            schema.file_name,
            row_count,
            row_count - non_null_count,
        )
        for position, (name, (_, dtype), non_null_count) in enumerate(columns, 1)
    ]
