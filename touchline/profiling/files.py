"""Profile CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import local_frame, named_exprs
from touchline.functions.csv_text import infer_narrowest_type
from touchline.sources.csv_files import CSV_FILE_PATTERN, CsvFiles
from touchline.sources.landing import open_landing
from touchline.storage.scratch import Scratch, new_scratch_path
from touchline.storage.table import materialize_table

_COUNT_COLUMNS = ("row_count", "column_count", "missing_cells", "duplicate_rows")


def describe_files(files: CsvFiles, file_names: list[str]) -> DataFrame:
    """Return each file's status and, if readable, its row, column, null and duplicate counts."""
    stats_df = (
        files.records()
        .groupBy("file_name", F.col("fields").alias("record"))
        .agg(*named_exprs(copies="count(*)"))
        .groupBy("file_name")
        .agg(
            *named_exprs(
                malformed="bool_or(record IS NULL)",
                row_count="sum(copies)",
                missing_cells="sum(copies * (size(record) - size(array_compact(record))))",
                duplicate_rows="sum(copies - 1)",
            )
        )
    )
    status_expr = "if(header IS NULL, 'empty', if(malformed, 'unreadable', 'profiled'))"
    all_files_df = local_frame(
        stats_df.sparkSession, [(name,) for name in file_names], "file_name string"
    )
    return (
        all_files_df.join(files.headers, "file_name", "left")
        .join(stats_df, "file_name", "left")
        .withColumns({"status": F.expr(status_expr), "column_count": F.size("header")})
        .selectExpr(
            "file_name",
            "status",
            *[
                f"if(status = 'profiled', coalesce({name}, 0L), NULL) AS {name}"
                for name in _COUNT_COLUMNS
            ],
        )
    )


def describe_fields(files: CsvFiles) -> DataFrame:
    """Return the inferred type, null count and distinct count of each column in each file."""
    stats_df = (
        files.cells()
        .groupBy("file_name", "index", "value")
        .agg(*named_exprs(n="count(*)"))
        .groupBy("file_name", "index")
        .agg(
            *named_exprs(data_type=infer_narrowest_type("value")),
            *named_exprs(
                null_count="sum(if(value IS NULL, n, 0))", distinct_count="count(value)"
            ),
        )
    )
    return files.per_column(stats_df).fillna(
        {"data_type": "string", "null_count": 0, "distinct_count": 0}
    )


def profile_landing_files(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Profile every CSV file, write the `files` and `columns` tables, and return `files`.

    Empty or unreadable files are reported as such and do not affect the other files.
    """
    landing_dir = open_landing(spark, data_dir, CSV_FILE_PATTERN)
    file_names = landing_dir.names(CSV_FILE_PATTERN)
    reports = reports or new_scratch_path(spark)
    with Scratch(spark) as scratch:
        files = CsvFiles.snapshot(landing_dir.lines(file_names), scratch)
        summary_df = materialize_table(
            describe_files(files, file_names),
            f"{reports}/files",
            "One row per landed CSV file.",
        )
        readable_headers_df = files.headers.join(
            summary_df.where("status = 'profiled'"), "file_name", "left_semi"
        )
        materialize_table(
            describe_fields(CsvFiles(files.lines, readable_headers_df)),
            f"{reports}/columns",
            "One row per column of each readable CSV file.",
        )
    return summary_df
