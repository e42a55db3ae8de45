"""Read multiple CSV files at once, parsing each against its own header."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import quoted, text_literal
from touchline.functions.csv_text import replace_null_tokens, spark_type, split_fields
from touchline.operators.dedupe import first_per_key
from touchline.operators.joins import lookup
from touchline.storage.scratch import Scratch

CSV_FILE_PATTERN = r"(?s).*\.csv"


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into `fields`. Already parsed input is returned unchanged."""
    if "fields" in lines_df.columns:
        return lines_df
    fields = F.expr(replace_null_tokens(split_fields("line_text")))
    return lines_df.where("line_text != ''").withColumn("fields", fields)


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return `header` (field names) and `header_position` from each file's first non-empty line."""
    first_lines_df = first_per_key(
        lines_df.where("line_text != ''"), ["file_name"], ["position"]
    )
    header_sql = f"coalesce({split_fields('line_text')}, split(line_text, ','))"
    return first_lines_df.selectExpr(
        "file_name", f"{header_sql} AS header", "position AS header_position"
    )


class CsvFiles:
    """CSV lines (`file_name`, `position`, `line_text`) paired with per-file `headers`.

    Only files that have a row in `headers` are read, and each record includes that row's columns.
    """

    def __init__(self, lines_df: DataFrame, headers_df: DataFrame):
        self.lines = lines_df
        self.headers = headers_df

    @classmethod
    def snapshot(cls, lines_df: DataFrame, scratch: Scratch) -> "CsvFiles":
        """Read and materialize the files once, so all downstream steps see the same lines."""
        snapshot_df = scratch.materialize(parse_csv_lines(lines_df))
        return cls(snapshot_df, scratch.materialize(read_headers(snapshot_df)))

    def where(self, predicate: Column) -> "CsvFiles":
        """Filter the files by a predicate on `file_name`."""
        return CsvFiles(self.lines.where(predicate), self.headers.where(predicate))

    def annotated(self, name: str, sql: str) -> "CsvFiles":
        """Return the same files with an extra column, computed once per header."""
        return CsvFiles(self.lines, self.headers.withColumn(name, F.expr(sql)))

    def records(self) -> DataFrame:
        """Return one row per record. `fields` is null if its length differs from the header's."""
        lines_df = lookup(
            parse_csv_lines(self.lines), self.headers, "file_name", "inner"
        )
        valid_fields = F.expr("if(size(fields) = size(header), fields, NULL)")
        return lines_df.where("position != header_position").withColumn(
            "fields", valid_fields
        )

    def cells(self) -> DataFrame:
        """Explode records into one row per field, with a zero-based `index` and a `value`.

        A record with the wrong number of fields produces a single row with a null `index`.
        """
        return self.records().selectExpr(
            "* EXCEPT (fields)", "posexplode_outer(fields) (index, value)"
        )

    def per_column(self, metrics_df: DataFrame) -> DataFrame:
        """Return one row per header field, left-joined to `metrics_df` on file and `index`."""
        columns_df = self.headers.select(
            "file_name", F.posexplode("header").alias("index", "name")
        )
        return columns_df.join(metrics_df, ["file_name", "index"], "left").selectExpr(
            "file_name",
            "bigint(index + 1) AS column_position",
            "name AS column_name",
            "* EXCEPT (file_name, index, name)",
        )

    def typed(
        self, columns: Mapping[str, str], source_fields: Iterable[str | int] = ()
    ) -> DataFrame:
        """Cast the records of valid files to `columns`, adding `_file_name` and `_position`.

        Each column maps to the first header field with the same name, and is null if the file has
        none. `source_fields` overrides this with a field name or one-based position for each
        column, in order.
        """
        position_exprs = [
            (
                str(field)
                if isinstance(field, int)
                else f"int(array_position(header, {text_literal(field)}))"
            )
            for field in source_fields or columns
        ]
        cast_exprs = [
            f"try_cast(get(fields, places[{i}] - 1) AS {spark_type(data_type)}) AS {quoted(name)}"
            for i, (name, data_type) in enumerate(columns.items())
        ]
        records_df = self.annotated(
            "places", f"array({', '.join(position_exprs)})"
        ).records()
        return records_df.selectExpr(
            *cast_exprs, "file_name AS _file_name", "position AS _position"
        )
