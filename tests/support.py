"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha512
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.expected import expand_sql, expected_sql
from touchline.session import session_settings
from touchline.sources.raw import LINEAGE_COLUMNS, RAW_COLUMNS
from touchline.storage.table import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}
TABLES = {name: columns | LINEAGE_COLUMNS for name, columns in RAW_COLUMNS.items()} | {
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "player_master_loads": RAW_COLUMNS["raw_players"] | LINEAGE_COLUMNS,
}
LINEAGE = {"loaded_timestamp": datetime(2020, 1, 1), "source_file": "first.csv"}


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build rows for `write_tables` from whitespace-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    directory.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        table_rows = [LINEAGE | row for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def make_landing_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build the `landing_lines` rows for the given files."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return conn.sql(sql)


def query(input_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(input_dir, expand_sql(sql)).df()


def _sort_key(row: tuple) -> list:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return [
        repr(exact),
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )


def assert_matches_statement(result_df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL result in DuckDB."""
    expected = run_sql(input_dir, sql)
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert result_df.dtypes == expected_dtypes, (result_df.dtypes, expected_dtypes)
    assert_same_rows([tuple(row) for row in result_df.collect()], expected.fetchall())


def assert_matches_sql(result_df: DataFrame, input_dir: str, name: str) -> None:
    assert_matches_statement(result_df, input_dir, expected_sql(name))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark: SparkSession):
    """Disable auto-broadcast joins and yield a list populated with the block's stages on exit."""
    stages = []
    tag = uuid4().hex
    sc = spark.sparkContext._jsc.sc()
    sc.addJobTag(tag)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield stages
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    stages.extend(map(sc.statusStore().lastStageAttempt, stage_ids))


def shuffled_bytes(stages: list) -> int:
    assert stages
    return sum(stage.shuffleWriteBytes() for stage in stages)


def make_incompressible_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    """Build rows with a numeric `key` and a 128-character `text` that shuffles cannot compress."""
    return spark.range(num_rows).selectExpr(
        "id AS key", "sha2(string(id), 512) AS text"
    )


def write_synthetic_tables(directory: Path, num_rows: int) -> str:
    """Write synthetic tables with `num_rows` appearances, whose IDs take 128 shuffle bytes each.

    1% of appearances reference an unknown player, and 1% are corrected in 2021. Players and games
    are padded to about 250 kB each so that they exceed the broadcast threshold before clubs do.
    """
    digests = [sha512(str(i).encode()).hexdigest() for i in range(num_rows)]
    padding = list(enumerate(digests[:2_000]))
    appearances = [
        {
            "appearance_id": digest,
            "game_id": i // 100,
            "player_id": i % 100,
            "player_club_id": 1,
            "minutes_played": 90,
        }
        for i, digest in enumerate(digests)
    ]
    correction = {"minutes_played": 45, "loaded_timestamp": datetime(2021, 1, 1)}
    games = [(*game, 2020, 1, 2) for game in padding]
    return write_tables(
        directory,
        raw_appearances=[
            *appearances,
            *(row | correction for row in appearances[::100]),
        ],
        raw_games=records(
            "game_id source_file season home_club_id away_club_id", *games
        ),
        raw_players=records("player_id name", *padding[:99], *padding[100:]),
        raw_clubs=records("club_id name", (1, "A"), (2, "B")),
    )


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stop_once(when: Callable[[Table], bool], after_commit: bool = False):
    """Inject a failure into the first table write matching `when`, just before or after commit."""
    original_commit, failed_tables = Table._commit, []

    def commit_or_fail(table: Table, *args) -> None:
        if failed_tables or not when(table):
            original_commit(table, *args)
            return
        failed_tables.append(table)
        if after_commit:
            original_commit(table, *args)
        raise SimulatedFailure

    with patch.object(Table, "_commit", commit_or_fail):
        yield
