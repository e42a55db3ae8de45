"""Test duplicate key detection using packed hashes."""

from tests.support import (
    collect_sorted_rows,
    shuffled_bytes,
    stages_run,
    make_incompressible_rows,
)
from touchline.operators import hashes
from touchline.quality.checks import Unique
from touchline.quality.runner import count_failures


def test_finds_duplicates_within_and_across_hash_runs(spark, monkeypatch):
    monkeypatch.setattr(hashes, "RUN_LENGTH", 15_000)
    key_expr = (
        "CASE WHEN id % 4 = 1 THEN NULL WHEN id = 7 THEN 6 ELSE id % 49996 END AS key"
    )
    hashed_df = hashes.with_hash(
        spark.range(0, 50_000, 1, 1).selectExpr(key_expr), ["key"]
    )
    expected_df = (
        hashed_df.where("key IS NULL OR key IN (0, 2, 3, 6)").select("_hash").distinct()
    )
    assert collect_sorted_rows(
        hashes.find_duplicate_hashes(hashed_df)
    ) == collect_sorted_rows(expected_df)
    assert (
        collect_sorted_rows(hashes.find_duplicate_hashes(hashed_df.where("key < 0")))
        == []
    )


def test_uniqueness_check_shuffles_few_bytes_per_key(spark):
    num_rows = 500_000
    tables = {
        "notes": make_incompressible_rows(spark, num_rows)
        .union(make_incompressible_rows(spark, 3))
        .coalesce(2),
        "drafts": make_incompressible_rows(spark, 10),
    }
    with stages_run(spark) as stages:
        failures = count_failures(
            spark, tables, [Unique(name, "text") for name in tables]
        )
    assert list(failures.values()) == [3, 0]
    assert shuffled_bytes(stages) < 6 * num_rows
