import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    collect_sorted_rows,
    run_sql,
    shuffled_bytes,
    stages_run,
    make_incompressible_rows,
)
from touchline.expected import expected_sql
from touchline.frames import local_frame
from touchline.plans.warehouse import Warehouse
from touchline.quality import checks
from touchline.quality.audits import quarantine_appearances
from touchline.quality.contract import ContractError, check_contract, enforce_contract
from touchline.quality.declarations import CHECKS
from touchline.quality.freshness import check_freshness
from touchline.quality.runner import count_failures
from touchline.quality.suite import (
    DataTestError,
    check_stored_warehouse,
    run_quality_suite,
    store_test_failures,
)
from touchline.sources.raw import scan_source
from touchline.storage.table import Table


class EvenValueCheck(checks.Check):
    name = "even"

    def offenders(self, tables):
        return tables[self.table].where(f"{self.column} % 2 != 0")


def test_declared_checks_are_distinct():
    assert Counter(check.name for check in set(CHECKS)) == {
        "not_null": 51,
        "unique": 32,
        "relationship": 14,
        "accepted_values": 5,
        "non_negative": 1,
    }


def test_failure_counts_match_failing_rows_for_each_check_type(spark):
    rows = [
        (1, "a"),
        (1, "A"),
        (-3, "A"),
        (-3, None),
        (-3, ""),
        (None, "a"),
        (None, "a"),
    ]
    tables = {
        "t": local_frame(spark, rows, "n int, s string"),
        "parent": local_frame(spark, [(1,), (1,), (None,)], "id int"),
    }
    expected = {
        checks.NotNull("t", "n"): 2,
        checks.Unique("t", "n"): 2,
        checks.Relationship("t", "n", "parent", "id"): 3,
        checks.Relationship("t", "n", "t", "n"): 0,
        checks.AcceptedValues("t", "s", ("a",)): 2,
        checks.NonNegative("t", "*", ("n",)): 3,
        EvenValueCheck("t", "n"): 5,
    }
    assert count_failures(spark, tables, list(expected)) == expected
    assert {check: check.offenders(tables).count() for check in expected} == expected


def test_strict_mode_raises_after_writing_report(spark, odd_dir, target):
    with pytest.raises(DataTestError, match="raw_appearances.appearance_id unique"):
        run_quality_suite(spark, odd_dir, target, layers=["source"], strict=True)
    assert Table(spark, f"{target}/reports/test_results").read().count() == 12


def test_stored_failures_match_reported_counts(spark, odd_dir):
    stored_failures = collect_sorted_rows(store_test_failures(spark, odd_dir))
    report = run_sql(odd_dir, expected_sql("run_quality_suite")).fetchall()
    assert Counter(row[:3] for row in stored_failures) == {
        row[:3]: row[3] for row in report if row[3]
    }
    for _, column, check_name, row_json in stored_failures:
        if check_name == "not_null":
            assert json.loads(row_json)[column] is None


def test_contracts_match_columns_by_name(spark):
    contract = StructType.fromDDL("a int, b int, c int")
    drifted_df = local_frame(spark, [], "d int, c string, a int")
    findings = [finding[:2] for finding in check_contract(drifted_df, contract)]
    assert findings == [("b", "missing"), ("c", "mistyped"), ("d", "extra")]
    with pytest.raises(ContractError):
        enforce_contract(drifted_df, contract, "drifted")
    reordered_df = local_frame(spark, [], "c int, a int, b int")
    assert enforce_contract(reordered_df, contract, "reordered").columns == [
        "a",
        "b",
        "c",
    ]


def test_freshness_thresholds_are_exclusive_at_microsecond_precision(spark):
    now = datetime(2026, 3, 1)
    threshold = timedelta(days=28)
    microsecond = timedelta(microseconds=1)
    ages = {
        "ahead": -microsecond,
        "due": threshold,
        "late": threshold + microsecond,
        "lost": 3 * threshold,
    }
    sources = {
        name: local_frame(spark, [(now - age,)], "loaded_timestamp timestamp_ntz")
        for name, age in ages.items()
    }
    assert collect_sorted_rows(
        check_freshness(sources, now, threshold, 2 * threshold).drop("max_loaded_at")
    ) == [
        ("ahead", -1, "pass"),
        ("due", 2_419_200, "pass"),
        ("late", 2_419_200, "warn"),
        ("lost", 7_257_600, "error"),
    ]


def test_union_of_clean_and_quarantined_rows_matches_input(spark, odd_dir, target):
    quarantined_df = quarantine_appearances(spark, odd_dir, target).drop("reasons")
    combined_df = quarantined_df.union(Table(spark, f"{target}/clean").read())
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        scan_source(spark, odd_dir, "raw_appearances")
    )


def test_checks_detect_invalid_rows_in_stored_fact(spark, empty_dir, target):
    warehouse = Warehouse(spark, empty_dir, target)
    with pytest.raises(FileNotFoundError):
        check_stored_warehouse(spark, empty_dir, target)
    warehouse.build()
    invalid_rows = [("twice", 7, 8, -1), ("twice", None, None, 0), (None, 7, None, 0)]
    schema = "player_performance_sk string, player_id bigint, club_id bigint, total_goals bigint"
    warehouse.table("fct_player_performance").append(
        local_frame(spark, invalid_rows, schema)
    )
    files_before = sorted(Path(target, "gold").rglob("*"))

    with pytest.raises(DataTestError):
        check_stored_warehouse(spark, empty_dir, target, ["gold"], strict=True)
    failed_checks_df = (
        Table(spark, f"{target}/reports/stored_test_results")
        .read()
        .where("status = 'fail'")
    )
    assert set(collect_sorted_rows(failed_checks_df, "table_name", "tested_rows")) == {
        ("fct_player_performance", 3)
    }
    assert collect_sorted_rows(
        failed_checks_df, "column_name", "check_name", "failures"
    ) == [
        ("*", "non_negative", 1),
        ("club_id", "not_null", 2),
        ("club_id", "relationship", 1),
        ("competition_name", "not_null", 3),
        ("first_appearance_loaded_timestamp", "not_null", 3),
        ("player_id", "not_null", 1),
        ("player_id", "relationship", 2),
        ("player_performance_sk", "not_null", 1),
        ("player_performance_sk", "unique", 1),
        ("season", "not_null", 3),
    ]
    failing_rows_df = store_test_failures(
        spark, empty_dir, layers=["gold"], warehouse=target
    )
    assert failing_rows_df.where("check_name = 'non_negative'").count() == 1
    run_quality_suite(spark, empty_dir, target, ["gold"], strict=True)
    assert sorted(Path(target, "gold").rglob("*")) == files_before


def test_unique_check_lists_duplicates_without_shuffling_unique_keys(spark):
    tables = {
        "notes": make_incompressible_rows(spark, 20_000).union(
            make_incompressible_rows(spark, 3)
        )
    }
    with stages_run(spark) as stages:
        assert (
            collect_sorted_rows(
                checks.Unique("notes", "text").offenders(tables), "row_count"
            )
            == [(2,)] * 3
        )
    assert shuffled_bytes(stages) < 20_000 * 32
