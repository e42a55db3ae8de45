"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.support import assert_matches_sql
from touchline.expected import statement_names
from touchline.frames import map_concurrently
from touchline.jobs import JOBS
from touchline.operators.ordered import MIN_SLICE_ROWS_SETTING
from touchline.session import session_settings


@pytest.mark.parametrize("name", sorted(statement_names() & JOBS.keys()))
def test_matches_sql_on_sample_edge_case_and_empty_data(
    spark, small_dir, odd_dir, empty_dir, name
):
    input_dirs = [small_dir, odd_dir, empty_dir]
    results = map_concurrently(
        spark, lambda input_dir: JOBS[name](spark, input_dir), input_dirs
    )
    for result_df, input_dir in zip(results, input_dirs):
        assert_matches_sql(result_df, input_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "player_rolling_form",
        "scoring_streaks",
        "transfer_history",
        "resale_profit",
        "valuation_at_appearance",
        "profile_quantiles",
    ],
)
def test_matches_sql_when_skewed_keys_are_split(spark, odd_dir, name):
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "check_source_freshness",
        "merge_valuations",
        "repair_late_games",
        "landing_bad_records",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, odd_dir, name):
    overrides = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)
