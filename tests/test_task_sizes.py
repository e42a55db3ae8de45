"""Test that jobs that buffer a task's rows in memory scale their task count with input size."""

import pytest

from tests.support import records, collect_sorted_rows, stages_run, write_tables
from touchline import session
from touchline.profiling.columns import profile_top_values
from touchline.quality.audits import quarantine_appearances


@pytest.fixture
def folder(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 1_000)
    appearances = records(
        "appearance_id goals", *[(f"a{n}", n % 3 // 2) for n in range(6_000)]
    )
    return write_tables(tmp_path, raw_appearances=appearances)


def test_profile_top_values_uses_small_tasks(spark, folder):
    with stages_run(spark) as stages:
        top_values_df = profile_top_values(spark, folder, limit=1)
        assert collect_sorted_rows(top_values_df, "value_text", "value_count") == [
            ("0", 4_000),
            ("a0", 1),
        ]
    assert max(stage.numTasks() for stage in stages) > 30


def test_quarantine_appearances_uses_small_tasks(spark, folder):
    with stages_run(spark) as stages:
        assert quarantine_appearances(spark, folder).count() == 6_000
    assert max(stage.numTasks() for stage in stages) > 30
