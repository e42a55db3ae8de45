import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import assert_matches_sql
from touchline.cli import build_parser, main
from touchline.jobs import JOBS
from touchline.storage.table import Table


def test_job_writes_result_to_output_table(spark, odd_dir, target):
    assert main(["league_standings", odd_dir, "--output", target]) == 0
    assert_matches_sql(Table(spark, target).read(), odd_dir, "league_standings")


def test_failing_quality_checks_set_exit_code(spark, odd_dir, empty_dir):
    options = ["--layers", "source", "--strict"]
    assert main(["run_quality_suite", odd_dir, *options]) == 1
    assert main(["run_quality_suite", empty_dir, *options]) == 0


def test_missing_input_is_reported_in_one_line(spark, target, capsys):
    assert main(["league_standings", target]) == 1
    assert capsys.readouterr().err.startswith(f"no table at {target}")


def test_options_are_typed_and_timestamps_default_to_now():
    options = build_parser().parse_args(
        ["check_source_freshness", "in", "--error-after", "1.5"]
    )
    assert options.error_after == timedelta(hours=36)
    assert datetime.now(UTC).replace(tzinfo=None) - options.as_of < timedelta(minutes=1)


def test_help_lists_jobs():
    assert "build_warehouse" in build_parser().format_help()


def test_every_job_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", guide, re.MULTILINE) == list(JOBS)
