"""Test audit and profiling jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest
from pytest import approx

from tests.support import make_landing_lines, records, collect_sorted_rows, write_tables
from touchline.jobs import JOBS

FIRST = datetime(2020, 1, 1)
LATER = datetime(2020, 2, 1)
MASTER_TABLES = {
    "raw_players": records("player_id", (1,), (2,)),
    "raw_clubs": records("club_id", (10,), (20,)),
    "raw_competitions": records("competition_id", ("L",)),
    "raw_games": records(
        "game_id season competition_id home_club_id away_club_id home_club_goals away_club_goals",
        (1, 2019, "L", 10, 20, 2, 0),
        (2, None, "L", 10, 20, None, 1),
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def column(name: str, *values) -> list[dict]:
    return [{name: value} for value in values]


def test_loss_audit_classifies_every_appearance_outcome(run):
    rows = records(
        "source_file appearance_id player_id player_club_id game_id minutes_played "
        "loaded_timestamp",
        ("unknown_club", "a", 9, None, 1, 90, FIRST),
        ("unknown_player", None, 9, 10, 1, 90, FIRST),
        ("no_id", None, 1, 10, 1, 90, FIRST),
        ("superseded", "b", 1, 10, 1, 90, FIRST),
        ("counted", "b", 1, 10, 1, 80, LATER),
        ("no_game", "c", 1, 10, 9, 90, FIRST),
        ("no_season", "d", 1, 10, 2, 90, FIRST),
        ("no_minutes", "e", 2, 10, 1, 0, FIRST),
    )
    audit_df = run("appearance_loss_audit", raw_appearances=rows, **MASTER_TABLES)
    assert collect_sorted_rows(audit_df) == sorted(
        (row["source_file"], row["source_file"], 1) for row in rows
    )


def test_reports_quarantine_reasons_and_orphan_references(run):
    rows = records(
        "appearance_id game_id player_id player_club_id competition_id goals",
        *[
            ("a", 1, 1, 10, "L", None),
            (None, None, None, None, None, 0),
            ("b", 9, 9, 10, "l", -1),
        ],
    )
    assert collect_sorted_rows(
        run("quarantine_appearances", raw_appearances=rows, **MASTER_TABLES), "reasons"
    ) == [
        ("null_appearance_id,null_game_id,null_player_id,unknown_club",),
        ("unknown_player,unknown_game,unknown_competition,negative_measure",),
    ]
    orphans_df = run("orphan_references", raw_appearances=rows * 2, **MASTER_TABLES)
    assert collect_sorted_rows(
        orphans_df, "column_name", "missing_value", "row_count"
    ) == [*[("competition_id", "l", 2), ("game_id", "9", 2), ("player_id", "9", 2)]]


def test_reconciles_appearances_with_games(run):
    rows = records(
        "appearance_id player_id game_id player_club_id competition_id goals",
        *[("a", 1, 1, 10, "L", 3), ("b", 2, 1, 10, "C", None), ("c", 2, 1, 30, "L", 5)],
    )
    goal_mismatches_df = run(
        "reconcile_game_goals", raw_appearances=rows, **MASTER_TABLES
    )
    assert collect_sorted_rows(goal_mismatches_df) == [
        (1, "home", 10, 2, 3, 2, -1),
        (2, "away", 20, 1, 0, 0, 1),
    ]
    conflicts_df = run(
        "reconcile_appearance_games", raw_appearances=rows, **MASTER_TABLES
    )
    assert collect_sorted_rows(conflicts_df, "appearance_id", "appearance_value") == [
        ("b", "C"),
        ("c", "30"),
    ]


def test_distinguishes_duplicates_from_corrections(run):
    rows = records(
        "appearance_id player_id goals loaded_timestamp",
        *[("a", 1, 1, FIRST), ("a", 1, 1, LATER), ("a", 1, 1, LATER)],
        *[("b", 1, 1, FIRST), ("b", 1, None, LATER), ("c", 1, 2, LATER)],
    )
    duplicate_keys_df = run("duplicate_keys", raw_appearances=rows)
    assert collect_sorted_rows(duplicate_keys_df, "row_count", "versions") == [
        (2, 2),
        (3, 1),
    ]
    duplicate_rows_df = run("profile_duplicate_rows", raw_appearances=rows)
    assert collect_sorted_rows(
        duplicate_rows_df, "appearance_id", "copies", "loads"
    ) == [("a", 3, 2)]
    corrections_df = run("appearance_corrections", raw_appearances=rows)
    assert collect_sorted_rows(corrections_df) == [(1, "b", LATER, "goals", "1", None)]
    drift_df = run("profile_load_drift", raw_appearances=rows).where(
        "column_name = 'goals'"
    )
    assert collect_sorted_rows(drift_df) == [(LATER, "goals", FIRST, 4, 0.25, 0.5)]
    loads_df = run("source_load_history", raw_appearances=rows)
    assert collect_sorted_rows(loads_df, "row_count", "days_since_previous") == [
        (2, None),
        (4, 31),
    ]


def test_accepted_values_are_case_sensitive(run):
    rows = records("player_id foot", (1, "left"), (2, None), (4, "Left"), (3, "Left"))
    assert collect_sorted_rows(run("unaccepted_values", raw_players=rows)) == [
        ("foot", "Left", 2, 3)
    ]


def test_profiles_numeric_column(run):
    def profile_goals(job: str) -> list[tuple]:
        profile_df = run(job, raw_appearances=column("goals", 0, 0, 0, 4, None))
        goals_df = profile_df.where("column_name = 'goals'").drop(
            "table_name", "column_name"
        )
        return collect_sorted_rows(goals_df)

    # The deviations are -1, -1, -1 and 3, so the central moments are 3, 6 and 21.
    assert profile_goals("profile_numeric") == [
        approx((4, 3, 0, 0, 4, 1, 2, 6 / 3**1.5, 21 / 9 - 3))
    ]
    assert profile_goals("profile_quantiles") == [approx((0, 0, 0, 1, 3.4, 0))]
    assert profile_goals("profile_columns") == [(10, 5, 1, 2, 1)]
    assert profile_goals("profile_top_values") == [(1, "0", 3, 0.75), (2, "4", 1, 0.25)]
    assert profile_goals("profile_alerts") == [("missing", 0.2), ("zeros", 0.75)]


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(run):
    rows = column("minutes_played", 0, 1, 2, 97, 98, 100)
    histogram_df = run("profile_histograms", raw_appearances=rows)
    assert histogram_df.count() == 50
    nonempty_bins = [
        row[2:] for row in collect_sorted_rows(histogram_df.where("value_count > 0"))
    ]
    assert nonempty_bins == [
        (0, 0, 2, 2),
        (1, 2, 4, 1),
        (48, 96, 98, 1),
        (49, 98, 100, 2),
    ]
    constant_df = run(
        "profile_histograms", raw_appearances=column("date", *[date(1970, 1, 8)] * 2)
    )
    assert collect_sorted_rows(constant_df) == [("raw_appearances", "date", 0, 7, 7, 2)]


def test_spearman_correlation_uses_average_rank_for_ties(run):
    rows = records(
        "home_club_goals away_club_goals", (0, 0), (0, 1), (1, 1), (7, 2), (None, 9)
    )
    # The ranks are 1.5, 1.5, 3, 4 and 1, 2.5, 2.5, 4.
    profile_df = run("profile_correlations", raw_games=rows).where("pair_count > 0")
    assert [row[3:] for row in collect_sorted_rows(profile_df)] == [
        approx((4, 7 / (34 * 2) ** 0.5, 3.75 / 4.5))
    ]


def test_association_includes_unobserved_combinations(run):
    rows = records("foot position", ("l", "A"), ("l", "A"), ("l", "B"), ("r", "B"))
    profile_df = run("profile_category_association", raw_players=rows).where(
        "pair_count > 0"
    )
    assert [row[2:] for row in collect_sorted_rows(profile_df)] == [
        approx((4, 2, 2, 4 / 3, (1 / 3) ** 0.5))
    ]


def test_text_length_is_measured_in_code_points(run):
    profile_df = run(
        "profile_text", raw_players=column("name", "", "  ", " a b", "𠀘\t", None)
    )
    assert collect_sorted_rows(
        profile_df.where("column_name = 'name' AND value_count > 0")
    ) == [("raw_players", "name", 4, 2, 1, 1, 3, 0, 4, 2.0)]


def test_profiles_missing_value_counts_and_patterns(run):
    complete = (1, 10, date(2020, 1, 1), 5)
    partial = (1, None, None, 5)
    rows = records(
        "player_id current_club_id date market_value_in_eur", complete, *[partial] * 3
    )
    patterns_df = run("profile_missing_patterns", raw_player_valuations=rows).drop(
        "table_name"
    )
    assert collect_sorted_rows(patterns_df) == [
        ("", 1, 0.25),
        ("current_club_id,date", 3, 0.75),
    ]
    overview_df = run("profile_tables", raw_player_valuations=rows).where(
        "row_count > 0"
    )
    assert collect_sorted_rows(
        overview_df, "missing_cells", "complete_rows", "duplicate_rows"
    ) == [(6, 1, 2)]


def test_landing_files_are_profiled_independently(run):
    files = {
        "a.csv": ["x,y", '"1",', "1,NULL"],
        "b.csv": [""],
        "c.csv": ["x", "1,2"],
        "d": ["x"],
    }
    assert collect_sorted_rows(
        run("profile_landing_files", landing_lines=make_landing_lines(files))
    ) == [
        ("a.csv", "profiled", 2, 2, 2, 1),
        ("b.csv", "empty", *[None] * 4),
        ("c.csv", "unreadable", *[None] * 4),
    ]
