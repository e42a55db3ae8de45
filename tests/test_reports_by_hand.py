"""Test each report on a small dataset against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import records, collect_sorted_rows, write_tables
from touchline.jobs import JOBS

TRANSFER_DATE = date(2022, 7, 1)
EARLIER_LOAD = datetime(2019, 1, 1)


def day(offset: int) -> date:
    return TRANSFER_DATE + timedelta(offset)


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Return a job runner over three games between two clubs. A later load corrects Ana's 9 goals to 2."""
    appearances = records(
        "appearance_id game_id player_id player_club_id competition_id date goals assists "
        "minutes_played",
        ("a1", 1, 1, 10, "L", date(2022, 9, 1), 2, 1, 450),
        ("a2", 2, 1, 10, "C", date(2022, 9, 28), 1, None, 90),
        ("a3", 3, 1, 20, "L", date(2024, 9, 1), 4, 0, 90),
        ("b1", 1, 2, 20, "L", date(2022, 9, 1), 0, 8, 1080),
        ("c1", 1, 3, 20, "L", date(2022, 9, 1), 2, 0, 450),
    )
    folder = write_tables(
        tmp_path_factory.mktemp("league"),
        raw_appearances=[
            *appearances,
            appearances[0] | {"goals": 9, "loaded_timestamp": EARLIER_LOAD},
        ],
        raw_games=records(
            "game_id competition_id season home_club_id away_club_id home_club_goals "
            "away_club_goals",
            (1, "L", 2022, 10, 20, 3, 2),
            (2, "C", 2022, 20, 10, 1, 1),
            (3, "L", 2024, 10, 20, 4, 4),
        ),
        raw_players=records(
            "player_id name current_club_id position date_of_birth",
            (1, "Ana", 20, "Attack", date(2000, 12, 31)),
            (2, "Bo", 20, "Attack", date(2000, 1, 1)),
            (3, "Cy", 20, "Attack", None),
            (4, "Di", 10, None, None),
        ),
        raw_clubs=records(
            "club_id net_transfer_record", (10, "+€2.05m"), (20, "€-450k"), (30, "-")
        ),
        raw_competitions=records(
            "competition_id name type", ("L", "League", "league"), ("C", "Cup", "cup")
        ),
        raw_transfers=records(
            "player_id transfer_date from_club_id to_club_id transfer_fee market_value_in_eur",
            (1, date(2022, 5, 31), 77, 10, 100, 80),
            (1, date(2022, 6, 1), 10, 20, 250, 200),
            (1, date(2022, 6, 11), 77, 10, None, 0),
            (2, None, 10, 20, 0, 50),
        ),
    )
    return lambda job, *columns: collect_sorted_rows(JOBS[job](spark, folder), *columns)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def make_valuations(*rows: tuple) -> list[dict]:
    return records("player_id date current_club_id market_value_in_eur", *rows)


def make_appearances(*rows: tuple) -> list[dict]:
    rows_with_ids = [
        (f"a{i}", 1, day(offset), *stats) for i, (offset, *stats) in enumerate(rows)
    ]
    return records("appearance_id player_id date goals minutes_played", *rows_with_ids)


def test_season_comparison_skips_missing_seasons(league):
    columns = "player_id season competitions goals goals_per_90 previous_season minutes_change"
    assert league("compare_player_seasons", *columns.split())[:2] == [
        (1, 2022, 2, 3, 0.5, None, None),
        (1, 2024, 1, 4, 4.0, 2022, -450),
    ]


def test_career_rollup_aggregates_each_grain(league):
    columns = "player_id competition_name grain seasons appearances goals games_won"
    assert league("player_career_rollup", *columns.split())[:4] == [
        (None, None, "all", 2, 5, 9, 1),
        (1, None, "career", 2, 3, 7, 1),
        (1, "Cup", "competition", 1, 1, 1, 0),
        (1, "League", "competition", 2, 2, 6, 1),
    ]


def test_top_scorers_break_ties_by_assists(league):
    assert league(
        "top_scorers", "season", "competition_name", "place", "player_name"
    ) == [
        (2022, "Cup", 1, "Ana"),
        (2022, "League", 1, "Ana"),
        (2022, "League", 2, "Cy"),
        (2024, "League", 1, "Ana"),
    ]


def test_equal_rates_get_same_percentile(league):
    # Ana has 4 contributions in 540 minutes and Bo 8 in 1080. Cy is at the 450-minute minimum.
    columns = ["player_id", "peers", "contributions_percentile", "win_percentile"]
    expected = [(1, 3, 0.5, 1), (2, 3, 0.5, 0), (3, 3, 0, 0)]
    assert league("position_percentiles", *columns) == expected


def test_dashboard_includes_players_without_appearances(league):
    first, *_, last = league("player_dashboard")
    assert first == (1, "Ana", 2, 3, 7, 1, 630, 2024, 3, 350, 250, date(2022, 6, 11))
    assert last == (4, "Di", 0, 0, 0, 0, 0, None, 0, None, None, None)


def test_season_stats_are_attributed_to_club_played_for(league):
    assert league("performance_by_club_played")[:3] == [
        (1, 10, 2022, "C", 1, 1, 0, 90, 1.0, 0, 1, 0),
        (1, 10, 2022, "L", 1, 2, 1, 450, 0.4, 1, 0, 0),
        (1, 20, 2024, "L", 1, 4, 0, 90, 4.0, 0, 1, 0),
    ]


def test_age_curve_uses_calendar_year_difference(league):
    columns = ["age", "players", "appearances", "minutes", "goals"]
    assert league("age_curve", *columns) == [(22, 2, 3, 1620, 3), (24, 1, 1, 90, 4)]


def test_standings_exclude_cups_and_break_ties_by_club_id(league):
    assert league(
        "league_standings", "season", "place", "club_id", "goals_for", "points"
    ) == [
        (2022, 1, 10, 3, 3),
        (2022, 2, 20, 2, 0),
        (2024, 1, 10, 4, 1),
        (2024, 2, 20, 4, 1),
    ]


def test_transfer_history_is_chronological(league):
    columns = ["move_no", "running_fees", "days_since_previous", "value_change"]
    expected = [(1, 100, None, None), (2, 350, 1, 120), (3, 350, 10, -200)]
    assert league("transfer_history", *columns) == expected


def test_transfer_chain_break_is_reported_and_excluded_from_resale_profit(league):
    assert league("resale_profit", "club_id", "days_held", "profit") == [(10, 1, 150)]
    assert league("transfer_chain_breaks") == [
        (1, date(2022, 6, 1), 20, date(2022, 6, 11), 77)
    ]


def test_zero_fee_is_distinct_from_null_fee(league):
    expected = [(None, None), (-50, 0), (20, 1.25), (50, 1.25)]
    assert league("fee_vs_market_value", "premium", "fee_to_value") == expected


def test_transfer_season_starts_on_june_first(league):
    assert league("transfers_by_season") == [
        ("2021/2022", 1, 1, 1, 0, 0, 100, 100),
        ("2022/2023", 2, 1, 1, 0, 1, 250, 250),
        ("Unknown", 1, 1, 0, 1, 0, 0, 0),
    ]
    calendar_rows = league(
        "transfer_calendar", "transfer_rows", "date_key", "transfer_season"
    )
    assert len(calendar_rows) == 14_975
    assert calendar_rows[-3:-1] == [
        (1, 20220531, "2021/2022"),
        (1, 20220601, "2022/2023"),
    ]


def test_club_transfer_balance_includes_computed_and_reported_values(league):
    assert league("club_transfer_balance") == [
        (10, 2, 2, 100, 250, 150, 2_050_000),
        (20, 2, 0, 250, 0, -250, -450_000),
        (30, 0, 0, 0, 0, 0, None),
    ]


def test_transfer_impact_window_boundaries(report):
    offsets = (-366, -365, -1, 0, 364, 365)
    result_df = report(
        "transfer_impact",
        raw_transfers=records("player_id transfer_date", (1, TRANSFER_DATE)),
        raw_appearances=make_appearances(
            *((offset, 2**i, 10) for i, offset in enumerate(offsets))
        ),
        raw_player_valuations=make_valuations(
            *((1, day(offset), 10, 1000 + offset) for offset in offsets)
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (1, TRANSFER_DATE, 2, 2, 20, 20, 2 + 4, 8 + 16, 999, 1364, 365)
    ]


def test_valuation_expires_after_365_days(report):
    rows = make_valuations((1, date(2021, 6, 30), 10, 5), (2, date(2021, 6, 29), 10, 7))
    monthly_rows = collect_sorted_rows(
        report("squad_value_by_month", raw_player_valuations=rows)
    )
    assert len(monthly_rows) == 13
    assert monthly_rows[-2:] == [
        (10, date(2022, 5, 31), 2, 12, 7),
        (10, date(2022, 6, 30), 1, 5, 5),
    ]


def test_rolling_form_uses_5_game_and_28_day_windows(report):
    rows = make_appearances(
        (0, 1, 1), (27, 1, 2), (28, None, 4), (28, 1, 8), (60, 1, 16), (99, 1, 32)
    )
    result_df = report("player_rolling_form", raw_appearances=rows)
    columns = ["appearance_no", "career_goals", "goals_last_5", "minutes_last_28_days"]
    assert collect_sorted_rows(result_df, *columns) == [
        *[(1, 1, 1, 1), (2, 2, 2, 3), (3, 2, 2, 14)],
        *[(4, 3, 3, 14), (5, 4, 4, 16), (6, 5, 4, 32)],
    ]


def test_scoring_streak_resets_on_null_and_requires_three_games(report):
    rows = make_appearances(
        *(
            (offset, goals, 90)
            for offset, goals in enumerate([1, 1, None, 1, 2, 3, 0, 1])
        )
    )
    streaks_df = report("scoring_streaks", raw_appearances=rows)
    assert collect_sorted_rows(streaks_df) == [(1, "a3", day(3), day(5), 3, 6)]


def test_valuation_changes_spikes_and_club_history(report):
    history = [(10, 0), (10, 4), (20, 400), (10, 4)]
    rows = make_valuations(
        *(
            (1, day(offset), club_id, value)
            for offset, (club_id, value) in enumerate(history)
        )
    )
    changes_df = report("valuation_changes", raw_player_valuations=rows)
    assert [row[-3:] for row in collect_sorted_rows(changes_df)] == [
        *[(None, None, 0), (4, None, 4)],
        *[(396, 99, 400), (-396, -0.99, 400)],
    ]
    spikes_df = report("valuation_spikes", raw_player_valuations=rows)
    assert collect_sorted_rows(spikes_df) == [(1, day(2), 400, 4, 4)]
    assert collect_sorted_rows(
        report("player_club_history", raw_player_valuations=rows)
    ) == [
        (1, 1, 10, day(0), day(2), False, 2),
        (1, 2, 20, day(2), day(3), False, 1),
        (1, 3, 10, day(3), None, True, 1),
    ]


def test_valuation_at_appearance_ignores_future_valuations(report):
    result_df = report(
        "valuation_at_appearance",
        raw_appearances=make_appearances((-1, 0, 0), (0, 0, 0), (900, 0, 0)),
        raw_player_valuations=make_valuations(
            (1, day(0), 10, 5), (1, day(0), 10, 6), (1, day(901), 10, 7)
        ),
    )
    assert [row[-2:] for row in collect_sorted_rows(result_df)] == [
        (None, None),
        (6, 0),
        (6, 900),
    ]
