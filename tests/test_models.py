"""Test the warehouse models against a small dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import final_plan, records, collect_sorted_rows, write_tables
from touchline.models import direct, gold
from touchline.models.definitions import MODELS, with_dependents
from touchline.plans.warehouse import Warehouse
from touchline.session import session_settings
from touchline.sources.raw import RawTables


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    appearance_date = date(2021, 1, 1)
    source_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_clubs=records("club_id name", (10, "Alpha"), (20, "Beta")),
        raw_competitions=records(
            "competition_id name", ("L1", "League"), ("C1", "Cup"), ("C2", "Cup")
        ),
        raw_players=records(
            "player_id current_club_id date_of_birth",
            (1, 20, date(2000, 12, 31)),
            (2, 10, None),
            (3, 10, None),
        ),
        raw_games=records(
            "game_id home_club_id away_club_id season home_club_goals away_club_goals",
            (100, 10, 20, 2020, 2, 1),
            (101, 20, 10, 2020, 3, 0),
            (102, 10, 20, 2020, None, None),
            (103, 20, 10, 2020, 0, 1),
            (104, 10, 99, 2020, 1, 0),
        ),
        raw_appearances=records(
            """appearance_id game_id player_id player_club_id competition_id
               goals minutes_played date""",
            ("a1", 100, 1, 10, "L1", 1, 90, appearance_date),
            ("a2", 101, 1, 10, "L1", 0, 31, appearance_date),
            ("a3", 102, 1, 10, "C1", 1, 120, appearance_date),
            ("a4", 103, 1, 10, "C2", 0, 80, appearance_date),
            ("a5", 104, 1, 10, "L1", 1, 90, appearance_date),
            ("a6", 100, 2, 20, "L1", 0, 0, appearance_date),
            ("a7", 100, 9, 10, "L1", 0, 90, appearance_date),
            ("a8", 101, 2, None, "L1", 0, 90, appearance_date),
        ),
        raw_transfers=records(
            "player_id from_club_id to_club_id transfer_date",
            (1, 99, 20, date(2024, 3, 15)),
            (1, 10, 20, date(2024, 3, 15)),
        ),
    )
    return Warehouse(spark, source_dir)


def test_staging_drops_rows_with_unknown_clubs_or_players(warehouse):
    assert collect_sorted_rows(warehouse["stg_games"], "game_id") == [
        (100,),
        (101,),
        (102,),
        (103,),
    ]
    assert collect_sorted_rows(warehouse["stg_appearances"], "appearance_id") == [
        (f"a{n}",) for n in range(1, 7)
    ]


def test_missing_foot_and_coach_get_defaults(warehouse):
    assert set(collect_sorted_rows(warehouse["int_players"], "foot")) == {("Unknown",)}
    assert set(collect_sorted_rows(warehouse["int_clubs"], "coach_name")) == {
        ("Unknown",)
    }


def test_appearances_derive_home_away_outcome_and_player_result(warehouse):
    columns = ["appearance_id", "game_id", "home_away", "outcome", "player_win_loss"]
    assert collect_sorted_rows(warehouse["int_player_appearances"], *columns) == [
        ("a1", 100, "home", "home", "player_win"),
        ("a2", 101, "away", "home", "player_loss"),
        ("a3", 102, "home", "draw", "draw"),
        ("a4", 103, "away", "away", "player_win"),
        ("a5", None, "away", "draw", "draw"),
        ("a6", 100, "away", "home", "player_loss"),
    ]


def test_appearances_use_match_club_name_and_current_club_id(warehouse):
    appearances_df = warehouse["int_player_appearances"].where("player_id = 1")
    actual = collect_sorted_rows(
        appearances_df, "club_name", "club_id", "appearance_age_in_years"
    )
    assert set(actual) == {("Alpha", 20, 21)}


def test_performance_fact_groups_by_competition_name_and_drops_zero_minute_groups(
    warehouse,
):
    fact_df = warehouse["fct_player_performance"]
    metric_columns = [
        "total_minutes_played",
        "avg_mins_per_appearance",
        "avg_goals_per_90_mins",
    ]
    assert collect_sorted_rows(
        fact_df,
        "competition_name",
        *metric_columns,
        "games_won",
        "games_lost",
        "games_drawn",
    ) == [
        ("Cup", 200, 100, Decimal("0.5"), 1, 0, 1),
        ("League", 121, 61, Decimal("0.7"), 1, 1, 0),
    ]
    assert collect_sorted_rows(fact_df, "player_performance_sk") == [
        ("79bc2a0a2a7485c5ce16128e0baa4292",),
        ("ae8d49739bbd2d82880c1b3bc6d17a84",),
    ]


def test_transfers_keep_unknown_clubs_and_duplicate_surrogate_keys(warehouse):
    names = collect_sorted_rows(
        warehouse["int_player_transfers"], "from_club_name", "to_club_name"
    )
    assert names == [(None, "Beta"), ("Alpha", "Beta")]
    first, second = collect_sorted_rows(
        warehouse["fct_player_transfers"], "transfer_date_key", "player_transfer_sk"
    )
    assert first == second and first[0] == 20240315


def test_date_dimension_has_one_row_per_day(spark):
    dates_df = gold.dim_transfer_date(spark)
    counts_df = dates_df.selectExpr(
        "count(*)", "count(DISTINCT date_key)", "count(DISTINCT transfer_season)"
    )
    assert collect_sorted_rows(counts_df) == [(14_975, 14_975, 42)]


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.from_raw]
)
def test_direct_builds_from_raw_match_layered_models(spark, odd_dir, name):
    warehouse = Warehouse(spark, odd_dir)
    model = MODELS[name]
    layered_df = model.build(*[warehouse[parent] for parent in model.parents])
    assert collect_sorted_rows(model.from_raw(warehouse.raw)) == collect_sorted_rows(
        layered_df
    )


def test_with_dependents_includes_downstream_models():
    assert with_dependents(["stg_games"]) == [
        "stg_games",
        "int_player_appearances",
        "fct_player_performance",
    ]


def test_performance_fact_uses_two_shuffles_and_prunes_columns(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(direct.performance_fact(RawTables(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "IsNotNull(appearance_id)" in plan
    for unwanted in ("player_name", "source_file", "Python", "Cartesian", "NestedLoop"):
        assert unwanted not in plan


def test_appearance_surrogate_key_is_computed_after_last_shuffle(warehouse):
    plan = final_plan(direct.enriched_appearances(warehouse.raw))
    final_stage, *upstream_stages = plan.split("Exchange")
    assert "md5" in final_stage and "md5" not in "".join(upstream_stages)
