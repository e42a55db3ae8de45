"""Validate ratings, PageRank, player similarity and style clusters using dense linear algebra."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import final_plan, query, records, collect_sorted_rows, write_tables
from touchline.operators import ridge
from touchline.operators.ridge_blocks import PackedBlockSolver
from touchline.scouting import ratings, styles
from touchline.scouting.networks import transfer_network_rank
from touchline.session import session_settings
from touchline.storage.scratch import Scratch

GAMES = """(SELECT *, home_club_goals - away_club_goals AS margin FROM raw_games
            WHERE home_club_id != away_club_id AND margin IS NOT NULL)"""


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact_club_ratings(source_dir: str) -> list[tuple]:
    expected = []
    for season, games in query(
        source_dir, f"FROM {GAMES} WHERE season IS NOT NULL"
    ).groupby("season"):
        home = games.home_club_id.to_numpy()
        away = games.away_club_id.to_numpy()
        club_ids = np.union1d(home, away)
        club_indicators = 1.0 * (home[:, None] == club_ids) - (
            away[:, None] == club_ids
        )
        design = np.column_stack([club_indicators, np.ones(len(games))])
        penalty = np.diag([1.0] * len(club_ids) + [0.0])
        *club_ratings, home_advantage = np.linalg.solve(
            design.T @ design + penalty, design.T @ games.margin
        )
        expected += [
            (
                season,
                club_id,
                games_played,
                pytest.approx(rating, abs=1e-3),
                pytest.approx(home_advantage, abs=1e-3),
            )
            for club_id, games_played, rating in zip(
                club_ids, abs(club_indicators).sum(0), club_ratings
            )
        ]
    return expected


def test_club_ratings_match_exact_solution(spark, folder):
    assert collect_sorted_rows(
        ratings.club_strength_ratings(spark, folder)
    ) == exact_club_ratings(folder)


def test_plus_minus_matches_exact_solution(spark, folder):
    appearances = query(
        folder,
        f"""SELECT game_id, margin, player_id, minutes_played,
                   minutes_played / if(player_club_id = home_club_id, 90, -90) AS weight
            FROM {{{{current_appearances}}}} JOIN {GAMES} USING (game_id)
            WHERE minutes_played > 0 AND player_club_id IN (home_club_id, away_club_id)""",
    )
    design = appearances.pivot_table(
        "weight", "game_id", "player_id", "sum", fill_value=0
    ).to_numpy()
    margins = appearances.groupby("game_id").margin.first()
    exact_ratings = np.linalg.solve(
        design.T @ design + 50 * np.eye(design.shape[1]), design.T @ margins
    )
    totals = appearances.groupby("player_id").minutes_played.agg(["size", "sum"])
    assert collect_sorted_rows(ratings.player_plus_minus(spark, folder)) == [
        (*player_totals, pytest.approx(rating, abs=1e-3))
        for player_totals, rating in zip(totals.itertuples(), exact_ratings)
    ]


def test_network_rank_matches_exact_pagerank(spark, folder):
    transfers = query(
        folder,
        """SELECT DISTINCT player_id, transfer_date, from_club_id, to_club_id FROM raw_transfers
           WHERE from_club_id != to_club_id""",
    )
    club_ids = np.union1d(transfers.from_club_id, transfers.to_club_id)
    counts = pd.crosstab(transfers.to_club_id, transfers.from_club_id)
    counts = counts.reindex(index=club_ids, columns=club_ids, fill_value=0)
    transition_matrix = (counts / counts.sum()).fillna(1 / len(club_ids)).to_numpy()
    exact_scores = np.linalg.solve(
        np.eye(len(club_ids)) - 0.85 * transition_matrix,
        np.full(len(club_ids), 0.15 / len(club_ids)),
    )
    scores = [pytest.approx(score, rel=1e-9) for score in exact_scores]
    expected = list(zip(club_ids, counts.sum(axis=1), counts.sum(), scores))
    assert collect_sorted_rows(transfer_network_rank(spark, folder)) == expected


def standardised_style_features(source_dir: str) -> pd.DataFrame:
    features = query(
        source_dir,
        """SELECT player_id, ifnull(sum(COLUMNS('goals|assists|yellow_cards')), 0) * 90
                             / sum(minutes_played), sum(minutes_played) / count(*)
           FROM {{current_appearances}} GROUP BY player_id HAVING sum(minutes_played) >= 450""",
    ).set_index("player_id")
    return (features - features.mean()) / features.std(ddof=0)


def test_similar_players_approximate_nearest_neighbours(spark, folder):
    features = standardised_style_features(folder)
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - features.to_numpy(), axis=2
    )
    neighbours = (
        styles.similar_players(spark, folder)
        .toPandas()
        .sort_values(["player_id", "place"])
    )
    player_idx, neighbour_idx = (
        features.index.get_indexer(neighbours[name])
        for name in ("player_id", "similar_player_id")
    )
    assert neighbours.place.tolist() == [1, 2, 3, 4, 5] * len(features)
    assert neighbours.groupby("player_id").distance.is_monotonic_increasing.all()
    assert (player_idx != neighbour_idx).all() and np.allclose(
        neighbours.distance, distances[player_idx, neighbour_idx], atol=1e-9
    )
    assert (
        neighbours.distance <= np.sort(distances)[player_idx, 5] + 1e-9
    ).mean() > 0.97


def test_style_clusters(spark, folder):
    features = standardised_style_features(folder)
    assignments = (
        styles.player_style_clusters(spark, folder).toPandas().set_index("player_id")
    )
    assert sorted(assignments.index) == sorted(features.index)
    assignments = assignments.loc[features.index]
    centroids = features.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4, 5]
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster_id],
        atol=1e-9,
    )
    assert (distances.argmin(1) == assignments.cluster_id).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.45 * (features**2).to_numpy().sum()


def test_identical_players_produce_no_empty_clusters(spark, tmp_path):
    identical_appearances = records(
        "appearance_id player_id minutes_played", *[("a", n, 451) for n in range(120)]
    )
    assignments_df = styles.player_style_clusters(
        spark, write_tables(tmp_path, raw_appearances=identical_appearances)
    )
    assert set(collect_sorted_rows(assignments_df, "cluster_id", "distance")) == {
        (cluster_id, 0.0) for cluster_id in range(6)
    }


def test_ridge_iteration_does_not_shuffle_terms(spark):
    terms_df = spark.range(500).selectExpr(
        "id div 5 AS equation", "id % 7 AS unknown", "1D AS weight"
    )
    settings = {
        **ridge.SUBSET_KEY_JOIN_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with Scratch(spark) as scratch, session_settings(spark, settings):
        bucketed_df = ridge.partition_into_blocks(terms_df, scratch)
        state_exprs = [
            f"1D {name}"
            for name in "value residual direction image diagonal penalty".split()
        ]
        unknowns_df = bucketed_df.groupBy("unknown").agg(
            F.collect_set("block").alias("blocks")
        )
        state_df = scratch.materialize(unknowns_df.selectExpr("*", *state_exprs))
        assert (
            final_plan(ridge.with_response(state_df, bucketed_df)).count(
                "Bucketed: true"
            )
            == 2
        )


@pytest.fixture
def system(spark) -> tuple:
    terms_df = spark.range(60).selectExpr(
        "id div 3 equation", "id % 5 unknown", "sin(id) weight"
    )
    return terms_df, spark.range(20).selectExpr("id AS equation", "cos(id) AS target")


def test_packed_solver_iteration_shuffles_only_messages(spark, system):
    with Scratch(spark) as scratch, session_settings(
        spark, ridge.NO_BROADCAST_SETTINGS
    ):
        solver = PackedBlockSolver(*system, F.lit(1), scratch, blocks=3)
        solver.advance(0.0, 0.0)
        plan = final_plan(solver.next_state(0.0, 0.5))
    assert plan.count("Exchange") == 2 and "Bucketed: false" not in plan


@pytest.mark.parametrize("block_terms", [2, 8])
def test_ridge_is_exact_whether_or_not_equations_fit_a_block(
    system, monkeypatch, block_terms
):
    monkeypatch.setattr(ridge, "BLOCK_TERMS", block_terms)
    ids, design = np.arange(60), np.zeros((20, 5))
    design[ids // 3, ids % 5] = np.sin(ids)
    expected = np.linalg.solve(
        design.T @ design + np.eye(5), design.T @ np.cos(np.arange(20))
    )
    actual = collect_sorted_rows(ridge.solve_ridge(*system, F.lit(1), 1e-7))
    assert actual == [
        (unknown, pytest.approx(x, abs=1e-7)) for unknown, x in enumerate(expected)
    ]


def test_ridge_iterations_do_not_broadcast(system, monkeypatch):
    original_advance, plans = Scratch.advance, []

    def record_plan_and_advance(scratch, df, *layout):
        plans.append(final_plan(df))
        return original_advance(scratch, df, *layout)

    monkeypatch.setattr(Scratch, "advance", record_plan_and_advance)
    assert ridge.solve_ridge(*system, F.lit(1), 0.5).count() == 5
    assert plans and "Broadcast" not in "".join(plans)
