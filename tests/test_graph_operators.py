"""Test graph and nearest-neighbour operators against brute-force results."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.operators.components import connected_components
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.overlap import find_frequent_pairs
from touchline.operators.pagerank import page_rank
from touchline.session import session_settings


def test_connected_components_on_long_chain_star_and_small_subgraphs(spark):
    chain = [(node, node + 1) for node in range(-300, 0)]
    star = [(2**60, 2**60 + node) for node in range(1, 300)]
    edges_df = local_frame(
        spark, [*chain, *star, (5, 5), (7, 8), (8, 7)], "a bigint, b bigint"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = connected_components(edges_df.repartition(8)).collect()
    nodes_by_component = defaultdict(list)
    for node, component in sorted(labels):
        nodes_by_component[component].append(node)
    expected = [[*range(-300, 1)], [5], [7, 8], [*range(2**60, 2**60 + 300)]]
    assert sorted(nodes_by_component.values()) == expected


@pytest.mark.parametrize("small_group", [1, 5, 100])
def test_frequent_pairs_are_exact_for_any_group_size_threshold(spark, small_group):
    rng = Random(1)
    memberships = [
        (event, rng.randrange(2), rng.randrange(14))
        for event in range(40)
        for _ in range(rng.choice([6, 14, 30]))
    ]
    groups = defaultdict(set)
    events_by_pair = defaultdict(set)
    for event, group, member in memberships:
        groups[event, group].add(member)
    for (event, _), members in groups.items():
        for pair in combinations(sorted(members), 2):
            events_by_pair[pair].add(event)
    expected = sorted(
        pair for pair, events in events_by_pair.items() if len(events) >= 14
    )
    assert 10 < len(expected) < len(events_by_pair) - 10

    df = local_frame(spark, memberships, "occasion bigint, group bigint, member bigint")
    assert collect_sorted_rows(find_frequent_pairs(df, 14, small_group)) == expected


def test_large_group_is_not_expanded_into_all_pairs(spark):
    members_df = spark.range(100_000).toDF("member")
    small_groups_df = members_df.selectExpr(
        "explode(array(1L, 2L)) occasion", "member div 2 group", "member"
    )
    large_group_df = members_df.selectExpr("3L AS occasion", "0L AS group", "member")
    pairs_df = find_frequent_pairs(small_groups_df.union(large_group_df), 3)
    assert collect_sorted_rows(pairs_df.selectExpr("count(*)", "max(b - a)")) == [
        (50_000, 1)
    ]


def test_page_rank_matches_linear_system_solution(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 2, 1), (3, 0, 2), (3, 1, 2)]
    damping = 0.85
    adjacency = np.zeros((4, 4))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, 2] = 1
    expected = np.linalg.solve(
        np.eye(4) - damping * adjacency / adjacency.sum(0),
        np.full(4, (1 - damping) / 4),
    )

    edges_df = local_frame(spark, edges, "source bigint, target bigint, weight bigint")
    scores = dict(page_rank(edges_df, damping).collect())
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-9)


def test_nearest_neighbours_across_tasks_with_many_duplicate_points(spark):
    points = np.random.default_rng(0).normal(size=(3_000, 4))
    points[:1_000], points[-1] = 0.25, 500
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    df = local_frame(spark, rows, "id bigint, w double, x double, y double, z double")
    actual = nearest_neighbours(df, list("wxyz"), 5, points_per_task=700).toPandas()

    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    kth_distances = np.sort(distances)[:, 5]
    assert len(actual.drop_duplicates(["id", "neighbour"])) == 15_000
    assert (actual["id"] != actual["neighbour"]).all()
    assert np.allclose(actual["distance"], distances[actual["id"], actual["neighbour"]])
    assert (actual["distance"] <= kth_distances[actual["id"]] + 1e-9).mean() > 0.97


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    df = local_frame(spark, [(1, 0.0), (2, 3.0)], "id bigint, x double")
    assert collect_sorted_rows(nearest_neighbours(df, ["x"], 5)) == [
        (1, 2, 3.0, 1),
        (2, 1, 3.0, 1),
    ]
    assert collect_sorted_rows(nearest_neighbours(df.where("id = 1"), ["x"], 5)) == []
