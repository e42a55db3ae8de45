from decimal import Decimal
from random import Random

import pytest

from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.scouting.shortlist import (
    MAX_AGE,
    rank_affordable_players,
    transfer_target_shortlist,
)


def test_rank_affordable_players_matches_brute_force(spark):
    rng = Random(3)
    club_ids = [1] * 6 + [2, 3, None]
    players = [
        (
            player_id,
            club_id,
            "Attack",
            Decimal(rng.randrange(1, 10**5)),
            rng.random() + (club_id == 1),
        )
        for player_id, club_id in enumerate(rng.choices(club_ids, k=300))
    ]
    # Boundary cases: budgets equal to a top player's price, and one cent below it.
    prices = [player[3] for player in sorted(players, key=lambda row: -row[4])[:10]]
    budgets = [Decimal(rng.randrange(1, 10**5)) for _ in range(40)] + [Decimal(10**4)]
    budgets += prices + [price - Decimal("0.01") for price in prices]
    club_needs = [
        (club_id, "Attack", budget) for club_id, budget in enumerate(budgets, 1)
    ]
    expected = []
    for club_id, _, budget in club_needs:
        candidates = [
            player for player in players if player[1] != club_id and player[3] <= budget
        ]
        expected += [
            (club_id, player[0])
            for player in sorted(candidates, key=lambda row: -row[4])[:3]
        ]

    result_df = rank_affordable_players(
        local_frame(
            spark, club_needs, "club_id bigint, position string, budget decimal(18,2)"
        ),
        local_frame(
            spark,
            players,
            """player_id bigint, current_club_id bigint, position string,
               market_value_in_eur decimal(18,2), appeal double""",
        ),
        limit=3,
    )
    assert collect_sorted_rows(result_df, "club_id", "player_id") == sorted(expected)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_shortlist_contains_eligible_targets_ranked_by_score(spark, request, folder):
    shortlist = transfer_target_shortlist(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert len(shortlist) and not shortlist.duplicated(["club_id", "player_id"]).any()
    assert (shortlist.market_value_in_eur <= shortlist.budget).all() and (
        shortlist.age <= MAX_AGE
    ).all()
    assert (shortlist.current_club_id != shortlist.club_id).all()
    assert ((shortlist.upgrade > 0) | (shortlist.players_short > 0)).all()
    for _, targets in shortlist.sort_values("place").groupby("club_id"):
        assert targets.place.tolist() == list(range(1, len(targets) + 1))
        assert targets.score.is_monotonic_decreasing
