"""Column helpers that classify a player's side, the game outcome and the player's result.

A missing game or score defaults to an away draw instead of failing, so every appearance has a
result and wins, draws and losses always sum to the number of appearances.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The labels stored for sides, outcomes and results.
HOME, AWAY, DRAW = "home", "away", "draw"
WIN, LOSS = "player_win", "player_loss"


def classify_side(club: Column, home_club: Column) -> Column:
    """Return `home` if the club is the home club, otherwise `away`."""
    return F.when(club == home_club, HOME).otherwise(AWAY)


def classify_outcome(home_goals: Column, away_goals: Column) -> Column:
    """Return the winning side, or `draw` if the score is level or unknown."""
    return (
        F.when(home_goals > away_goals, HOME)
        .when(away_goals > home_goals, AWAY)
        .otherwise(DRAW)
    )


def classify_result(side: Column, outcome: Column) -> Column:
    """Classify the game outcome as a win, loss or draw for a player on `side`."""
    return F.when(outcome == side, WIN).when(outcome != DRAW, LOSS).otherwise(DRAW)
