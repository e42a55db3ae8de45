"""Player form reports: rolling metrics and scoring streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.models.histories import compute_appearance_windows
from touchline.operators.ordered import (
    RowNumber,
    RunningSum,
    RollingDaySum,
    RollingRowSum,
)
from touchline.sources.raw import scan_source


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career goals, five-game goals and assists, and 28-day minutes as of each appearance.

    Appearances are ordered by date, then ID; rows with a null date are excluded. A player's
    appearances on the same date share the same 28-day total.
    """
    measures = {
        "appearance_no": RowNumber(),
        "career_goals": RunningSum("goals"),
        "goals_last_5": RollingRowSum("goals", 5),
        "assists_last_5": RollingRowSum("assists", 5),
        "minutes_last_28_days": RollingDaySum("minutes_played", "day", 28),
    }
    appearances = scan_source(spark, data_dir, "raw_appearances")
    form = compute_appearance_windows(
        appearances, measures, "goals", "assists", "minutes_played"
    )
    return form.select("player_id", "appearance_id", "date", *measures)


def scoring_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Return streaks of at least `min_length` consecutive appearances in which a player scored.

    Uses gaps and islands: rows in a streak share the same running count of goalless appearances.
    """
    measures = {"blanks": RunningSum(F.expr("int((goals > 0) IS NOT TRUE)"))}
    return (
        compute_appearance_windows(
            scan_source(spark, data_dir, "raw_appearances"), measures, "goals"
        )
        .where("goals > 0")
        .groupBy("player_id", "blanks")
        .agg(
            *named_exprs(
                first_appearance_id="min(struct(date, appearance_id)).appearance_id",
                start_date="min(date)",
                end_date="max(date)",
                appearances="count(*)",
                goals="sum(goals)",
            )
        )
        .where(f"appearances >= {min_length}")
        .drop("blanks")
    )
