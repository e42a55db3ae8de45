"""Window measures over each player's appearance and transfer history.

A single catch-all player id can heavily skew either table, so these functions use
`compute_window_measures` instead of a window partitioned by player.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.versions import get_latest_appearance_values, get_latest_transfers
from touchline.operators.ordered import WindowMeasure, compute_window_measures

TRANSFER_COLUMNS = (
    "transfer_date",
    "from_club_id",
    "to_club_id",
    "transfer_fee",
    "market_value_in_eur",
)


def compute_appearance_windows(
    appearances: DataFrame, measures: Mapping[str, WindowMeasure], *input_cols: str
) -> DataFrame:
    """Compute `measures` from `input_cols` and `day` over appearances with a non-null date."""
    order_cols = ["day", "appearance_id"]
    with_epoch_day = appearances.withColumn("day", F.unix_date("date"))
    latest_appearances = get_latest_appearance_values(
        with_epoch_day, "day", *input_cols
    ).where("day IS NOT NULL")
    with_measures = compute_window_measures(
        latest_appearances,
        ["player_id"],
        order_cols,
        measures,
        spread_like=with_epoch_day,
    )
    return with_measures.withColumn("date", F.date_from_unix_date("day"))


def compute_transfer_windows(
    transfers: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Compute `measures` from `TRANSFER_COLUMNS` over transfers with a non-null date."""
    latest_transfers = get_latest_transfers(transfers).where(
        "transfer_date IS NOT NULL"
    )
    order_cols = ["transfer_date", "to_club_id"]
    return compute_window_measures(
        latest_transfers.select("player_id", *TRANSFER_COLUMNS),
        ["player_id"],
        order_cols,
        measures,
        transfers,
    )
