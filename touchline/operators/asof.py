"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import union_all
from touchline.operators.ordered import LastNonNull, compute_window_measures
from touchline.operators.projection import filter_not_null


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time: str,
    history_time: str,
    row_id: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest `history` record with the same key at or before its `time`.

    `history` must be unique by key and time. The added columns are null if the row's time is null
    or no record matches. Both inputs are unioned into one timeline, so the join costs one sort and
    never fans out. The non-null `row_id` lets rows with the same key and time be split across
    tasks; `spread_like` is a cheap proxy for `df`, as in `compute_window_measures`.
    """
    value_cols = [name for name in history.columns if name not in key]
    history_records = filter_not_null(history, [*key, history_time]).select(
        *key, F.col(history_time).alias(time), F.struct(*value_cols).alias("_entry")
    )
    # History records have a null row ID, so they sort before input rows with the same time.
    timeline = compute_window_measures(
        union_all([df, history_records]),
        key,
        [time, row_id],
        {"_in_force": LastNonNull("_entry")},
        spread_like,
    )
    return timeline.where("_entry IS NULL").select(*df.columns, "_in_force.*")
