"""Incremental materialization: process only the rows loaded since a table's last run."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from touchline.operators.merge import filter_after_high_water_mark
from touchline.storage.table import Properties, Table


def materialize_incremental(
    transform: Callable[[DataFrame], DataFrame],
    source_df: DataFrame,
    target: Table,
    merge_keys: Sequence[str],
    *,
    source_time: str = "loaded_timestamp",
    target_time: str = "loaded_timestamp",
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
    properties: Properties | None = None,
) -> None:
    """Apply `transform` to new source rows and upsert the result into `target` on `merge_keys`.

    `transform` must return one row per key. Rows are new if they were loaded after the target's
    high-water mark minus `lookback`. The first run or a `full_refresh` processes all rows. The
    high-water mark advances only when a merge completes, so an interrupted run is safe to retry.
    """
    if full_refresh or not target.exists():
        target.replace(transform(source_df), properties)
        return
    new_df = filter_after_high_water_mark(
        source_df, target.read(), source_time, target_time, lookback
    )
    target.merge(transform(new_df), merge_keys, properties)
