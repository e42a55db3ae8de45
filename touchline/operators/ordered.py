"""Skew-tolerant running totals, lags and rolling sums.

A window sorts all rows of a key in a single task. `compute_window_measures` instead splits each
skewed key into consecutive slices, evaluates the window per slice, and then corrects each slice
using a small summary of the preceding slices. The result is identical to that of a standard
window, which is used directly when no key is skewed.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.joins import join_null_safe
from touchline.storage.scratch import materialize

# Session config key for the minimum number of rows that justifies a separate slice.
MIN_SLICE_ROWS_SETTING = "spark.touchline.minSliceRows"
MIN_SLICE_ROWS = 200_000
MAX_SLICES = 65_536
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 20

SLICE = "_slice"
_ROW_NO = "_row_no"


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


class WindowMeasure(ABC):
    """A window function that can be computed slice by slice."""

    # The column that groups a key's rows into segments, each of which has one summary.
    stretch = SLICE

    @abstractmethod
    def value(self, window: WindowSpec) -> Column:
        """Compute the measure over the ordered rows of one slice."""

    def state(self, window: WindowSpec) -> Column:
        """Return a row's contribution to the summary of its segment."""
        return self.value(window)

    def summary(self, state: Column) -> Column:
        """Aggregate a segment's row states. Defaults to the state of its last row."""
        return F.max_by(state, _ROW_NO)

    @abstractmethod
    def carry(self, summary: Column, segment_window: WindowSpec) -> Column:
        """Compute a segment's correction from the segment summaries of the same key."""

    @abstractmethod
    def corrected(self, value: Column, carry: Column) -> Column:
        """Return the measure over the whole key. `carry` is null if no correction is needed."""


@dataclass
class RunningSum(WindowMeasure):
    """The sum of `column` up to and including the current row; nulls count as 0."""

    column: Column | str

    def value(self, window):
        return F.sum(_coalesce_zero(self.column)).over(_cumulative_window(window, 0))

    def carry(self, summary, segment_window):
        return F.sum(summary).over(_cumulative_window(segment_window, -1))

    def corrected(self, value, carry):
        return value + _coalesce_zero(carry)


class PartitionSum(RunningSum):
    """The sum of `column` over the entire window partition; nulls count as 0."""

    def value(self, window):
        return self.carry(_coalesce_zero(self.column), window)

    def carry(self, summary, segment_window):
        return F.sum(summary).over(
            _cumulative_window(segment_window, Window.unboundedFollowing)
        )

    def corrected(self, value, carry):
        return F.coalesce(carry, value)


class RowNumber(RunningSum):
    """The 1-based row number within each key. Unlike `row_number`, it is a 64-bit integer."""

    def __init__(self):
        super().__init__(F.lit(1))


@dataclass
class Lag(WindowMeasure):
    """The value of `column` in the previous row; null in a key's first row."""

    column: Column | str

    def value(self, window):
        return F.lag(self.column).over(window)

    def state(self, window):
        return F.lag(self.column, 0).over(window)

    def carry(self, summary, segment_window):
        return F.lag(summary).over(segment_window)

    def corrected(self, value, carry):
        return F.when(F.col(_ROW_NO) == 1, carry).otherwise(value)


@dataclass
class LastNonNull(WindowMeasure):
    """The last non-null value of `column` up to and including the current row (forward fill)."""

    column: Column | str

    def value(self, window):
        return F.last(self.column, ignorenulls=True).over(_cumulative_window(window, 0))

    def carry(self, summary, segment_window):
        return F.last(summary, ignorenulls=True).over(
            _cumulative_window(segment_window, -1)
        )

    def corrected(self, value, carry):
        return F.coalesce(value, carry)


@dataclass
class RollingRowSum(WindowMeasure):
    """The sum of `column` over the `length` rows ending at the current row; nulls count as 0."""

    column: Column | str
    length: int

    def value(self, window):
        return F.sum(_coalesce_zero(self.column)).over(
            window.rowsBetween(1 - self.length, 0)
        )

    def state(self, window):
        amount = _coalesce_zero(self.column)
        lags = F.array(
            *[F.lag(amount, offset).over(window) for offset in range(self.length)]
        )
        return F.when(F.lead(F.lit(1)).over(window).isNull(), lags)

    def carry(self, summary, segment_window):
        # A slice may have fewer rows than the rolling window, so look back over several slices.
        preceding = segment_window.rowsBetween(-self.length, -1)
        return F.array_compact(
            F.flatten(F.reverse(F.collect_list(summary).over(preceding)))
        )

    def corrected(self, value, carry):
        for offset in range(self.length - 1):
            in_frame = F.col(_ROW_NO) < self.length - offset
            value = value + _coalesce_zero(F.when(in_frame, F.get(carry, offset)))
        return value


@dataclass
class RollingDaySum(WindowMeasure):
    """The sum of `column` over the last `length` days, including all of the current row's day.

    `day` is an integer day number and must be the first ordering column.
    """

    column: Column | str
    day: str
    length: int

    @property
    def stretch(self):
        return self.day

    def value(self, window):
        return self.carry(_coalesce_zero(self.column), window.orderBy(self.day))

    def state(self, window):
        return _coalesce_zero(self.column)

    def summary(self, state):
        return F.sum(state)

    def carry(self, summary, segment_window):
        return F.sum(summary).over(segment_window.rangeBetween(1 - self.length, 0))

    def corrected(self, value, carry):
        return F.coalesce(carry, value)


def compute_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add `measures`, partitioned by `keys` and sorted by `order_by` ascending, nulls first.

    Detecting skewed keys requires scanning the data. If `df` is expensive to compute, pass a cheap
    DataFrame with a similar key distribution as `spread_like`; it affects only load balancing.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    unsliced_exprs = {
        name: measure.value(key_window) for name, measure in measures.items()
    }
    slicing = find_slice_boundaries(
        keys, order_by, df if spread_like is None else spread_like
    )
    if slicing is None:
        return df.withColumns(unsliced_exprs)

    # Only skewed keys are sliced and materialized. Spark pushes both joins down towards the scan.
    boundaries, _ = slicing
    skewed = F.broadcast(boundaries.select(*keys))
    unskewed_df = join_null_safe(df, skewed, keys, "left_anti").withColumns(
        unsliced_exprs
    )
    slices = assign_slices(
        join_null_safe(df, skewed, keys, "left_semi"), keys, order_by, *slicing
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    values = {name: measure.value(slice_window) for name, measure in measures.items()}
    states = {
        f"_state_{name}": measure.state(slice_window)
        for name, measure in measures.items()
    }
    partial_df = materialize(
        slices.withColumns(
            {**values, **states, _ROW_NO: F.row_number().over(slice_window)}
        )
    )
    result_df = partial_df
    for segment_col in sorted({measure.stretch for measure in measures.values()}):
        matching = {name: m for name, m in measures.items() if m.stretch == segment_col}
        carries = materialize(
            _compute_slice_corrections(partial_df, keys, segment_col, matching)
        )
        result_df = join_null_safe(result_df, carries, [*keys, segment_col], "left")
    corrected_cols = [
        measure.corrected(F.col(name), F.col(f"_carry_{name}"))
        .cast(partial_df.schema[name].dataType)
        .alias(name)
        for name, measure in measures.items()
    ]
    return result_df.select(*df.columns, *corrected_cols).unionByName(unskewed_df)


def _compute_slice_corrections(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per segment of every skewed key, with each measure's correction."""
    summaries = (
        df.where(F.col(SLICE).isNotNull())
        .groupBy(*keys, segment_col)
        .agg(
            *[
                m.summary(F.col(f"_state_{name}")).alias(name)
                for name, m in measures.items()
            ]
        )
    )
    window = Window.partitionBy(*keys).orderBy(segment_col)
    carries = [
        m.carry(F.col(name), window).alias(f"_carry_{name}")
        for name, m in measures.items()
    ]
    return summaries.select(*keys, segment_col, *carries)


def find_slice_boundaries(
    keys: Sequence[str], order_by: Sequence[str], df: DataFrame
) -> tuple[DataFrame, int] | None:
    """Return each skewed key's boundaries (`_cuts`) and a rough slice count, or None if no skew."""
    conf = df.sparkSession.conf
    row_count = df.count()
    num_slices = min(
        row_count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        SLICES_PER_SHUFFLE_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None

    # The fixed-size sample is used only to choose the boundaries, about `num_slices` in total.
    stride = min(SAMPLED_ROWS_PER_SLICE, row_count // num_slices)
    sample = df.select(*keys, *order_by).sample(stride * num_slices / row_count, seed=0)
    boundaries = materialize(
        sample.withColumn(
            _ROW_NO, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .where(F.pmod(_ROW_NO, F.lit(stride)) == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(F.struct(*order_by))).alias("_cuts"))
    )
    return None if boundaries.isEmpty() else (boundaries, num_slices)


def assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    num_slices: int,
) -> DataFrame:
    """Assign each row a slice index by binary search: the number of boundaries at or before it."""
    sliced_df = join_null_safe(df, F.broadcast(boundaries), keys, "left")
    sliced_df = sliced_df.withColumn(SLICE, F.when(F.col("_cuts").isNotNull(), 0))
    for power in reversed(range(num_slices.bit_length())):
        index = F.col(SLICE) + 2**power
        at_or_after = F.try_element_at("_cuts", index) <= F.struct(*order_by)
        sliced_df = sliced_df.withColumn(
            SLICE, F.when(at_or_after, index).otherwise(F.col(SLICE))
        )
    return sliced_df.drop("_cuts")
