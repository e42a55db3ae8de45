"""Column value distributions and distribution drift between loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs, quoted
from touchline.operators.frequencies import value_counts
from touchline.operators.joins import join_null_safe
from touchline.operators.ordered import Lag, compute_window_measures
from touchline.operators.quantiles import exact_quantiles
from touchline.profiling.selection import (
    COLUMN_KEY,
    MEASURES,
    list_columns,
    read_raw_columns,
)
from touchline.sources.raw import Tables, scan_source
from touchline.storage.scratch import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

HISTOGRAM_COLUMNS = {
    "raw_appearances": ("minutes_played", "date"),
    "raw_transfers": ("transfer_fee",),
    "raw_player_valuations": ("market_value_in_eur",),
}
DRIFT_COLUMNS = ("competition_id", "goals", "minutes_played")


def describe_quantiles(tables: Tables) -> DataFrame:
    """Compute the exact `QUANTILES` and median absolute deviation of each numeric column."""
    counts_df = materialize(value_counts(tables, "double").where("value IS NOT NULL"))
    quantiles_df = materialize(exact_quantiles(counts_df, COLUMN_KEY, QUANTILES))
    deviations_df = counts_df.join(quantiles_df, COLUMN_KEY).selectExpr(
        *COLUMN_KEY, "abs(value - p50) AS value", "row_count"
    )
    mad_df = exact_quantiles(deviations_df, COLUMN_KEY, {"median_abs_dev": 0.5})
    return (
        list_columns(tables)
        .select(*COLUMN_KEY)
        .join(quantiles_df.join(mad_df, COLUMN_KEY), COLUMN_KEY, "left")
    )


def describe_histograms(tables: Tables, bins: int) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Dates are converted to days since the epoch. Binning uses decimal arithmetic, so a value on a
    bin edge always falls in the upper bin.
    """
    numeric_tables = {
        table: df.withColumns(
            {
                name: F.unix_date(quoted(name))
                for name, dtype in df.dtypes
                if dtype == "date"
            }
        )
        for table, df in tables.items()
    }
    counts_df = materialize(
        value_counts(numeric_tables, "decimal(28,8)").where("value IS NOT NULL")
    )
    ranges_df = counts_df.groupBy(*COLUMN_KEY).agg(
        *named_exprs(low="min(value)", span="max(value) - min(value)")
    )
    bin_expr = f"if(span = 0, 0, least({bins} * (value - low) div span, {bins - 1}))"
    bin_counts_df = (
        counts_df.join(F.broadcast(ranges_df), COLUMN_KEY)
        .groupBy(*COLUMN_KEY, *named_exprs(bin_no=bin_expr))
        .agg(*named_exprs(value_count="sum(row_count)"))
    )
    all_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0L, if(span = 0, 0, {bins - 1}))) bin_no"
    )
    return all_bins_df.join(bin_counts_df, [*COLUMN_KEY, "bin_no"], "left").selectExpr(
        *COLUMN_KEY,
        "bin_no",
        f"low + bin_no * double(span) / {bins} AS lower_edge",
        f"low + (bin_no + 1) * double(span) / {bins} AS upper_edge",
        "coalesce(value_count, 0) AS value_count",
    )


def describe_drift(df: DataFrame, load_col: str) -> DataFrame:
    """Compute each column's total variation distance between consecutive loads.

    `load_col` identifies the load and is not profiled itself. The distance is the sum of the
    increases in each value's relative frequency, which equals the sum of the decreases.
    """
    value_cols = [name for name in df.columns if name != load_col]
    counts_df = materialize(
        df.groupBy(*map(quoted, df.columns))
        .agg(*named_exprs(_rows="count(*)"))
        .withColumns({name: F.col(quoted(name)).cast("string") for name in value_cols})
        .unpivot([load_col, "_rows"], None, "column_name", "value")
        .groupBy(load_col, "column_name", "value")
        .agg(*named_exprs(n="sum(_rows)"))
    )
    totals_df = counts_df.groupBy(load_col, "column_name").agg(
        *named_exprs(
            row_count="sum(n)", null_share="sum(if(value IS NULL, n, 0)) / sum(n)"
        )
    )
    lags = {"previous_timestamp": Lag(load_col), "previous_rows": Lag("row_count")}
    loads_df = compute_window_measures(
        totals_df, ["column_name"], [load_col], lags, spread_like=counts_df
    )
    previous_counts_df = counts_df.withColumnsRenamed(
        {load_col: "previous_timestamp", "n": "previous_n"}
    )
    joined_df = join_null_safe(
        join_null_safe(
            counts_df, loads_df.where("previous_rows > 0"), [load_col, "column_name"]
        ),
        previous_counts_df,
        ["previous_timestamp", "column_name", "value"],
        "left",
    )
    share_increase = (
        "greatest(n / row_count - coalesce(previous_n, 0) / previous_rows, 0)"
    )
    return joined_df.groupBy(
        load_col, "column_name", "previous_timestamp", "row_count", "null_share"
    ).agg(*named_exprs(distance=f"least(sum({share_increase}), 1)"))


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles and median absolute deviation of every raw measure."""
    return describe_quantiles(read_raw_columns(spark, data_dir, MEASURES))


def profile_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of minutes played, match dates, transfer fees and market values."""
    return describe_histograms(
        read_raw_columns(spark, data_dir, HISTOGRAM_COLUMNS), bins
    )


def profile_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between consecutive loads of appearances to detect source changes.

    `distance` is 0 for identical distributions and 1 for disjoint ones. Null counts as a value.
    """
    appearances_df = scan_source(spark, data_dir, "raw_appearances")
    return describe_drift(
        appearances_df.select("loaded_timestamp", *DRIFT_COLUMNS), "loaded_timestamp"
    )
