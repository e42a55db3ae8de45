"""Approximate profiling. Each profile needs one scan and shuffles only fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.operators.joins import lookup
from touchline.operators.projection import filter_not_null
from touchline.profiling.selection import COLUMN_KEY, per_column, read_raw_columns
from touchline.sources.raw import RawTables, Tables, scan_source
from touchline.storage.table import materialize_table

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

KEY_COLUMNS = ("game_id", "player_id", "player_club_id", "competition_id")


def estimate_distincts(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    sketch_expr = f"hll_sketch_agg(nvl2({{x}}, xxhash64({{x}}), NULL), {REGISTER_BITS})"
    return per_column(
        tables,
        value_count="count({x})",
        distinct_estimate=f"hll_sketch_estimate({sketch_expr})",
    )


def estimate_frequent_values(tables: Tables, share: float) -> DataFrame:
    """Find each column's heavy hitters using an approximate top-k sketch.

    The result includes every value that occurs in at least `share` of its table's rows, and none
    below `share / 2`. The sketch is sized to keep the error well under `share / 4`, and the
    threshold is the midpoint of the two bounds.
    """
    k = ceil(4 / share)
    max_items_tracked = ceil(40 / share)
    top_k_expr = f"approx_top_k({{x}}, {k}, {max_items_tracked})::array<struct<item string, rows bigint>>"
    estimates_df = per_column(tables, top=top_k_expr, table_rows="count(*)").selectExpr(
        *COLUMN_KEY, "inline(top) AS (value_text, count_estimate)", "table_rows"
    )
    return estimates_df.dropna().where(f"count_estimate >= {0.75 * share} * table_rows")


def build_player_sketches(appearances_df: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HLL sketch of player IDs per competition and year."""
    return (
        filter_not_null(appearances_df, ["player_id", "competition_id", "date"])
        .groupBy("competition_id", *named_exprs(play_year="bigint(year(date))"))
        .agg(
            *named_exprs(
                row_count="count(*)",
                players=f"hll_sketch_agg(player_id, {REGISTER_BITS})",
            )
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct players by competition and year, by competition, by year and overall."""
    grain_expr = (
        "elt(int(grouping_id()) + 1, 'competition_year', 'competition', 'year', 'all')"
    )
    estimate_expr = "hll_sketch_estimate(hll_union_agg(players))"
    return (
        sketches_df.cube("competition_id", "play_year")
        .agg(
            *named_exprs(
                grain=grain_expr,
                row_count="sum(row_count)",
                players_estimate=estimate_expr,
            )
        )
        .select("grain", "competition_id", "play_year", "row_count", "players_estimate")
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column."""
    return estimate_distincts(RawTables(spark, data_dir))


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys in the appearances, such as placeholder IDs and very large competitions."""
    tables = read_raw_columns(spark, data_dir, {"raw_appearances": KEY_COLUMNS})
    return estimate_frequent_values(tables, share).drop("table_name")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of market value per year and position."""
    raw = RawTables(spark, data_dir)
    valuations_df = filter_not_null(
        raw["raw_player_valuations"], ["date", "market_value_in_eur"]
    )
    quantiles = F.percentile_approx(
        "market_value_in_eur", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        lookup(
            valuations_df,
            raw["raw_players"].select("player_id", "position"),
            "player_id",
        )
        .groupBy(
            *named_exprs(
                valuation_year="bigint(year(date))", position="nvl(position, 'Missing')"
            )
        )
        .agg(*named_exprs(valuations="count(*)"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_players_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize player sketches per competition and year, then roll them up to every grain."""
    sketches_df = build_player_sketches(scan_source(spark, data_dir, "raw_appearances"))
    return roll_up_sketches(
        materialize_table(sketches_df, target, "Mergeable sketches of players.")
    )
