"""Regression models for market values and transfer fees, both fitted on a log scale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.models.staging import PLAYING_POSITIONS
from touchline.models.versions import (
    get_latest_appearance_values,
    get_latest_transfers,
    get_latest_valuations,
)
from touchline.operators.joins import join_null_safe, lookup
from touchline.operators.quantiles import exact_quantiles
from touchline.scouting.learning import clamp, fit_linear, publish
from touchline.sources.raw import RawTables, Tables
from touchline.storage.scratch import materialize

VALUATION_TRAINING_CUTOFF = date(2025, 7, 1)
FEE_TRAINING_CUTOFF = date(2024, 7, 1)

PEAK_AGE = 26
# Smooth each club's mean log markup towards 0 with a prior worth this many transfers.
PRIOR_TRANSFERS = 4

_LOG_ERROR_METRIC = "mean absolute log error"
_POSITION_FLAGS = [f"position = '{name}'" for name in PLAYING_POSITIONS]


def _add_player_features(df: DataFrame, raw: Tables, date_column: str) -> DataFrame:
    """Add `position`, and `age` at `date_column` centred on `PEAK_AGE` (null if implausible)."""
    players = raw["raw_players"].select("player_id", "position", "date_of_birth")
    age_sql = f"datediff({date_column}, date_of_birth) / 365.25"
    centred_age = F.expr(
        f"if({age_sql} BETWEEN 14 AND 45, {age_sql} - {PEAK_AGE}, NULL)"
    ).cast("double")
    return lookup(df, players, "player_id").withColumn("age", centred_age)


def _build_yearly_history_features(
    valuations: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Build lagged features per player and `year`, using only data from earlier years."""
    yearly_stats = (
        union_all([valuations, appearances])
        .groupBy("player_id", "year")
        .agg(
            *named_exprs(
                last_date="max(date)",
                last_level="max_by(level, date)",
                mean_level="avg(level)",
                minutes="sum(minutes_played)",
                involvements="sum(involvements)",
            )
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("year")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_year_window = player_window.rangeBetween(-1, -1)
    return yearly_stats.select(
        "player_id",
        "year",
        *[
            F.last(name, True).over(history_window).alias(name)
            for name in ("last_date", "last_level")
        ],
        F.avg("mean_level")
        .over(player_window.rangeBetween(-2, -1))
        .alias("recent_level"),
        *[
            F.sum(name).over(previous_year_window).alias(name)
            for name in ("minutes", "involvements")
        ],
    )


def _valuation_features() -> list[str]:
    elapsed_years = clamp("datediff(date, last_date) / 365.25", 0, 3)
    deviation = "(last_level - recent_level)"
    performance_features = [
        "ln(1 + greatest(minutes, 0) / 90)",
        "ln(1 + greatest(involvements, 0))",
    ]
    history_features = [
        *[f"{elapsed_years} * {trend}" for trend in ("1", "age", "age * age")],
        "age",
        clamp(deviation, -0.4, 0.4),
        f"{deviation} - {clamp(deviation, -0.4, 0.4)}",
        *performance_features,
    ]
    cold_start_features = [
        "1",
        "age",
        "age * age",
        *performance_features,
        *[f"int({flag})" for flag in _POSITION_FLAGS],
    ]
    return [f"nvl2(last_level, {sql}, NULL)" for sql in history_features] + [
        f"nvl2(last_level, NULL, {sql})" for sql in cold_start_features
    ]


def predict_market_value(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = VALUATION_TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast valuations dated on or after `cutoff`, using only earlier data.

    Training pairs each earlier year's valuations with features as of the start of that year. The
    label is the log change from a baseline: the player's last value, falling back to the median.
    """
    raw = RawTables(spark, data_dir)
    year_offset = F.least(
        F.floor(F.months_between("date", F.lit(cutoff)) / 12), F.lit(0)
    ).alias("year")
    valuations = materialize(
        get_latest_valuations(raw["raw_player_valuations"])
        .where("market_value_in_eur > 0")
        .select(
            "player_id",
            "date",
            year_offset,
            *named_exprs(actual_value="market_value_in_eur"),
        )
    ).withColumn("level", F.ln("actual_value"))
    train_appearances = raw["raw_appearances"].where(F.col("date") < cutoff)
    appearance_stats = get_latest_appearance_values(
        train_appearances, "date", "minutes_played", "goals", "assists"
    ).select(
        "player_id",
        year_offset,
        "minutes_played",
        *named_exprs(involvements="nvl(goals, 0) + nvl(assists, 0)"),
    )
    train_by_value = valuations.where("year < 0").groupBy(
        *named_exprs(past="true", value="double(actual_value)")
    )
    value_counts = train_by_value.agg(*named_exprs(row_count="count(*)"))
    median = exact_quantiles(value_counts, ["past"], {"value": 0.5}).first()

    history = _build_yearly_history_features(valuations, appearance_stats)
    features_df = materialize(
        _add_player_features(
            join_null_safe(valuations, history, ["player_id", "year"]), raw, "date"
        )
    ).withColumn(
        "baseline",
        F.coalesce("last_level", F.ln(F.lit(median.value if median else 1.0))),
    )
    log_change = fit_linear(
        features_df.where("year < 0"),
        _valuation_features(),
        clamp("level - baseline", -3, 3),
    )
    forecast = F.exp(
        F.col("baseline") + F.greatest(F.least(log_change, F.lit(5)), F.lit(-5))
    )
    predictions = features_df.where("year = 0").select(
        "player_id",
        "date",
        "actual_value",
        forecast.alias("predicted_value"),
        "baseline",
    )
    return publish(
        predictions,
        target,
        _LOG_ERROR_METRIC,
        rows="count(*)",
        model="avg(abs(ln(predicted_value) - ln(actual_value)))",
        baseline="avg(abs(baseline - ln(actual_value)))",
    ).drop("baseline")


def _add_club_markup_encoding(
    transfers: DataFrame, history: DataFrame, role: str
) -> DataFrame:
    """Target-encode the club as `<role>_habit` (smoothed mean markup) and `<role>_trust` (weight).

    Leave-one-out encoding excludes each labelled transfer from its own club's mean to prevent
    target leakage.
    """
    join_key = f"{role}_club_id"
    club_stats = history.groupBy(join_key).agg(
        *named_exprs(markups="sum(markup)", deals="count(markup)")
    )
    leave_one_out_count = "(deals - int(markup IS NOT NULL))"
    return lookup(transfers, club_stats, join_key).selectExpr(
        *transfers.columns,
        f"(markups - nvl(markup, 0)) / ({leave_one_out_count} + {PRIOR_TRANSFERS}) AS {role}_habit",
        f"{leave_one_out_count} / ({leave_one_out_count} + {PRIOR_TRANSFERS}) AS {role}_trust",
    )


def predict_transfer_fee(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = FEE_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the fee of each paid transfer on or after `cutoff`, training on earlier transfers.

    The log markup over market value is regressed on age, position, market value and both clubs'
    historical markups.
    """
    raw = RawTables(spark, data_dir)
    paid_transfers = get_latest_transfers(raw["raw_transfers"]).where(
        "transfer_date IS NOT NULL AND transfer_fee > 0 AND market_value_in_eur > 0"
    )
    log_markup = F.expr(
        clamp("ln(transfer_fee) - ln(market_value_in_eur)", -1.25, 1.25)
    )
    transfers = materialize(
        _add_player_features(paid_transfers, raw, "transfer_date").withColumn(
            "markup", F.when(F.col("transfer_date") < cutoff, log_markup)
        )
    )
    features_df = _add_club_markup_encoding(
        _add_club_markup_encoding(transfers, transfers, "to"), transfers, "from"
    )
    features = [
        *["age", "age * age", "ln(market_value_in_eur)", *_POSITION_FLAGS],
        *["to_habit", "to_trust", "from_habit", "from_trust"],
    ]
    predicted_markup = fit_linear(
        features_df.where("markup IS NOT NULL"), features, "markup"
    )
    predictions = (
        features_df.where("markup IS NULL")
        .withColumn("expected", predicted_markup)
        .selectExpr(
            *[
                "player_id",
                "transfer_date",
                "to_club_id",
                "market_value_in_eur",
                "transfer_fee",
            ],
            f"market_value_in_eur * exp({clamp('expected', -3, 3)}) AS predicted_fee",
        )
    )
    return publish(
        predictions,
        target,
        _LOG_ERROR_METRIC,
        rows="count(*)",
        model="avg(abs(ln(predicted_fee) - ln(transfer_fee)))",
        baseline="avg(abs(ln(market_value_in_eur) - ln(transfer_fee)))",
    )
