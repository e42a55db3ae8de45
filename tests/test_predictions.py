"""Test that models outperform their baselines on held-out data without label leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import TABLES, query, run_sql
from touchline.jobs import JOBS
from touchline.scouting.classifiers import impute_player_position, predict_game_outcome
from touchline.scouting.prices import predict_market_value, predict_transfer_fee
from touchline.storage.table import Table


def copy_with_replacements(
    source_dir: str, output_dir: Path, **replacements: str
) -> str:
    """Copy the tables, replacing columns with the given SQL expressions, and return the path."""
    for name in TABLES:
        columns = f"* REPLACE ({replacements[name]})" if name in replacements else "*"
        run_sql(source_dir, f"SELECT {columns} FROM {name}").to_parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.orderBy(*sort_columns).toPandas()


def mean_abs_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted.astype(float) / actual.astype(float))).mean()


def assert_reported_metrics(
    spark, target: str, row_count: int, model_score: float, baseline_score: float
) -> None:
    _, *reported = Table(spark, f"{target}/evaluation").read().first()
    assert reported == pytest.approx([row_count, model_score, baseline_score])


def test_market_value_model_beats_baseline_without_leakage(
    spark, data_dir, target, tmp_path
):
    predictions = to_sorted_pandas(
        predict_market_value(spark, data_dir, target), "player_id", "date"
    )
    ground_truth = query(
        data_dir,
        """WITH kept AS (SELECT *, market_value_in_eur::DOUBLE AS value FROM {{current_valuations}}
                         WHERE value > 0),
                past AS (FROM kept WHERE date < '2025-07-01')
           SELECT value, coalesce(
               (SELECT arg_max(value, date) FROM past WHERE player_id = kept.player_id),
               (SELECT median(value) FROM past)) AS naive
           FROM kept WHERE date >= '2025-07-01' ORDER BY player_id, date""",
    )
    assert (
        predictions.actual_value.astype(float).tolist() == ground_truth.value.tolist()
    )
    model_error = mean_abs_log_error(predictions.predicted_value, ground_truth.value)
    baseline_error = mean_abs_log_error(ground_truth.naive, ground_truth.value)
    assert model_error < 0.97 * baseline_error
    assert_reported_metrics(
        spark, target, len(ground_truth), model_error, baseline_error
    )

    perturbed_dir = copy_with_replacements(
        data_dir,
        tmp_path,
        raw_player_valuations="""(market_value_in_eur * if(date >= '2025-07-01', 7, 1))
                                 ::DECIMAL(18, 2) AS market_value_in_eur""",
        raw_appearances="if(date >= '2025-07-01', 9, goals) AS goals",
        raw_players="0::BIGINT AS last_season, 0::BIGINT AS current_club_id",
    )
    perturbed_predictions = to_sorted_pandas(
        predict_market_value(spark, perturbed_dir), "player_id", "date"
    )
    assert np.allclose(
        perturbed_predictions.predicted_value, predictions.predicted_value, rtol=1e-9
    )


def test_transfer_fee_model_beats_baseline_without_leakage(
    spark, data_dir, target, tmp_path
):
    sort_columns = ["player_id", "transfer_date", "to_club_id"]
    predictions = to_sorted_pandas(
        predict_transfer_fee(spark, data_dir, target), *sort_columns
    )
    ground_truth = query(
        data_dir,
        """FROM {{current_transfers}}
           WHERE transfer_date >= '2024-07-01' AND transfer_fee > 0 AND market_value_in_eur > 0""",
    )
    model_error = mean_abs_log_error(
        predictions.predicted_fee, predictions.transfer_fee
    )
    baseline_error = mean_abs_log_error(
        ground_truth.market_value_in_eur, ground_truth.transfer_fee
    )
    assert model_error < 0.9 * baseline_error
    assert_reported_metrics(
        spark, target, len(ground_truth), model_error, baseline_error
    )

    inflated_fee_expr = """(transfer_fee * if(transfer_date >= '2024-07-01', 7, 1))::DECIMAL(18, 2)
                AS transfer_fee"""
    perturbed_predictions = to_sorted_pandas(
        predict_transfer_fee(
            spark,
            copy_with_replacements(data_dir, tmp_path, raw_transfers=inflated_fee_expr),
        ),
        *sort_columns,
    )
    assert np.allclose(
        perturbed_predictions.predicted_fee, predictions.predicted_fee, rtol=1e-9
    )


def test_game_outcome_model_beats_baseline_without_leakage(
    spark, data_dir, target, tmp_path
):
    predictions = to_sorted_pandas(
        predict_game_outcome(spark, data_dir, target), "game_id"
    )
    games = query(
        data_dir,
        """SELECT season,
                  ['away', 'draw', 'home'][2 + sign(home_club_goals - away_club_goals)] AS outcome
           FROM raw_games WHERE season + home_club_goals + away_club_goals IS NOT NULL
           ORDER BY game_id""",
    )
    assert predictions.outcome.tolist() == games[games.season >= 2025].outcome.tolist()
    probabilities = predictions[["p_home", "p_draw", "p_away"]]
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    model_log_loss = -np.mean(
        [np.log(row[f"p_{row.outcome}"]) for _, row in predictions.iterrows()]
    )
    class_priors = games[games.season < 2025].outcome.value_counts(normalize=True)
    baseline_log_loss = -np.log(class_priors[predictions.outcome]).mean()
    assert model_log_loss < 0.97 * baseline_log_loss
    assert_reported_metrics(
        spark, target, len(predictions), model_log_loss, baseline_log_loss
    )

    inflated_goals_expr = (
        "home_club_goals + if(season >= 2025, 9, 0) AS home_club_goals"
    )
    perturbed_predictions = to_sorted_pandas(
        predict_game_outcome(
            spark,
            copy_with_replacements(data_dir, tmp_path, raw_games=inflated_goals_expr),
        ),
        "game_id",
    )
    assert np.allclose(
        perturbed_predictions[probabilities.columns], probabilities, rtol=1e-9
    )


def test_position_model_beats_baseline_without_leakage(
    spark, data_dir, target, tmp_path
):
    predictions = to_sorted_pandas(
        impute_player_position(spark, data_dir, target), "player_id"
    )
    eligible_players = query(
        data_dir,
        """SELECT player_id FROM {{current_appearances}} JOIN raw_players USING (player_id)
           GROUP BY ALL HAVING sum(minutes_played) >= 450 ORDER BY ALL""",
    )
    assert predictions.player_id.tolist() == eligible_players.player_id.tolist()
    assert ((predictions.split == "impute") == predictions.known_position.isna()).all()
    held_out = predictions[predictions.split == "test"]
    model_accuracy = (held_out.known_position == held_out.predicted_position).mean()
    baseline_accuracy = held_out.known_position.value_counts(normalize=True).max()
    assert model_accuracy > baseline_accuracy + 0.35
    assert_reported_metrics(
        spark, target, len(held_out), model_accuracy, baseline_accuracy
    )

    relabel_expr = (
        "if(player_id % 5 = 0, 'Attack', position) AS position, 'x' AS sub_position"
    )
    perturbed_predictions_df = impute_player_position(
        spark, copy_with_replacements(data_dir, tmp_path, raw_players=relabel_expr)
    )
    assert to_sorted_pandas(
        perturbed_predictions_df, "player_id"
    ).predicted_position.equals(predictions.predicted_position)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("predict_market_value", "predicted_value"),
        ("predict_transfer_fee", "predicted_fee"),
        ("predict_game_outcome", "p_draw"),
    ],
)
def test_edge_case_rows_get_positive_finite_predictions(spark, odd_dir, name, column):
    predictions = JOBS[name](spark, odd_dir).toPandas()[column]
    assert (
        len(predictions) and (predictions > 0).all() and np.isfinite(predictions).all()
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if "scouting" in job.__module__]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
