"""Model training and evaluation. Features are SQL expressions, with nulls imputed as 0."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import local_frame, named_exprs
from touchline.storage.scratch import Scratch, new_scratch_path
from touchline.storage.table import materialize_table

# Shrink coefficients towards 0 with a prior worth this many examples, to stabilise small samples.
PRIOR_EXAMPLES = 2.0

log = logging.getLogger(__name__)


def clamp(sql: str, low: float, high: float) -> str:
    """Return SQL that clamps an expression to [`low`, `high`], preserving nulls."""
    return f"nvl2({sql}, greatest(least({sql}, {high}), {low}), NULL)"


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(double({sql}), 0)") for sql in features]


def _regularisation_strength(num_examples: int) -> float:
    return max(PRIOR_EXAMPLES / num_examples, 0.001)


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a ridge regression in one pass and return its prediction column, or 0 for empty input."""
    feature_columns = _feature_columns(features)
    with Scratch(train_df.sparkSession) as scratch:
        prepared_df = scratch.materialize(
            train_df.select(
                F.array(*feature_columns).alias("x"), *named_exprs(label=label)
            )
        )
        num_examples = prepared_df.count()
        if not num_examples:
            return F.lit(0.0)
        regression = LinearRegression(
            solver="normal", regParam=_regularisation_strength(num_examples)
        )
        model = regression.fit(prepared_df.withColumn("features", array_to_vector("x")))
    terms = (
        float(weight) * column
        for weight, column in zip(model.coefficients, feature_columns)
    )
    return sum(terms, F.lit(model.intercept))


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str, classes: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds a `chances` probability array.

    One all-zero pseudo-example per class acts as a prior, so no class gets zero probability.
    """
    spark = train_df.sparkSession
    feature_array = F.array(*_feature_columns(features))
    label_index = (F.array_position(F.lit(list(classes)), F.col(label)) - 1).alias(
        "label"
    )
    prior_df = local_frame(
        spark,
        [([0.0] * len(features), index, 1) for index in range(len(classes))],
        "x array<double>, label bigint, count bigint",
    )
    with Scratch(spark) as scratch:
        weighted_df = scratch.materialize(
            train_df.groupBy(feature_array.alias("x"), label_index)
            .count()
            .union(prior_df)
        )
        reg_param = _regularisation_strength(weighted_df.agg(F.sum("count")).first()[0])
        regression = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
        model = regression.fit(weighted_df.withColumn("features", array_to_vector("x")))

    def predict_proba(df: DataFrame) -> DataFrame:
        scored_df = model.transform(
            df.withColumn("features", array_to_vector(feature_array))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )

    return predict_proba


def publish(
    predictions: DataFrame,
    target: str | None,
    metric_name: str,
    *,
    rows: str,
    model: str,
    baseline: str,
) -> DataFrame:
    """Write the `predictions` and `evaluation` tables under `target` and return the predictions.

    `rows`, `model` and `baseline` are SQL aggregates for the test row count, the model's score and
    a naive baseline's score. `metric_name` labels the evaluation metric.
    """
    target = target or new_scratch_path(predictions.sparkSession)
    saved_predictions = materialize_table(
        predictions, f"{target}/predictions", "The latest predictions."
    )
    scores = saved_predictions.agg(
        F.lit(metric_name).alias("measure"),
        *named_exprs(test_rows=rows, model=model, baseline=baseline),
    )
    evaluation = materialize_table(
        scores, f"{target}/evaluation", "The model on held-out rows."
    )
    log.info("%s on %s test rows: model %s, baseline %s", *evaluation.first())
    return saved_predictions
