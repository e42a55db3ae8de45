"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm.arrays import to_list_array
from touchline.llm.columns import temp_column_name
from touchline.llm.labelled import labelled_sample
from touchline.llm.toxic_features import Lexicon, count_terms, dense_features
from touchline.llm.workers import (
    Columns,
    map_partitions,
    text_batches,
    with_text_columns,
)
from touchline.storage.scratch import Scratch

FOLDS = 4
CALIBRATION_FOLD = 0
MAX_USES_PER_TEXT = 4
# Weight of the uncalibrated probability, which breaks ties within an isotonic calibration step.
TIE_BREAK = 0.01
MIN_TOXICITY = 0.3
# Temporary columns for the Spark ML stages, named to avoid collisions with input columns.
_FEATURES, _MARGINS, _MARGIN, _CALIBRATED = (temp_column_name() for _ in range(4))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining a learned lexicon, boosted trees and isotonic calibration.

    If the sample lacks either class, no trees are trained and every text scores `base_rate`. If only
    the training or calibration split lacks a class, the score is the uncalibrated probability.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 10_000,
        max_terms: int = 5_000,
        n_trees: int = 20,
        max_depth: int = 2,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Train on at most `max_examples` labelled whole documents, where label 1 means toxic.

        Features use out-of-fold lexicons to avoid target leakage, so they behave as they will on
        unseen text. The trees are trained on all folds except the calibration fold.
        """
        sample = labelled_sample(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        with Scratch(docs.sparkSession) as scratch:
            sample = sample.withColumn("fold", F.col("draw") % FOLDS)
            sample = scratch.materialize(sample.sortWithinPartitions("fold", "label"))
            label_counts = sample.groupBy("fold", "label").count().collect()
            n_toxic = sum(row["count"] for row in label_counts if row.label)
            base_rate = n_toxic / max(1, sum(row["count"] for row in label_counts))
            calibration_labels = {
                row.label for row in label_counts if row.fold == CALIBRATION_FOLD
            }
            training_labels = {
                row.label for row in label_counts if row.fold != CALIBRATION_FOLD
            }
            if len(calibration_labels | training_labels) < 2:
                return cls(base_rate)

            *out_of_fold_lexicons, lexicon = learn_lexicons(sample, max_terms, scratch)
            examples = scratch.materialize(
                _build_training_examples(sample, out_of_fold_lexicons)
            )
            classifier = GBTClassifier(
                featuresCol=_FEATURES,
                predictionCol="",
                maxIter=n_trees,
                maxDepth=max_depth,
                seed=0,
            ).setParams(stepSize=0.3, minInstancesPerNode=2, maxBins=128)
            classifier.setRawPredictionCol(_MARGINS).setProbabilityCol("")
            if len(calibration_labels & training_labels) < 2:
                return cls(base_rate, lexicon, classifier.fit(examples))
            is_holdout = F.col("fold") == CALIBRATION_FOLD
            trees = classifier.fit(examples.where(~is_holdout))
            isotonic = IsotonicRegression(
                featuresCol=_MARGIN, predictionCol=_CALIBRATED
            )
            calibration = isotonic.fit(_with_margin(trees, examples.where(is_holdout)))
            return cls(base_rate, lexicon, trees, calibration)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that the whole text is toxic.

        Null text is scored as an empty string, whose features are all zero. Duplicate rows get the
        same score, and an existing `score` column is overwritten.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        lexicon, features_col = self.lexicon, _FEATURES

        def extract_features(texts: pa.Array) -> Columns:
            return {features_col: _matrix_to_list_array(dense_features(texts, lexicon))}

        features_df = with_text_columns(
            docs, text_col, extract_features, f"{features_col} array<double>"
        )
        scored = _with_margin(
            self.trees,
            features_df.withColumn(features_col, array_to_vector(features_col)),
        )
        score = 1 / (1 + F.exp(-2 * F.col(_MARGIN)))
        if self.calibration:
            scored = self.calibration.transform(scored)
            score = (1 - TIE_BREAK) * F.col(_CALIBRATED) + TIE_BREAK * score
        return scored.withColumn("score", score).drop(_MARGIN, _CALIBRATED)


def learn_lexicons(
    sample: DataFrame, max_terms: int, scratch: Scratch
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from the full sample.

    `sample` needs the columns `text`, `label` and `fold`. A term is selected if it appears in
    multiple toxic texts, occurs mostly in toxic texts, and remains significant after correcting
    for the number of terms tested. Its weight is the smoothed fraction of toxic occurrences.
    """

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fold, label, texts in _group_by_fold_and_label(batches):
            terms, term_freqs, doc_freqs = count_terms(texts, MAX_USES_PER_TEXT)
            yield {
                "term": terms,
                "fold": np.full(len(terms), fold),
                "toxic": term_freqs * label,
                "clean": term_freqs * (1 - label),
                "users": doc_freqs * label,
            }

    schema = "term string, fold int, toxic double, clean double, users bigint"
    term_counts = scratch.materialize(
        map_partitions(sample, count_partition_terms, schema)
    )
    prior, n_terms = term_counts.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(toxic + clean), 0) + 2)",
        "approx_count_distinct(term)",
    ).first()
    toxic_rate = (F.col("toxic") + prior) / (F.col("toxic") + F.col("clean") + 1)
    log_likelihood_ratio = F.col("toxic") * F.log(toxic_rate / prior)
    log_likelihood_ratio += F.col("clean") * F.log((1 - toxic_rate) / (1 - prior))
    rank_window = Window.partitionBy("left_out").orderBy(F.desc("evidence"), "term")
    candidate_terms = (
        term_counts.where("users > 0")
        .groupBy("term")
        .agg(*named_exprs(n="sum(users)"))
        .where("n > 1")
    )
    selected_terms = (
        term_counts.join(candidate_terms, "term", "semi")
        .withColumn("left_out", F.explode(F.lit(list(range(FOLDS + 1)))))
        .where("fold != left_out")
        .groupBy("term", "left_out")
        .agg(*named_exprs(toxic="sum(toxic)", clean="sum(clean)", users="sum(users)"))
        .withColumns({"weight": toxic_rate, "evidence": log_likelihood_ratio})
        .where(
            f"users > 1 AND weight > {(1 + prior) / 2} AND evidence > ln(1 + {n_terms})"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_terms)
    )
    lexicons = [{} for _ in range(FOLDS + 1)]
    for holdout_fold, term, weight in selected_terms.select(
        "left_out", "term", "weight"
    ).collect():
        lexicons[holdout_fold][term] = weight
    return lexicons


def _group_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    for batch in text_batches(batches):
        group_keys = pc.add(pc.multiply(batch["fold"], 2), batch["label"])
        for key in group_keys.unique().to_pylist():
            yield *divmod(key, 2), batch["text"].filter(pc.equal(group_keys, key))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _build_training_examples(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fold, label, texts in _group_by_fold_and_label(batches):
            yield {
                "fold": np.full(len(texts), fold),
                "label": np.full(len(texts), label),
                "features": _matrix_to_list_array(
                    dense_features(texts, out_of_fold_lexicons[fold])
                ),
            }

    # The sample is bounded and now has only a few numbers per row. A single sorted partition makes
    # each boosting pass one short task and keeps the trees independent of the input partitioning.
    return (
        map_partitions(
            sample, extract_features, "fold int, label int, features array<double>"
        )
        .repartition(1)
        .sortWithinPartitions("fold", "label", "features")
        .select("fold", "label", array_to_vector("features").alias(_FEATURES))
    )


def _with_margin(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    margin = vector_to_array(_MARGINS)[1]
    return (
        trees.transform(features_df)
        .withColumn(_MARGIN, margin)
        .drop(_FEATURES, _MARGINS)
    )
