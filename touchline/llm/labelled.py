"""Holdout splitting and sampling of labelled training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm.columns import sanitise_text

HELD_OUT_FOLD = 2


def is_held_out(n_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether a row's id hashes to the evaluation fold. Null ids are never held out."""
    fold = F.crc32(F.col(id_col).cast("string")) % n_folds
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to `max_examples` distinct rows of `text`, `label` and a pseudorandom key `draw`.

    Sampling is hash-based and independent of partitioning. Null ids and labels other than 0 or 1
    are ignored. Conflicting labels for the same id or text resolve to 1.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(*named_exprs(label="max(label)"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max(sanitise_text("text")).alias("text"))
        .groupBy("text")
        .agg(*named_exprs(label="max(label)"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    )
