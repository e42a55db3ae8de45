"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All
stages except the last preserve the input schema. Null and empty texts are dropped in the first
stage, and duplicate rows in the third. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import jobs
from touchline.llm.divergence import drop_divergent
from touchline.llm.line_quality import LineQualityModel
from touchline.llm.near_duplicates import NearDuplicateDetector
from touchline.llm.secret_scan import redact_secrets
from touchline.storage.scratch import Scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a line quality model on the labels in `sf_dir` and drop low-scoring documents."""
    return LineQualityModel.fit(docs, jobs.training_labels(spark, sf_dir)).drop_poor(
        docs
    )


def drop_unusual_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are very short, repetitive, or outliers for their language."""
    return drop_divergent(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return NearDuplicateDetector().drop_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update `n_chars` on affected rows."""
    return redact_secrets(docs, *jobs.repository_and_owner(), length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents. Return one row per piece with its sequence, offset and ids."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("quality_rules", drop_unusual_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs
