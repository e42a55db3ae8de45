"""Jobs that run the LLM operators on a directory's `documents`, `labels` and `embeddings` tables.

Each job returns a compact summary of its operator's output: counts, scores and checksums instead of
the raw token ids and spans.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, divergence, packing, secret_scan
from touchline.llm.labelled import is_held_out
from touchline.llm.line_quality import MIN_QUALITY, LineQualityModel
from touchline.llm.lm_scoring import LanguageModel
from touchline.llm.near_duplicates import NearDuplicateDetector
from touchline.llm.pivot_search import PivotIndex, quantise
from touchline.llm.token_store import TokenStore
from touchline.llm.tokenizing import vocabulary_path
from touchline.llm.toxicity import MIN_TOXICITY, ToxicityModel
from touchline.storage.scratch import new_scratch_path

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
# Number of folds the documents are split into; one fold is held out from training.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repository_and_owner() -> tuple[Column, Column]:
    """Return columns for the repository (`source`) and its owner (the part before any slash)."""
    return F.col("source"), F.substring_index("source", "/", 1)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, then decode the token ids.

    Returns doc_id, n_tokens, ids_sha256 (of the comma-separated decimal ids) and decoded_sha256.
    """
    ranks_path = vocabulary_path(BPE_RANKS, tokenizer_dir)
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), ranks_path), 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for repetition and divergence from its language's typical distribution.

    Returns doc_id and the columns that `divergence.apply_rules` adds.
    """
    return divergence.apply_rules(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into sequences of 2048 word-level ids; return pieces with `ids` and checksums."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.explode_pieces(packing.pack(docs, tokenizer_path, PACKING_END_ID))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and report the position of each piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials and classify them as live or widely copied examples.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of those three kinds),
    spans (all findings, as comma-separated kind:start:end), n_live and n_examples.
    """

    def count_findings(field: str, value: str) -> Column:
        return F.size(F.filter("findings", lambda x: x[field] == value)).cast("bigint")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, *repository_and_owner()).select(
        "doc_id",
        *(
            count_findings("kind", kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(F.filter("findings", lambda x: x.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live").alias("n_live"),
        count_findings("verdict", "example").alias("n_examples"),
    )


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a Parquet token store and read them back.

    Returns doc_id, start (global token offset), n_tokens and ids_crc32 from the stored files.
    """

    @F.arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists
        ]
        return pa.array(checksums, pa.int64())

    store = TokenStore(spark, target or new_scratch_path(spark)).write(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(~is_held_out(CLASSIFIER_FOLDS))


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document.

    Returns doc_id, held_out, score and predicted (1 if score >= `threshold`).
    """
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir))
    return _select_predictions(model.score(docs.select("doc_id", "text")), threshold)


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Fit a line quality model on the training labels and score every document.

    Returns doc_id, held_out, score and predicted (1 if score >= `threshold`).
    """
    docs = read_table(spark, data_dir, "documents")
    model = LineQualityModel.fit(docs, training_labels(spark, data_dir))
    return _select_predictions(model.score(docs.select("doc_id", "text")), threshold)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the training split and score every document.

    Returns doc_id, held_out and the scores from `LanguageModel.score`.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = LanguageModel.fit(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents that share at least 75% of their five-word shingles.

    Returns doc_id, n_shingles, component_id (the cluster's smallest id) and kept.
    """
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run an exact top-`k` inner product search for each vector id divisible by `query_every`.

    Components are quantised in steps of 1/1024. Returns query_id, rank, vec_id and score.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PivotIndex.build(embeddings, F.col("vec_id"), quantise(F.col("embedding")))
    return index.search(index.vectors.where(F.col("vec_id") % query_every == 0), k)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
