"""Text scoring with a context-mixing language model and a unigram baseline.

Both models treat a text as its ASCII-lowercased words followed by an end token. Each task trains
the context mixer online on its own partition; bit counts are then summed and mixers averaged across
tasks. The unigram vocabulary grows with the corpus, so it is kept in a DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm import arrays, context_mixing
from touchline.llm.columns import sanitise_text
from touchline.llm.context_mixing import ContextConfig, OnlineTrainer, Mixer, Predictor
from touchline.llm.workers import (
    Columns,
    map_partitions,
    text_batches,
    with_text_columns,
)
from touchline.storage.scratch import materialize

# Counts are shuffled in blocks of BLOCK_SIZE values and pre-aggregated per TASKS_PER_SUM tasks.
BLOCK_SIZE = 1 << 18
TASKS_PER_SUM = 256
MIXER_BLOCK = -1
# Mixer weights are summed as fixed-point integers in this unit, so the sum is order-independent.
WEIGHT_UNIT = 2.0**-16
# Number of word counts a task buffers before aggregating and flushing them.
WORDS_PER_FLUSH = 2_000_000
MAX_FREQUENT_WORD_BYTES = 32


@dataclass(frozen=True)
class UnigramCounts:
    """Exact word counts, with `frequent` words in memory and `rare` words in a DataFrame.

    Both have `word` and `count` columns. Totals include the end token, which occurs once per text.
    """

    frequent: pa.Table
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A context-mixing predictor and unigram counts fitted on a training corpus."""

    predictor: Predictor
    unigrams: UnigramCounts

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        contexts: ContextConfig = ContextConfig(),
        frequent_words: int = 500_000,
        text_col: str = "text",
    ) -> "LanguageModel":
        """Fit on the full text of every row, including duplicates. Null texts are treated as empty.

        Up to `frequent_words` counts are broadcast and the rest joined; this does not affect scores.
        Bit counts are independent of partitioning, but the averaged mixer varies slightly with it.
        With no training data, every byte costs eight bits.
        """
        texts = docs.select(sanitise_text(text_col).alias("text"))
        return cls(
            _fit_predictor(texts, contexts), _count_unigrams(texts, frequent_words)
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Compute one row of scores per input row.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
        `base_score` (add-one smoothed unigram log10 probability), `score` (context mixer log10
        probability) and `bits_per_byte`. A null or empty text is scored as just the end token. Rows
        with null or duplicate ids are scored normally, and other columns are ignored.
        """
        unigrams = self.unigrams
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.predictor, unigrams.frequent)
        )

        def score_texts(texts: pa.Array) -> Columns:
            predictor, frequent = broadcast_model.value
            words, offsets = _tokenize(texts)
            normalised_texts = _join_words(words, offsets)
            vocab_indices = pc.index_in(words, frequent["word"])
            counts = frequent["count"].take(vocab_indices).fill_null(0).to_numpy()
            unmatched = counts == 0
            return {
                "bits": predictor.bits(normalised_texts),
                "n_bytes": pc.binary_length(normalised_texts),
                "n_tokens": np.diff(offsets) + 1,
                "logs": arrays.sum_by_item(np.log10(counts + 1), offsets),
                "others": arrays.to_list_array(
                    words.filter(unmatched),
                    arrays.lengths_to_offsets(unmatched)[offsets],
                ),
            }

        schema = "bits double, n_bytes bigint, n_tokens bigint, logs double, others array<string>"
        texts = docs.select(
            F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
        )
        scored = with_text_columns(texts, "text", score_texts, schema).drop("text")
        scored = materialize(
            scored.select(
                "*",
                *named_exprs(
                    row="monotonically_increasing_id()", n_others="size(others)"
                ),
            )
        )
        rare_word_stats = (
            scored.select("row", F.explode("others").alias("word"))
            .join(unigrams.rare, "word")
            .groupBy("row")
            .agg(*named_exprs(n_rare="count(*)", rare_logs="sum(log10(count + 1))"))
        )
        log_count_sum = F.expr("logs + nvl(rare_logs, 0)") + math.log10(
            unigrams.n_texts + 1
        )
        log_normaliser = math.log10(unigrams.n_tokens + unigrams.n_distinct + 1)
        n_unknown = F.expr("n_others - nvl(n_rare, 0)") + int(unigrams.n_texts == 0)
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            F.lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
            (log_count_sum - F.col("n_tokens") * log_normaliser).alias("base_score"),
            (F.col("bits") * -math.log10(2)).alias("score"),
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return arrays.split_words(pc.ascii_lower(texts.cast(pa.string())))


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build the context mixer's input: space-separated words with a trailing newline."""
    joined = pc.binary_join(arrays.to_list_array(words, offsets), " ")
    return pc.binary_join_element_wise(joined, "\n", "")


def _fit_predictor(texts: DataFrame, contexts: ContextConfig) -> Predictor:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = None
        for batch in text_batches(batches):
            trainer = trainer or OnlineTrainer(contexts)
            trainer.learn(_join_words(*_tokenize(batch["text"])))
        if trainer is None:
            return
        counts = trainer.counts.ravel()
        for block, start in enumerate(range(0, len(counts), BLOCK_SIZE)):
            yield _block_row(block, counts[start : start + BLOCK_SIZE])
        quantised = np.rint(
            np.concatenate([param.ravel() for param in trainer.mixer]) / WEIGHT_UNIT
        )
        kilobytes = -(-trainer.seen_bytes // 1024)
        yield _block_row(
            MIXER_BLOCK, np.append(quantised.astype(np.int64), 1) * kilobytes
        )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _block_row(block, total) for block, total in _sum_blocks(batches).items()
        )

    schema = "block int, size int, numbers binary"
    task_group = F.floor(F.spark_partition_id() / TASKS_PER_SUM)
    blocks = map_partitions(texts, train_partition, schema).withColumn(
        "group", task_group
    )
    for keys in (["block", "group"], ["block"]):
        blocks = map_partitions(blocks.repartition(*keys), aggregate_blocks, schema)
    totals = _sum_blocks(blocks.toArrow().to_batches())

    mixer, counts = context_mixing.untrained_mixer(contexts), np.zeros(
        2 * contexts.slots
    )
    if totals:
        weighted_sums = totals.pop(MIXER_BLOCK)
        mean = (weighted_sums[:-1] / weighted_sums[-1] * WEIGHT_UNIT).astype(np.float32)
        weights, shifts = np.split(mean, [mixer.weights.size])
        mixer = Mixer(weights.reshape(mixer.weights.shape), shifts)
        counts = np.concatenate([totals[block] for block in sorted(totals)])
    counts = counts.astype(np.float32).reshape(-1, 2)
    log_odds = context_mixing.log_odds(counts)
    levels = context_mixing.levels(counts)
    return Predictor(contexts, log_odds, levels, mixer)


def _block_row(block: int, numbers: np.ndarray) -> Columns:
    values = numbers.astype(np.int64)
    compressed = pa.compress(values, "zstd", asbytes=True)
    return {"block": [block], "size": [values.nbytes], "numbers": [compressed]}


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        values = np.frombuffer(
            pa.decompress(row["numbers"], row["size"], "zstd"), np.int64
        )
        sums[row["block"]] = sums.get(row["block"], 0) + values
    return sums


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts for a partition, flushing periodically to bound memory use."""

    def merge_counts(batch_counts: list[pa.Array]) -> Columns:
        combined = pa.concat_arrays(batch_counts)
        encoded = combined.field("values").dictionary_encode()
        sums = np.bincount(
            encoded.indices.to_numpy(), combined.field("counts").to_numpy()
        )
        return {"word": encoded.dictionary, "count": sums.astype(np.int64)}

    batch_counts = []
    for batch in text_batches(batches):
        batch_counts.append(_tokenize(batch["text"])[0].value_counts())
        if sum(map(len, batch_counts)) > WORDS_PER_FLUSH:
            yield merge_counts(batch_counts)
            batch_counts = []
    if batch_counts:
        yield merge_counts(batch_counts)


def _count_unigrams(texts: DataFrame, frequent_words: int) -> UnigramCounts:
    partial_counts = map_partitions(texts, _count_words, "word string, count bigint")
    counts = materialize(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(*named_exprs(count="sum(count)"))
    )
    # Select the most frequent words in whole log-frequency tiers to avoid sorting the vocabulary.
    tier = F.floor(4 * F.log2("count"))
    tiers = counts.groupBy(tier.alias("tier")).agg(
        *named_exprs(words="count(*)", tokens="sum(count)")
    )
    n_words, n_tokens, min_tier = 0, 0, math.inf
    for row in sorted(tiers.collect(), reverse=True):
        n_words = n_words + row.words
        n_tokens = n_tokens + row.tokens
        min_tier = row.tier if n_words <= frequent_words else min_tier
    is_frequent = (tier >= min_tier) & (
        F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    )
    n_texts = texts.count()
    return UnigramCounts(
        frequent=counts.where(is_frequent).toArrow().combine_chunks(),
        rare=counts.where(~is_frequent),
        n_texts=n_texts,
        n_tokens=n_tokens + n_texts,
        n_distinct=n_words + (n_texts > 0),
    )
