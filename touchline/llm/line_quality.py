"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import arrays
from touchline.llm.columns import temp_column_name
from touchline.llm.crf import MAX_SCORE, LinearChainCRF, fit_crf
from touchline.llm.labelled import labelled_sample
from touchline.llm.workers import Columns, with_text_columns
from touchline.storage.scratch import Scratch

# Each class yields one feature, based on the fraction of a line's bytes that belong to it.
BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&@^~",
    b"|<>=_/\\[]{}",
    bytes(range(0x80, 0x100)),
)
SENTENCE_ENDS = b".!?\"'"
SHORT_WORD_BYTES = 3
# Word count at which a line's features get half the weight of a very long line's.
HALF_CONFIDENCE_WORDS = 4
MIN_QUALITY = 0.7


class LineFeatures(NamedTuple):
    """Features and lengths of non-blank lines, with the offset of each text's first line."""

    features: np.ndarray
    n_words: np.ndarray
    n_chars: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF, with the centre and scale used to standardise its line features."""

    chain: LinearChainCRF
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 4_000,
        max_lines: int = 200_000,
        penalty: float = 10.0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "LineQualityModel":
        """Fit on up to `max_examples` whole labelled documents, capped at `max_lines` total lines.

        Lines inherit their document's label (1 is good). Documents are concatenated in random pairs
        so that the CRF also sees transitions between labels. With no bad examples the model
        predicts every line as good; with only bad examples it predicts every line as bad.
        """

        def extract_features(texts: pa.Array) -> Columns:
            lines = extract_line_features(texts)
            n_dims = lines.features.shape[1]
            return {
                "features": arrays.to_list_array(
                    lines.features.ravel(), lines.offsets * n_dims
                ),
                "n_words": arrays.to_list_array(lines.n_words, lines.offsets),
            }

        sample = labelled_sample(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        schema = "features array<double>, n_words array<bigint>"
        with Scratch(docs.sparkSession) as scratch:
            sample = scratch.materialize(
                with_text_columns(sample, "text", extract_features, schema).drop("text")
            )
            cumulative_lines = (
                F.sum(F.size("n_words")).over(Window.orderBy("draw")).alias("lines")
            )
            selected = sample.select("draw", cumulative_lines).where(
                F.col("lines") <= max_lines
            )
            examples = (
                sample.join(F.broadcast(selected), "draw", "semi")
                .toArrow()
                .sort_by("draw")
            )

        n_dims = extract_line_features(pa.array([], pa.string())).features.shape[1]
        raw_features = (
            pc.list_flatten(examples["features"]).to_numpy().reshape(-1, n_dims)
        )
        n_words, offsets = arrays.flatten_lists(examples["n_words"].combine_chunks())
        line_labels = np.repeat(examples["label"].to_numpy(), np.diff(offsets))
        if line_labels.all() or not line_labels.any():
            weights = np.append(
                np.zeros(3 * n_dims + 3), MAX_SCORE if line_labels.all() else -MAX_SCORE
            )
            return cls(
                LinearChainCRF(weights, np.zeros((2, 2))),
                np.zeros(n_dims),
                np.ones(n_dims),
            )

        centre = raw_features.mean(axis=0)
        scale = np.maximum(raw_features.std(axis=0), 0.02)
        pair_offsets = np.append(offsets[:-1:2], offsets[-1])
        features = _with_neighbour_features(
            (raw_features - centre) / scale, n_words.to_numpy(), pair_offsets
        )
        return cls(fit_crf(features, line_labels, pair_offsets, penalty), centre, scale)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `line_scores` (each line's probability of being good) and a document-level `score`.

        `score` is the length-weighted mean over non-blank lines, or 0 for null, empty or whitespace
        text. Duplicate rows get the same score. Existing columns with these names are replaced.
        """
        schema = "score double, line_scores array<double>"
        return with_text_columns(docs, text_col, self.score_texts, schema)

    def drop_poor(
        self, docs: DataFrame, min_quality: float = MIN_QUALITY, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `min_quality`, with their columns unchanged."""
        score_col = temp_column_name()
        scored = with_text_columns(
            docs,
            text_col,
            lambda texts: {score_col: self.score_texts(texts)["score"]},
            f"{score_col} double",
        )
        return scored.where(F.col(score_col) >= min_quality).drop(score_col)

    def score_texts(self, texts: pa.Array) -> Columns:
        """Compute the `score` and `line_scores` columns for one batch."""
        lines = extract_line_features(texts)
        standardised = (lines.features - self.centre) / self.scale
        features = _with_neighbour_features(standardised, lines.n_words, lines.offsets)
        line_scores = self.chain.posterior(features, lines.offsets).marginals
        weighted_sums = arrays.sum_by_item(line_scores * lines.n_chars, lines.offsets)
        total_chars = arrays.sum_by_item(lines.n_chars, lines.offsets)
        return {
            "score": np.minimum(weighted_sums / np.maximum(total_chars, 1), 1),
            "line_scores": arrays.to_list_array(line_scores, lines.offsets),
        }


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract topic-independent line features: byte class ratios, word lengths and repetition."""
    raw_lines, raw_offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    raw_lines = pc.ascii_trim_whitespace(raw_lines)
    non_blank = pc.binary_length(raw_lines).to_numpy() > 0
    lines = raw_lines.filter(pa.array(non_blank))
    offsets = arrays.lengths_to_offsets(non_blank)[raw_offsets]

    data, byte_offsets = arrays.to_byte_buffers(lines)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = class_lookup[data]
    positions = np.flatnonzero(class_ids)
    bins = (
        (byte_offsets.searchsorted(positions, "right") - 1) * len(BYTE_CLASSES)
        + class_ids[positions]
        - 1
    )
    class_counts = np.bincount(bins, minlength=len(lines) * len(BYTE_CLASSES))
    class_ratios = (
        class_counts.reshape(-1, len(BYTE_CLASSES)) / np.diff(byte_offsets)[:, None]
    )

    words, word_offsets = arrays.split_words(lines)
    n_words = np.diff(word_offsets)
    word_bytes = pc.binary_length(words).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_keys = (arrays.parent_indices(word_offsets) << 32) | word_ids
    n_distinct = np.bincount(
        arrays.distinct_counts(word_keys)[0] >> 32, minlength=len(lines)
    )
    line_keys = (
        arrays.parent_indices(offsets) << 32
    ) | lines.dictionary_encode().indices.to_numpy()
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return arrays.sum_by_item(values, word_offsets) / n_words

    features = np.column_stack(
        (
            np.sqrt(class_ratios),
            np.log(n_words),
            np.log(average_by_line(word_bytes)),
            average_by_line(word_bytes <= SHORT_WORD_BYTES),
            average_by_line(np.diff(word_keys, prepend=-1) == 0),
            n_distinct / n_words,
            line_counts[inverse] > 1,
            class_ids[byte_offsets[:-1]] == 1,
            np.isin(data[byte_offsets[1:] - 1], list(SENTENCE_ENDS)),
        )
    )
    return LineFeatures(features, n_words, pc.utf8_length(lines).to_numpy(), offsets)


def _with_neighbour_features(
    features: np.ndarray, n_words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Append the adjacent lines' features, first/last line flags, confidence and a bias term.

    Features are weighted by confidence, so short lines depend more on their neighbours.
    """
    confidence = (n_words / (n_words + HALF_CONFIDENCE_WORDS))[:, None]
    features = features * confidence
    has_previous = arrays.positions_within_items(offsets)[:, None] > 0
    previous_features = np.roll(features, 1, axis=0) * has_previous
    next_features = np.roll(features * has_previous, -1, axis=0)
    boundary_flags = ~has_previous, np.roll(~has_previous, -1)
    return np.hstack(
        (
            features,
            previous_features,
            next_features,
            *boundary_flags,
            confidence,
            np.ones_like(confidence),
        )
    )
