import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_tokens,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from touchline.llm import lm_scoring
from touchline.llm.context_mixing import ContextConfig, untrained_mixer
from touchline.llm.lm_scoring import LanguageModel

CONTEXTS = ContextConfig(table_bits=18)
TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_prose(i, 300)) for i in range(100, 200)),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS), CONTEXTS, frequent_words=200
    )


def test_unigram_baseline_matches_reference_implementation(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*lowercase_tokens(text), None]
    )
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_prose(1, 40_000)),
        (51, "NAÏVE école unseen"),
    ]
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, text in rows
        for tokens in [[*lowercase_tokens(text), None]]
    ]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows), "score word row count others")
    )
    assert len(model.unigrams.frequent) and not model.unigrams.rare.isEmpty()
    assert_same_rows(collect_sorted_rows(scored_df, *scored_df.columns[:5]), expected)
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scored_df.collect()
    )


def test_continuation_probabilities_sum_to_one(model):
    texts = [
        b"the sh",
        *(b"the sh" + bytes(suffix) for suffix in product(range(256), repeat=2)),
    ]
    prefix_bits, *extended_bits = model.predictor.bits(pa.array(texts))
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(1)


def test_bits_per_byte_is_low_in_domain_and_lower_with_trained_mixer(spark, model):
    text = " ".join(lowercase_tokens(generate_prose(2, 2000)))
    scored_df = model.score(documents(spark, [(1, text), (2, text[::-1])]))
    (_, in_domain_bpb), (_, reversed_bpb) = collect_sorted_rows(
        scored_df, "doc_id", "bits_per_byte"
    )
    averaging_predictor = model.predictor._replace(mixer=untrained_mixer(CONTEXTS))
    assert (
        in_domain_bpb
        < averaging_predictor.bits(pa.array([text]))[0] / len(text)
        < 3
        < reversed_bpb
    )


def test_bit_cost_is_independent_of_batching(model):
    texts = ["ab", "", "the sha tre", generate_prose(3)]
    unbatched_bits = [model.predictor.bits(pa.array([text]))[0] for text in texts]
    assert model.predictor.bits(pa.array(texts)) == pytest.approx(unbatched_bits)


def test_bit_counts_are_independent_of_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASKS_PER_SUM", 2)
    repartitioned_model = LanguageModel.fit(
        documents(spark, TRAINING_ROWS, partitions=5), CONTEXTS
    )
    assert np.array_equal(repartitioned_model.predictor.odds, model.predictor.odds)


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    empty_docs = documents(spark, [])
    model = LanguageModel.fit(empty_docs, CONTEXTS)
    expected = (1, 2, 0, 0, 0.0, -24 * math.log10(2), 8.0)
    assert_same_rows(
        collect_sorted_rows(model.score(documents(spark, [(1, " ab ")]))), [expected]
    )
    assert not model.score(empty_docs).collect()
