from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
    whitespace_tokens,
)
from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.llm.crf import LinearChainCRF, fit_crf
from touchline.llm.labelled import labelled_sample
from touchline.llm.line_quality import LineQualityModel


def make_labels(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark) -> LineQualityModel:
    docs = documents(
        spark,
        [(i, generate_prose(i) if i % 4 else generate_junk(i)) for i in range(200)],
    )
    return LineQualityModel.fit(
        docs, make_labels(spark, [(i, int(i % 4 > 0)) for i in range(200)])
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 8, 11])
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(11, 3))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for scores in filter(len, np.split(crf.scores(features), offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(paths @ scores + transition_scores.sum(axis=1))
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_partition += np.log(weights.sum())
    posterior = crf.posterior(features, offsets)
    for actual, expected in zip(
        posterior, (marginals, transition_counts, log_partition)
    ):
        np.testing.assert_allclose(actual, expected)


def test_crf_learns_correlation_between_adjacent_labels():
    labels = np.repeat(np.random.default_rng(1).integers(0, 2, 100), 20)
    features = (labels - 0.5 + np.random.default_rng(2).normal(size=2000))[:, None]
    offsets = np.arange(0, 2001, 200)
    marginals = (
        fit_crf(features, labels, offsets, 1.0).posterior(features, offsets).marginals
    )
    assert (
        ((features[:, 0] > 0) == labels).mean()
        < 0.75
        < 0.9
        < ((marginals > 0.5) == labels).mean()
    )


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark,
        [
            (i, generate_prose(i) if i % 2 else generate_junk(i))
            for i in range(1000, 1060)
        ],
    )
    filtered_df = model.drop_poor(with_conflicting_columns(docs, "score"))
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (i, "mine") for i in range(1001, 1060, 2)
    ]


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    clean_line, junk_line = (
        text.replace("\n", " ")
        for text in (generate_prose(2001, 300), generate_junk(2002, 60))
    )
    row = model.score(documents(spark, [(1, f"{clean_line}\n\n{junk_line}")])).first()
    assert row.line_scores[0] > 0.5 > row.line_scores[1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(clean_line), len(junk_line)])
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, "Short line.\n" * 50_000)]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows), "score features")
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= bool(whitespace_tokens(row.text)) for row in scored_rows
    )
    assert not model.score(documents(spark, [])).collect()


@pytest.mark.parametrize(
    ("known", "score"), [([], 1), ([(1, 1), (2, None)], 1), ([(1, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(1, generate_prose(1)), (2, generate_junk(2))])
    scored_df = LineQualityModel.fit(docs, make_labels(spark, known)).score(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_labelled_sample_respects_limit_with_duplicate_ids(spark):
    docs = documents(
        spark, [(i % 20, f"text {i}") for i in range(200)] + [(None, "no id")]
    )
    labels = make_labels(spark, [(i % 20, i // 20) for i in range(60)] + [(None, 1)])
    assert (
        collect_sorted_rows(labelled_sample(docs, labels, "quality", 7), "label")
        == [(1,)] * 7
    )
