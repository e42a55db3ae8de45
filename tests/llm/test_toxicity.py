"""Toxicity model tests. The abusive texts and the slur "zorg" are synthetic test data."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.llm.toxic_features import (
    FEATURES,
    PRIOR_WORDS,
    count_terms,
    dense_features,
)
from touchline.llm.toxicity import MIN_TOXICITY, ToxicityModel


def generate_text(seed: int) -> str:
    """Generate text. Every fourth seed adds abuse, alternating known insults and new slur forms."""
    slurs = [
        f"zorg{SYLLABLES[(seed + offset) % len(SYLLABLES)]}" for offset in range(3)
    ]
    toxic_words = [] if seed % 4 else slurs if seed % 8 else ["you", "stupid", "idiot"]
    return " ".join(
        [generate_prose(seed, 60), *toxic_words, generate_prose(seed + 10**6, 40)]
    )


def make_labels(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(spark, [(i, generate_text(i)) for i in range(400)])
    return ToxicityModel.fit(
        docs, make_labels(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    )


def test_dense_features_match_known_values():
    texts = [
        "YOU, 1d10t!",
        "moron a b c d e you",
        "Zorgba zorgba, zorgli zor",
        "",
        "Die Sonne",
    ]
    feature_rows = dense_features(pa.array(texts), {"zorg": 0.5})
    actual = [
        {
            name: round(
                value if name == "distinct_hits" else value * (n_words + PRIOR_WORDS), 9
            )
            for name, value in zip(FEATURES, row, strict=True)
            if value
        }
        for row, n_words in zip(feature_rows, (2, 7, 4, 0, 2))
    ]
    base_features = {"hits": 1, "insult": 1, "second_person": 1, "distinct_hits": 1}
    style_features = dict.fromkeys(
        "hits_near_you shouted emphatic obfuscated disguised_hits".split(), 1
    )
    learned_features = {
        "hits": 3,
        "learned": 1.5,
        "further_hits": 2,
        "distinct_hits": 2,
    }
    assert actual == [
        base_features | style_features,
        base_features,
        learned_features,
        {},
        {},
    ]


def test_counts_stem_once_per_distinct_word_in_text():
    terms, term_counts, doc_counts = count_terms(
        pa.array(["abcd abce abcf abcd", "Abc."]), max_per_text=2
    )
    counts_by_term = dict(zip(terms.to_pylist(), zip(term_counts, doc_counts)))
    assert (counts_by_term["abc"], counts_by_term["abc "], counts_by_term["abcd "]) == (
        (3, 2),
        (1, 1),
        (1, 1),
    )


def test_classifies_unseen_documents_using_known_and_learned_terms(spark, model):
    assert "zorg" in model.lexicon
    scored_df = model.score(
        documents(spark, [(i, generate_text(i)) for i in range(1000, 1100)])
    )
    flagged_df = scored_df.where(scored_df.score >= MIN_TOXICITY)
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (i,) for i in range(1000, 1100, 4)
    ]
    assert scored_df.selectExpr("avg(score)").first()[0] == pytest.approx(
        0.25, abs=0.03
    )


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, generate_prose(1, 50_000))]
    docs = with_conflicting_columns(
        documents(spark, rows), "score features label prediction rawPrediction"
    )
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    assert [0 <= row.score < MIN_TOXICITY for row in scored_df.collect()] == [
        True
    ] * len(rows)
    assert not model.score(documents(spark, [])).collect()


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 0), (2, None)], 0), ([(1, 1)], 1)]
)
def test_score_is_base_rate_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    model = ToxicityModel.fit(docs, make_labels(spark, known))
    assert collect_sorted_rows(model.score(docs), "score") == [(score,)] * 2


def test_two_examples_skip_calibration_but_produce_valid_scores(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    model = ToxicityModel.fit(docs, make_labels(spark, [(1, 1), (2, 0)]), n_trees=2)
    assert model.calibration is None
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
