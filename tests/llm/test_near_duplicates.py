from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    lowercase_tokens,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from touchline.llm.chosen_path import ChosenPathForest
from touchline.llm.exact_links import ExactSimilarityJoin
from touchline.llm.near_duplicates import NearDuplicateDetector
from touchline.llm.shingles import ShingleSets
from touchline.storage.scratch import Scratch


def shingles(text: str | None) -> set[tuple]:
    words = lowercase_tokens(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 4 * intersection_size >= 3 * union_size
            and b not in clusters[a]
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build rows with duplicates, a transitive chain, a partly linked cluster and boilerplate."""
    rng = Random(4)
    original = generate_prose(1, 150)
    boilerplate = generate_prose(2, 60)
    distant_variants = [apply_random_edits(original, 6, rng) for _ in range(8)]
    texts = [
        *[original] * 30,
        original.upper().replace(" ", " \t"),
        *(apply_random_edits(original, 1 + i % 5, rng) for i in range(120)),
        *distant_variants,
        *(apply_random_edits(text, 1, rng) for text in distant_variants),
        *(numbered_words("chain", 10 * i, 10 * i + 100) for i in range(30)),
        *(f"{boilerplate} {generate_prose(i, i % 150)}" for i in range(1000, 1200)),
        generate_prose(3, 20_000),
        apply_random_edits(generate_prose(3, 20_000), 100, rng),
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100), (None, original)]


def test_shingle_sets_and_intersections_match_reference():
    texts = [*EDGE_CASE_TEXTS[1:], "a b", "A  b", "a b c d e", "a " * 9]
    texts += [generate_prose(1, size) for size in (50, 80, 120)]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    expected_sets = list(map(shingles, texts))
    intersection_sizes = shingle_sets.intersections()
    fingerprints = shingle_sets.fingerprints()
    assert shingle_sets.sizes.tolist() == list(map(len, expected_sets))
    for a, b in combinations(range(len(texts)), 2):
        assert intersection_sizes[a, b] == len(expected_sets[a] & expected_sets[b])
        assert (fingerprints[a] == fingerprints[b]) == (
            expected_sets[a] == expected_sets[b]
        )


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        numbered_words(f"p{pair}_", start, start + 74)
        for pair in range(200)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).minwise_tokens(192)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.01)
    assert match_rates.std() == pytest.approx((0.75 * 0.25 / 192) ** 0.5, rel=0.2)


def test_higher_recall_requires_more_trees():
    assert [
        ChosenPathForest(recall=recall).trees for recall in (0.9, 0.99, 0.9999)
    ] == [4, 8, 16]


@pytest.mark.parametrize(
    "operator",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(ChosenPathForest(leaf_size=16), block_rows=24),
    ],
)
def test_clusters_match_brute_force(spark, operator):
    rows = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        documents(spark, rows), "member group node keeper kept row_hash sketch"
    )
    assert Counter(
        collect_sorted_rows(operator.classes(docs))
    ) == brute_force_duplicates(rows)


def test_large_group_outliers_probe_only_blocks_with_candidate_matches(
    spark, monkeypatch
):
    probe_counts = []
    original_method = ExactSimilarityJoin._guests

    def count_probes(similarity_join, blocks_df):
        probe_counts.append(
            (probes_df := original_method(similarity_join, blocks_df)).count()
        )
        return probes_df

    monkeypatch.setattr(ExactSimilarityJoin, "_guests", count_probes)
    # 100 pairs, each too dissimilar to match the 200 near-duplicates or any other pair.
    shared_text = numbered_words("w", 0, 100)
    texts = [f"{shared_text} {i}" for i in range(200)]
    texts += [
        f"{shared_text} {numbered_words(f'own{i // 2}_', 0, 40 + i % 2)}"
        for i in range(200)
    ]
    members_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id member", "0L group", "text"
    )
    with Scratch(spark) as scratch:
        components_df = ExactSimilarityJoin(
            Fraction(3, 4), 5, 40, 10**9, scratch
        ).components(members_df)
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (2,)
    ] * 100 + [(200,)]
    assert probe_counts[0] <= 200


def test_links_pairs_at_threshold_but_not_below(spark):
    word_ranges = {
        "at": [(0, 74), (10, 84)],
        "below": [(0, 74), (10, 85)],
        "tiny": [(0, 7), (0, 8)],
    }
    texts = [
        numbered_words(f"{kind}{i}_", *bounds)
        for i in range(150)
        for kind in word_ranges
        for bounds in word_ranges[kind]
    ]
    duplicates_df = (
        NearDuplicateDetector()
        .classes(documents(spark, enumerate(texts)))
        .where("NOT kept")
    )
    assert collect_sorted_rows(duplicates_df, "doc_id") == [
        (i,) for i in range(len(texts)) if i % 6 in (1, 5)
    ]


def test_drop_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_prose(1)
    other_text = generate_prose(2)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (None, text),
        (5, other_text),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (7, None)]), "stays row_hash"
    )
    deduplicated_df = NearDuplicateDetector().drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[0], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert not NearDuplicateDetector().classes(documents(spark, [])).collect()
