import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
    whitespace_tokens,
)
from tests.support import final_plan, collect_sorted_rows
from touchline.frames import local_frame
from touchline.llm import divergence

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [(i, generate_prose(i, 30 + 5 * i)) for i in range(100, 160)]


def reference_counts(text: str | None) -> tuple:
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(2)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=size)) for size in range(0, 400, 8)
    ]
    edge_cases = [
        "a " * 5,
        "a " * 6,
        "x\nx\r\nx\n \n \nx",
        "a b c d e " * 2 + generate_prose(1, 40),
    ]
    edge_cases.append(generate_prose(5, 30_000))
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts + edge_cases, 200)]
    result_df = divergence.apply_rules(
        with_conflicting_columns(documents(spark, rows), "kept n_words language")
    )
    actual = Counter(
        collect_sorted_rows(result_df, "doc_id", "language", *COUNT_COLUMNS)
    )
    assert actual == Counter(
        (doc_id, "mine", *reference_counts(text)) for doc_id, text in rows
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    df = local_frame(spark, pairs, "p array<int>, q array<int>")
    actual = df.select(
        divergence.jensen_shannon_distance(F.col("p"), F.col("q"))
    ).collect()
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [row[0] for row in actual] == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
        None,
    ]


def test_rejects_char_and_word_outliers_but_skips_short_texts(spark):
    no_function_words = " ".join(
        word for word in whitespace_tokens(generate_prose(7, 900)) if len(word) > 4
    )
    outliers = [
        generate_junk(0),
        generate_junk(1),
        no_function_words,
        "A B C D E F G H I J K",
    ]
    docs = documents(spark, [*CLEAN_ROWS, *enumerate(outliers)])
    result_df = divergence.apply_rules(docs)
    rejected = collect_sorted_rows(result_df.where("NOT kept"), "doc_id", "base_failed")
    assert rejected == [(0, False), (1, False), (2, False)]
    assert collect_sorted_rows(
        result_df.where("doc_id = 3"), "char_distance", "word_distance"
    ) == [(None, None)]

    filtered_df = divergence.drop_divergent(with_conflicting_columns(docs, "kept"))
    assert filtered_df.columns == [*docs.columns, "kept"]
    assert collect_sorted_rows(filtered_df.groupBy("kept").count()) == [
        ("mine", len(CLEAN_ROWS) + 1)
    ]


def test_references_are_per_language_and_skip_rare_languages(spark):
    uppercase_docs = documents(
        spark, [(i, generate_prose(i).upper()) for i in range(20)]
    )
    rare_lang_docs = documents(spark, [(50, generate_junk(1))]).withColumn(
        "lang", F.lit("xx")
    )
    docs = (
        documents(spark, CLEAN_ROWS)
        .union(uppercase_docs.withColumn("lang", F.lit(None)))
        .union(rare_lang_docs)
    )
    result_df = divergence.apply_rules(docs)
    assert result_df.where("NOT kept").isEmpty()
    assert collect_sorted_rows(result_df.where("char_distance IS NULL"), "doc_id") == [
        (50,)
    ]


def test_filters_with_precomputed_references_without_python_udfs(spark):
    reference_metrics = (
        documents(spark, CLEAN_ROWS)
        .select(divergence.compute_text_metrics().alias("own"))
        .select("own.*")
    )
    docs = documents(spark, [(1, generate_junk(1)), (2, generate_prose(2))])
    filtered_df = divergence.drop_divergent(
        docs, divergence.fit_reference_histograms(reference_metrics)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(2,)]
    assert "Python" not in final_plan(filtered_df)


def test_empty_input_returns_no_rows(spark):
    assert not divergence.apply_rules(documents(spark, [])).collect()
