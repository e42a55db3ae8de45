"""Integration tests for the jobs and the pipeline, using the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import test_bpe, test_divergence, test_near_duplicates, test_pivot_search
from tests.llm.corpus import documents
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.__main__ import main
from touchline.storage.table import Table


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_bpe_round_trip_digests_match_reference(spark, small_dir, texts):
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_dir)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in texts.items()
        for ids in [test_bpe.library().encode_ordinary(text)]
    ]


def test_quality_rules_cli_writes_expected_counts(spark, small_dir, texts, target):
    assert main(["quality_rules", small_dir, "--output", target]) == 0
    assert collect_sorted_rows(
        Table(spark, target).read(), "doc_id", *test_divergence.COUNT_COLUMNS
    ) == [
        (doc_id, *test_divergence.reference_counts(text))
        for doc_id, text in texts.items()
    ]


def test_packed_piece_checksums_match_reference(spark, small_dir, texts):
    ids_by_doc = {
        doc_id: reference_token_ids(jobs.PACKING_TOKENIZER, text) + [1]
        for doc_id, text in texts.items()
    }
    pieces = jobs.pack_documents(spark, small_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1 + total_tokens / 2032


def test_stored_document_checksums_match_reference(spark, small_dir, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = reference_token_ids(jobs.STORE_TOKENIZER, text) + [0]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(jobs.store_tokens(spark, small_dir)) == expected


def test_near_duplicate_clusters_match_brute_force(spark, small_dir, texts):
    expected = test_near_duplicates.brute_force_duplicates(list(texts.items()))
    assert collect_sorted_rows(jobs.near_duplicate_classes(spark, small_dir)) == sorted(
        expected
    )


def test_nearest_neighbours_match_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        jobs.read_table(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = test_pivot_search.brute_force_top_k(rows, 100)
    assert collect_sorted_rows(jobs.nearest_vectors(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(jobs.score_quality, "quality", 0), (jobs.score_toxicity, "toxic", 1)],
)
def test_held_out_accuracy(spark, data_dir, job, label, rare):
    labels = jobs.read_table(spark, data_dir, "labels")
    predictions = (
        job(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    )
    assert (predictions.predicted == predictions[label]).mean() > 0.93
    assert (predictions.predicted[predictions[label] == rare] == rare).mean() > 0.75


def test_held_out_text_is_excluded_from_training(spark, small_dir):
    scores = jobs.score_likelihood(spark, small_dir).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.bits_per_byte.median() < 3


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
