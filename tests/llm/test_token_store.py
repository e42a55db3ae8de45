from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import final_plan
from touchline.llm.jobs import STORE_TOKENIZER
from touchline.llm.token_store import StorageLayout, TokenStore
from touchline.llm.tokenizing import vocabulary_path

ROWS = [
    *EDGE_CASE_ROWS,
    (50, generate_prose(0, 6000)),
    *((i, generate_prose(i)) for i in range(400, 100, -1)),
]


def write_store(spark, path, rows, **options) -> TokenStore:
    docs = with_conflicting_columns(
        documents(spark, rows), "ids shard start origin n_tokens"
    )
    return TokenStore(spark, str(path)).write(
        docs, vocabulary_path(STORE_TOKENIZER), 0, **options
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    layout = StorageLayout(row_group_bytes=20_000, page_rows=8)
    return write_store(
        spark, tmp_path_factory.mktemp("store"), ROWS, layout=layout, shards=4
    )


def collect_token_ids(df) -> list[int]:
    return [token for row in df.orderBy("start").collect() for token in row.ids]


def test_documents_round_trip_in_doc_id_order(store):
    actual = store.documents().orderBy("start").collect()
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(
        (doc_id, (*reference_token_ids(STORE_TOKENIZER, text), 0))
        for doc_id, text in ROWS
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row.doc_id for row in actual[1:]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual),
    ][:-1]


def test_token_range_matches_stream_slice(store):
    stream = collect_token_ids(store.documents())
    for start, stop in [
        (0, 1),
        (700, 720),
        (5_000, 70_000),
        (len(stream) - 3, 10**9),
        (9, 9),
    ]:
        assert collect_token_ids(store.token_range(start, stop)) == stream[start:stop]


def test_length_lookup_pushes_down_filter_and_prunes_token_column(store):
    plan = final_plan(
        store.documents().where("doc_id = 200").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,200)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(spark, target, encoding, stored_as):
    write_store(
        spark,
        target,
        ROWS,
        layout=StorageLayout(encoding, row_group_bytes=20_000),
        shards=1,
    )
    (metadata,) = map(pq.read_metadata, Path(target, "documents").glob("*.parquet"))
    doc_id_column, *_, ids_column = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 1
    assert (
        stored_as in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_empty_store_is_readable_and_rejects_overwrite(spark, target):
    empty_store = write_store(spark, target, [])
    assert (
        not empty_store.documents().collect()
        and not empty_store.token_range(0, 5).collect()
    )
    with pytest.raises(AnalysisException):
        write_store(spark, target, EDGE_CASE_ROWS)
