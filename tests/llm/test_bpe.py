from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from touchline.frames import local_frame
from touchline.llm import bpe
from touchline.llm.jobs import BPE_RANKS
from touchline.llm.tokenizing import vocabulary_path


@cache
def ranks() -> dict[bytes, int]:
    return bpe.parse_ranks(Path(vocabulary_path(BPE_RANKS)).read_bytes())


@cache
def library() -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.text() | st.text("aeht é"))
def test_merge_bytes_matches_tiktoken(text):
    words = bpe.SPLIT_PATTERN.findall(text)
    ids = [token for word in words for token in bpe.merge_bytes(word.encode(), ranks())]
    assert ids == library().encode_ordinary(text)


@pytest.mark.parametrize("sizes", [(), (64, 16), (7, 5)])
def test_ids_and_round_trip_are_independent_of_chunk_boundaries(spark, sizes):
    rng = Random(1)
    vocab_path = vocabulary_path(BPE_RANKS)
    random_texts = ["".join(rng.choices("alsé'1.  \n 😀", k=200)) for _ in range(40)]
    long_texts = [
        generate_prose(1, 4000),
        generate_prose(2, 50) + "a" * 20_000 + generate_prose(3, 50),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(random_texts + long_texts, 100),
        *[(None, long_texts[0])] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids chunk piece document copies"
    )

    actual = bpe.encode(docs, vocab_path, "doc_id", "text", *sizes)
    actual = actual.select(
        "doc_id", "ids", bpe.decode(F.col("ids"), vocab_path)
    ).collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(library().encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_skips_unknown_ids(spark):
    partial_char_id = ranks()[b"\xe6"]
    ids_df = local_frame(
        spark, [([partial_char_id, -1, None, 10**6],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(
        bpe.decode(F.col("ids"), vocabulary_path(BPE_RANKS))
    ).collect()
    assert [row[0] for row in decoded] == [b"\xe6", None]


def test_empty_input_returns_no_rows(spark):
    assert not bpe.encode(documents(spark, []), vocabulary_path(BPE_RANKS)).collect()
