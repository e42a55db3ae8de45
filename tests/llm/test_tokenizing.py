from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from touchline.llm import tokenizing
from touchline.llm.jobs import PACKING_TOKENIZER, STORE_TOKENIZER
from touchline.llm.tokenizing import (
    BatchEncoder,
    json_encoder,
    read_tokenizer_json,
    vocabulary_path,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aAlst'1.-<_  \n\n\t\r\x1cé̸́  　Σ東😀")
)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_to_lists(
    encoder: BatchEncoder, texts: list[str], eos_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], eos_id
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text()))
@example(texts=EDGE_CASE_TEXTS[1:])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = json_encoder(read_tokenizer_json(vocabulary_path(name)))
    assert encoder.by_words
    assert encode_to_lists(encoder, texts, 7) == [
        reference_token_ids(name, text) + [7] for text in texts
    ]


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    encoder = BatchEncoder(lambda texts: [[len(text)] for text in texts])
    assert encode_to_lists(encoder, ["two words", "", "one"]) == [[9], [], [3]]


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 300)
    encoder = BatchEncoder(lambda texts: [list(text.encode()) for text in texts])
    for text in ("a b c d", "a", "d c e"):
        assert encode_to_lists(encoder, [text]) == [list(text.encode())]
