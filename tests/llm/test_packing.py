from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import reference_token_ids
from touchline.frames import local_frame
from touchline.llm import packing
from touchline.llm.jobs import PACKING_TOKENIZER
from touchline.llm.packing import Piece, best_fit
from touchline.llm.tokenizing import vocabulary_path


def packed_lengths(
    lengths: list[int], open_windows: int, max_padding: int
) -> list[list[int]]:
    pieces = (
        Piece(i, size, 0, memoryview(bytes(4 * size))) for i, size in enumerate(lengths)
    )
    windows = best_fit(pieces, 10, open_windows, max_padding)
    return [[length for _, _, length, *_ in window.pieces] for window in windows]


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    assert packed_lengths([5, 7, 2, 6], open_windows=2, max_padding=9) == [
        [7, 2],
        [6],
        [5],
    ]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    assert packed_lengths([7, 6], open_windows=1, max_padding=2) == [[7, 3], [3]]
    assert packed_lengths([23], open_windows=1, max_padding=2) == [[10], [10], [3]]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 35)), st.integers(1, 4), st.integers(0, 3))
def test_only_final_open_windows_can_exceed_max_padding(
    lengths, open_windows, max_padding
):
    sizes = list(map(sum, packed_lengths(lengths, open_windows, max_padding)))
    assert sum(sizes) == sum(lengths) and all(0 < size <= 10 for size in sizes)
    assert sum(size < 10 - max_padding for size in sizes) <= open_windows


def test_packs_each_token_once_and_merges_partial_windows(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rows = [
        *EDGE_CASE_ROWS,
        (99, generate_prose(0, 5000)),
        *((i, generate_prose(i, i % 70)) for i in range(100, 250)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, partitions=5), "ids pieces offset packer leftover"
    )
    sequences_df = packing.pack(
        docs, vocabulary_path(PACKING_TOKENIZER), 1, 128, 4, max_padding=3
    )

    sequence_rows = sequences_df.collect()
    assert len({row.sequence_id for row in sequence_rows}) == len(sequence_rows)
    assert sum(row.n_tokens < 125 for row in sequence_rows) <= 1
    for row in sequence_rows:
        bounds = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [piece.offset for piece in row.pieces] == bounds[:-1]
        assert bounds[-1] == row.n_tokens == len(row.ids) // 4 <= 128

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in packing.explode_pieces(sequences_df).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual[piece.doc_id, piece.doc_tokens].update(enumerate(ids, piece.start))
    for doc_id, text in rows:
        ids = reference_token_ids(PACKING_TOKENIZER, text) + [1]
        expected[doc_id, len(ids)].update(enumerate(ids))
    assert actual == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    ids_df = local_frame(spark, [(bytes(4 * size),) for size in (3, 4)], "ids binary")
    padded = [
        row[0] for row in ids_df.select(packing.pad_ids(F.col("ids"), 9, 6)).collect()
    ]
    assert [np.frombuffer(buffer, "<u4").tolist() for buffer in padded] == [
        [0, 0, 0, 9, 9, 9],
        [0] * 4,
    ]


def test_empty_input_returns_no_sequences(spark):
    assert not packing.pack(
        documents(spark, []), vocabulary_path(PACKING_TOKENIZER), 1
    ).collect()
