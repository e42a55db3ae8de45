"""Online, bounded-space bin packing of documents into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import union_all
from touchline.llm.columns import sanitise_text
from touchline.llm.tokenizing import ID_BYTES, json_encoder, read_tokenizer_json
from touchline.llm.workers import Columns, map_partitions, text_batches
from touchline.storage.scratch import materialize

# Number of packers whose underfilled sequences are merged by one packer at the next tree level.
FAN_IN = 64
SEQUENCES_PER_BATCH = 256
WINDOW_SCHEMA = """
    packer bigint, number bigint, leftover boolean, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint,
                        offset bigint>>
"""


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` token ids and the remainder."""
        head = self.ids[: length * ID_BYTES]
        rest = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=rest
        )


@dataclass
class Window:
    """A buffer for one training sequence, with `room` tokens of remaining capacity."""

    room: int
    ids: bytearray = field(default_factory=bytearray)
    pieces: list[tuple] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return len(self.ids) // ID_BYTES

    def fill(self, piece: Piece) -> Piece:
        """Append as much of `piece` as fits and return the remainder."""
        head, rest = piece.cut(min(self.room, piece.length))
        self.pieces.append(
            (head.doc_id, head.start, head.length, head.doc_tokens, self.n_tokens)
        )
        self.ids += head.ids
        self.room -= head.length
        return rest


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Best-fit pack a stream with at most `open_windows` windows open, flushing them at the end."""
    free_space, windows = attrgetter("room"), []
    for piece in pieces:
        while piece.length >= capacity:
            full_window = Window(capacity)
            piece = full_window.fill(piece)
            yield full_window
        if len(windows) == open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if fullest.room > max_padding:
                piece = fullest.fill(piece)
            yield fullest
        if piece.length:
            best_index = bisect_left(windows, piece.length, key=free_space)
            window = (
                windows.pop(best_index)
                if best_index < len(windows)
                else Window(capacity)
            )
            window.fill(piece)
            insort(windows, window, key=free_space)
    yield from windows


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into `capacity`-token sequences.

    Each partition keeps up to `open_windows` sequences open and places a document, or its remainder
    after splitting off full sequences, by best fit. If it fits nowhere, the fullest sequence is
    emitted, after being filled from the start of the document if it has more than `max_padding`
    free slots. Only underfilled sequences still open at the end are shuffled for a tree merge. At
    most one output sequence has more than `max_padding` free slots.

    Returns `sequence_id` (unique, not consecutive), `n_tokens`, `ids` (little-endian 32-bit, not
    padded) and `pieces`: `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset` in
    the sequence. A null or empty text encodes to just `end_id`. Rows with null or duplicate ids are
    packed normally, and other columns are ignored.
    """
    if not (0 <= max_padding < capacity and open_windows > 0):
        raise ValueError(
            "max_padding must be below capacity, and open_windows positive"
        )
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    pack_pieces = partial(best_fit, capacity=capacity, max_padding=max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = pack_pieces(
            _tokenize_documents(batches, tokenizer_json, end_id),
            open_windows=open_windows,
        )
        return _windows_to_batches(
            windows, TaskContext.get().partitionId(), max_padding
        )

    def merge_underfilled(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for packer, underfilled in groupby(rows, itemgetter("packer")):
            yield from _windows_to_batches(
                pack_pieces(_unpack_windows(underfilled), open_windows=1),
                packer,
                max_padding,
            )

    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitise_text(text_col).alias("text")
    )
    levels = [materialize(map_partitions(texts, pack_partition, WINDOW_SCHEMA))]
    while (underfilled := levels[-1].where("leftover")).count() > 1:
        repartitioned = (
            underfilled.withColumn("packer", F.expr(f"packer div {FAN_IN}"))
            .repartition("packer")
            .sortWithinPartitions("packer", F.desc("n_tokens"), "pieces")
        )
        levels.append(
            materialize(map_partitions(repartitioned, merge_underfilled, WINDOW_SCHEMA))
        )

    finished = [level.where("NOT leftover") for level in levels[:-1]] + levels[-1:]
    return union_all(
        windows.selectExpr(
            f"shiftleft({level}L, 58) + shiftleft(packer, 32) + number AS sequence_id",
            "n_tokens",
            "ids",
            "pieces",
        )
        for level, windows in enumerate(finished)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its `sequence_id` and `ids` slice."""
    piece_ids = F.expr(f"substring(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})")
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def pad_ids(ids: Column, pad_id: int, capacity: int = 2048) -> Column:
    """Right-pad `ids` to `capacity` tokens, unless the token count is already a power of two."""
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded = F.rpad(ids, capacity * ID_BYTES, padding)
    return F.when(F.bit_count(F.length(ids)) == 1, ids).otherwise(padded)


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[Piece]:
    for batch in text_batches(batches):
        ids, offsets = json_encoder(tokenizer_json).encode(batch["text"], end_id)
        data = memoryview(ids.astype("<u4").tobytes())
        bounds = offsets.tolist()
        for doc_id, start, end in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
            yield Piece(doc_id, end - start, 0, data[start * ID_BYTES : end * ID_BYTES])


def _unpack_windows(windows: Iterable[dict]) -> Iterator[Piece]:
    for window in windows:
        for piece in window["pieces"]:
            byte_offset = piece["offset"] * ID_BYTES
            n_bytes = piece["length"] * ID_BYTES
            ids = memoryview(window["ids"])[byte_offset : byte_offset + n_bytes]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)


def _windows_to_batches(
    windows: Iterator[Window], packer: int, max_padding: int
) -> Iterator[Columns]:
    n_emitted = 0
    while batch := list(islice(windows, SEQUENCES_PER_BATCH)):
        yield {
            "packer": [packer] * len(batch),
            "number": range(n_emitted, n_emitted + len(batch)),
            "leftover": [window.room > max_padding for window in batch],
            "n_tokens": [window.n_tokens for window in batch],
            "ids": [window.ids for window in batch],
            "pieces": [window.pieces for window in batch],
        }
        n_emitted += len(batch)
