"""Byte-level BPE that encodes long texts in parallel as overlapping chunks.

A chunk may start in the middle of a pre-token, so its first pre-tokens can be wrong. However, the
split pattern has no lookbehind, so once adjacent chunks share a boundary they agree from there on.
Texts are re-split at these shared boundaries, and each segment is encoded independently.
"""

import base64
import heapq
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm.arrays import to_list_array
from touchline.llm.columns import bind, sanitise_text
from touchline.llm.tokenizing import BatchEncoder
from touchline.llm.workers import Columns, with_text_columns

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters after a match that can affect where it ends.
LOOKAHEAD = 2


def encode(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 16_384,
    overlap: int = 512,
) -> DataFrame:
    """Tokenize with the ranks in a `.tiktoken` file, returning `doc_id` and `ids` per input row.

    The token ids do not depend on `chunk_chars` or `overlap`. Texts that fit in one chunk need no
    boundary alignment or shuffle. Null and empty texts produce no tokens, null document ids and
    duplicate rows are preserved, and other columns are ignored. No special tokens are used.
    """
    if not LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be above {LOOKAHEAD} and at most chunk_chars")
    vocabulary = Path(ranks_path).read_bytes()

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": to_list_array(*_build_encoder(vocabulary).encode(texts))}

    def with_token_ids(df: DataFrame) -> DataFrame:
        return with_text_columns(df, "text", encode_batch, "ids array<int>")

    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitise_text(text_col).alias("text")
    )
    is_single_chunk = F.length("text") <= chunk_chars
    chunks = _split_into_chunks(texts.where(~is_single_chunk), chunk_chars, overlap)
    reassembled = (
        with_token_ids(_align_chunk_boundaries(chunks, chunk_chars, overlap))
        .groupBy("document", "copies")
        .agg(F.flatten(_collect_ordered("piece", "ids")).alias("ids"))
        .select(
            F.explode(F.array_repeat("document.doc_id", "copies")).alias("doc_id"),
            "ids",
        )
    )
    return (
        with_token_ids(texts.where(is_single_chunk))
        .select("doc_id", "ids")
        .unionByName(reassembled)
    )


def decode(ids: Column, ranks_path: str) -> Column:
    """Decode an array of token ids to raw bytes, which may not be valid UTF-8.

    Returns null for a null array. Null and out-of-vocabulary ids are skipped.
    """
    tokens = {
        rank: token
        for token, rank in parse_ranks(Path(ranks_path).read_bytes()).items()
    }
    hex_tokens = ",".join(
        tokens.get(rank, b"").hex() for rank in range(max(tokens) + 1)
    )
    lookup = F.split(F.lit(hex_tokens), ",")
    return F.unhex(
        F.array_join(F.transform(ids, lambda token_id: F.get(lookup, token_id)), "")
    )


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Doubly linked list: the part at byte i ends at ends[i]; its predecessor starts at prev[i].
    ends = list(range(1, size + 2))
    prev = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev[end] = end, 0, start
        if start and (rank := get_rank(word[prev[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


@lru_cache(maxsize=1)
def _build_encoder(vocabulary: bytes) -> BatchEncoder:
    ranks = parse_ranks(vocabulary)

    def encode_text(text: str) -> list[int]:
        words = SPLIT_PATTERN.findall(text)
        return [
            token_id for word in words for token_id in merge_bytes(word.encode(), ranks)
        ]

    return BatchEncoder(lambda texts: map(encode_text, texts))


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks and distribute them across partitions.

    Duplicate rows within an input partition share one set of chunks, with their count in `copies`.
    """

    def add_overlap(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, i: F.concat_ws(
                "", chunk, F.get(chunks, i + 1).substr(1, overlap)
            ),
        )

    base_chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    document_key = F.struct(
        "doc_id", *named_exprs(digest="sha2(text, 256)", origin="spark_partition_id()")
    )
    return (
        texts.select(document_key.alias("document"), "text")
        .select(
            "document",
            F.posexplode(bind(base_chunks, add_overlap)).alias("chunk", "text"),
        )
        .groupBy("document", "chunk", "text")
        .agg(*named_exprs(copies="int(count(*))"))
    )


def _align_chunk_boundaries(
    chunks: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Convert chunks into numbered segments that start and end at true pre-token boundaries.

    If adjacent chunks share no boundary, e.g. inside a pre-token longer than the overlap, later
    boundaries cannot be verified, so the rest of that text becomes a single segment.
    """

    def find_boundaries(texts: pa.Array) -> Columns:
        heads, tails = [], []
        for text in texts.to_pylist():
            ends = accumulate(map(len, SPLIT_PATTERN.findall(text)))
            # Trailing whitespace is split differently, so a segment must not end in whitespace.
            candidates = [
                end
                for end in ends
                if not overlap <= end < chunk_chars
                and end + LOOKAHEAD <= len(text)
                and not text[end - 1].isspace()
            ]
            heads.append([0, *(end for end in candidates if end < overlap)])
            tails.append(
                [end - chunk_chars for end in candidates if end >= chunk_chars]
            )
        return {"head": heads, "tail": tails}

    doc_window = Window.partitionBy("document").orderBy("chunk")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(doc_window), "head")
    )
    is_aligned = F.count("seam").over(doc_window) == F.col("chunk") + 1
    begin = F.coalesce("begin", F.lit(0))
    end = chunk_chars + F.coalesce(F.lead("begin").over(doc_window), F.lit(0))
    return (
        with_text_columns(
            chunks, "text", find_boundaries, "head array<int>, tail array<int>"
        )
        .withColumn("seam", F.when(F.col("chunk") == 0, 0).otherwise(shared_boundary))
        .withColumn("begin", F.when(is_aligned, F.col("seam")))
        .withColumn("piece", F.count("begin").over(doc_window))
        .withColumn("text", F.col("text").substr(begin + 1, end - begin))
        .repartition("document", "piece")
        .groupBy("document", "piece", "copies")
        .agg(F.array_join(_collect_ordered("chunk", "text"), "").alias("text"))
    )
