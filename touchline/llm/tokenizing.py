"""Fast, exact batch tokenisation that caches the token ids of each distinct word per worker."""

import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.arrays import to_byte_buffers, to_numpy

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4
# Per-worker word cache limits: total size, and number of Arrow chunks before compaction.
MEMORY_BYTES = 24 << 20
MAX_CHUNKS = 64
CACHE_SLOTS = 1 << 21
WORDS_PER_CALL = 64
# Word-by-word encoding is enabled only if it leaves the token ids of this text unchanged.
PROBE_TEXT = "It's 12.5% o'clock, don't wait!\nNext  line \n\n x1_y (naïve) 東京\u00a0 <|end|> A-b.\nc  "

_CACHE_SCHEMA = pa.schema({"slot": pa.int32(), "word": pa.string(), "ids": pa.binary()})

EncodeTexts = Callable[[list[str]], Iterable[list[int]]]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise FileNotFoundError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory) / name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON file so its content can be sent to the executors with the job."""
    return Path(path).read_text(encoding="utf-8")


def find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their pre-tokens.

    These are the ends of ASCII letter runs, a space before a visible character, and the end of a
    single line break between visible characters.
    """
    is_letter = ((data | 32) - ord("a")) < 26
    is_graphic = (data - ord("!")) < 94
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_visible = is_graphic | ((data > 0xC2) & ((data - 0xE1) > 2))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_split[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_split[2:-1] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # A split at a text's last byte must not depend on the first byte of the next text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class BatchEncoder:
    """Encodes Arrow texts with `encode_texts`, using a size-bounded word cache."""

    def __init__(self, encode_texts: EncodeTexts):
        self._encode_texts = encode_texts
        self._known = _CACHE_SCHEMA.empty_table()
        self.by_words = True
        self.by_words = [self.encode(pa.array([PROBE_TEXT]))[0].tolist()] == list(
            encode_texts([PROBE_TEXT])
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `eos_id` to each text if given."""
        data, offsets = to_byte_buffers(texts)
        splits = (
            find_split_points(data, offsets) if self.by_words else np.unique(offsets)
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        packed = self._packed_ids(words.dictionary.cast(pa.string()))
        id_bytes, word_offsets = to_byte_buffers(packed.take(words.indices))
        ids = id_bytes.view(np.int32)
        offsets = word_offsets[splits.searchsorted(offsets)] // ID_BYTES
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words`, packed as bytes.

        The cache is an Arrow table, a quarter of the size of a dict. Only entries that share a
        hash slot with one of `words` are compared.
        """
        strings = to_numpy(words)
        slots = np.fromiter(map(hash, strings), np.int64, len(words)) % CACHE_SLOTS
        slot_mask = np.zeros(CACHE_SLOTS, bool)
        slot_mask[slots] = True
        candidates = self._known.filter(slot_mask.take(self._known["slot"].to_numpy()))
        indices = pc.index_in(words, candidates["word"]).fill_null(-1).to_numpy().copy()

        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(candidates) + np.arange(len(misses))
        new_ids = [
            array("i", ids).tobytes()
            for start in range(0, len(misses), WORDS_PER_CALL)
            for ids in self._encode_texts(
                strings[misses[start : start + WORDS_PER_CALL]].tolist()
            )
        ]
        new_entries = pa.table(
            [slots[misses], words.take(misses), new_ids], schema=_CACHE_SCHEMA
        )
        self._remember(new_entries)
        packed = pa.concat_tables([candidates, new_entries])["ids"].combine_chunks()
        return packed.take(indices).cast(pa.large_binary())

    def _remember(self, entries: pa.Table) -> None:
        """Cache `entries`. When full, evict the newer half, as frequent words appear early."""
        cache = pa.concat_tables([self._known, entries])
        while cache.nbytes > MEMORY_BYTES:
            # Copy the rows, because a slice would keep the original buffers in memory.
            cache = cache.filter(np.arange(len(cache)) < len(cache) // 2)
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > MAX_CHUNKS else cache
        )


@lru_cache(maxsize=1)
def json_encoder(definition: str) -> BatchEncoder:
    """Return the worker's cached encoder for a `tokenizers` JSON definition.

    The encoder adds no special tokens, and treats any that appear in the input as ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return BatchEncoder(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )
