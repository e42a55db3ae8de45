"""Ragged array helpers: a task's batches of texts and lists as flat NumPy arrays with offsets.

Item `i` of a batch is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes that a task processes at a time.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_item(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each item. Empty items sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    _, offset_buffer, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    if not len(binary_array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array without nulls into values and offsets."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type to NumPy, copying if necessary."""
    return values.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    if is_word.all():
        return parts, offsets
    return parts.filter(is_word), lengths_to_offsets(is_word)[offsets]


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of whole items with up to `max_size` values. Larger items are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, with about `target_bytes` bytes per slice."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), target_bytes
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_within_items(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union components along edges (`left`, `right`). Return each item's lowest connected index."""
    roots = roots.copy()
    while ((a := roots[left]) != (b := roots[right])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
