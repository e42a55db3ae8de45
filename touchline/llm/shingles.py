"""Word shingle sets, MinHash signatures and exact intersection sizes for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm import arrays

# MinHash makes many passes over the shingles, so process them in chunks that fit in the CPU cache.
SHINGLES_PER_STEP = 32_768
COLUMNS_PER_STEP = 2048


class ShingleSets(NamedTuple):
    """Each text's distinct shingles, stored as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build `width`-word shingles after ASCII lowercasing. Shorter texts form one shingle."""
        words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        vocab = arrays.to_numpy(encoded.dictionary)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )

        # Zero-pad each text so that a short text's only shingle includes no words from the next.
        starts = word_offsets + np.arange(len(word_offsets)) * width
        padded = np.zeros(starts[-1] + width, np.uint64)
        positions = np.arange(len(words)) + arrays.parent_indices(word_offsets) * width
        padded[positions] = vocab_hashes[encoded.indices.to_numpy()]
        factors = _random_odd_integers(width, 1)
        window_sums = sum(
            padded[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
        )
        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        offsets = arrays.lengths_to_offsets(n_shingles)
        shingle_starts = np.repeat(
            starts[:-1], n_shingles
        ) + arrays.positions_within_items(offsets)
        hashes = arrays.splitmix64(window_sums[shingle_starts])

        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return cls(hashes[is_new[:-1]], arrays.lengths_to_offsets(is_new[:-1])[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        bounds = self.offsets.tolist()
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in zip(bounds, bounds[1:])
        ]

    def minwise_tokens(self, n_perm: int) -> np.ndarray:
        """Return each set's MinHash signature over `n_perm` random permutations."""
        non_empty = np.flatnonzero(self.sizes)
        offsets = np.append(self.offsets[non_empty], self.offsets[-1])
        minima = np.zeros((n_perm, len(self.sizes)), np.uint64)
        factors = _random_odd_integers(n_perm, 2)
        for chunk in arrays.bounded_slices(offsets, SHINGLES_PER_STEP):
            hashes = self.hashes[offsets[chunk.start] : offsets[chunk.stop]]
            starts, permuted = offsets[chunk] - offsets[chunk.start], np.empty_like(
                hashes
            )
            minima[:, non_empty[chunk]] = [
                np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
                for factor in factors
            ]
        return arrays.splitmix64(np.ascontiguousarray(minima.T))

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        order = np.argsort(self.hashes)
        set_ids = arrays.parent_indices(self.offsets)[order]
        col_offsets = arrays.run_offsets(self.hashes[order])
        counts = np.zeros((len(self.sizes),) * 2)
        shared = np.flatnonzero(np.diff(col_offsets) > 1)
        if not shared.size:
            return counts

        # Merge shingles that occur in the same sets (e.g. a shared passage) into a weighted column.
        col_hashes = np.add.reduceat(
            _random_odd_integers(len(self.sizes), 3)[set_ids], col_offsets[:-1]
        )
        _, first_idx, weights = np.unique(
            col_hashes[shared], return_index=True, return_counts=True
        )
        for start in range(0, len(first_idx), COLUMNS_PER_STEP):
            chunk = shared[first_idx[start : start + COLUMNS_PER_STEP]]
            offsets = arrays.lengths_to_offsets(
                col_offsets[chunk + 1] - col_offsets[chunk]
            )
            cols = arrays.parent_indices(offsets)
            incidence = np.zeros((len(self.sizes), len(chunk)))
            incidence[
                set_ids[
                    col_offsets[chunk][cols] + arrays.positions_within_items(offsets)
                ],
                cols,
            ] = 1
            counts += (
                incidence * weights[start : start + COLUMNS_PER_STEP]
            ) @ incidence.T
        return counts


def _random_odd_integers(count: int, seed: int) -> np.ndarray:
    return arrays.splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
