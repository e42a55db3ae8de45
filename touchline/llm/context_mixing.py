"""A bitwise language model that mixes hashed-context predictors with online logistic regression.

Each predictor counts the bits that follow contexts of one order, in a shared hash table. A mixer
combines their log odds, using a weight set gated by how often the two longest contexts have
occurred. An adaptive probability map then refines the result. All three learn online: text is
predicted before the counts are updated, so the target never leaks into the mixer's inputs.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm import arrays

LEVELS = 8
GATES = LEVELS * LEVELS
# The adaptive map has one cell per partial byte and integer bucket of mixed log odds.
ODDS_CELLS = 24
PRIOR_COUNT = np.float32(0.3)
MIXER_RATE, MAP_RATE = 0.05, 0.05
WINDOWS_PER_STEP = 1024
FIRST_ROUND_BYTES = 4096

# Lookup tables: each byte's bits (MSB first), and the prefix before each bit with a leading 1.
_BITS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1).astype(np.int8)
_PARTIAL_BYTES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int32)


@dataclass(frozen=True)
class ContextConfig:
    """The predictors' context lengths in bytes, ascending, and the size of their hash table."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self):
        if (
            len(self.orders) < 2
            or list(self.orders) != sorted(self.orders)
            or self.orders[-1] > 7
        ):
            raise ValueError("give two or more ascending orders of at most 7")

    @property
    def slots(self) -> int:
        return (1 << self.table_bits) + 256

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack each byte and its longest preceding context in the same text into one integer."""
        max_order = self.orders[-1]
        padded = np.concatenate((np.zeros(8, np.uint8), data))
        sliding_view = np.ndarray(len(data), ">u8", padded, 1, (1,))
        windows = sliding_view & np.uint64(256 ** (max_order + 1) - 1)
        for context_len in range(max_order):
            positions = (offsets[:-1] + context_len)[np.diff(offsets) > context_len]
            windows[positions] &= np.uint64(256 ** (context_len + 1) - 1)
        return windows

    def events(self, windows: np.ndarray) -> "Events":
        """Expand the last byte of each window into eight bit-prediction events."""
        last_byte = (windows & np.uint64(255)).astype(np.intp)
        partial = _PARTIAL_BYTES[last_byte]
        slots = np.empty((len(self.orders), *partial.shape), np.int32)
        for row, order in zip(slots, self.orders):
            context = (windows >> 8) & np.uint64(256**order - 1) | np.uint64(
                order + 1 << 56
            )
            base_slot = (arrays.splitmix64(context) >> 64 - self.table_bits).astype(
                np.int32
            )
            np.add(base_slot[:, None], partial, out=row)
        return Events(
            slots.reshape(len(self.orders), -1),
            partial.ravel(),
            _BITS[last_byte].ravel(),
        )


class Events(NamedTuple):
    """Bit-prediction events: each predictor's table slot, the partial byte and the observed bit."""

    slots: np.ndarray
    partial: np.ndarray
    bits: np.ndarray


class Mixer(NamedTuple):
    """Gated weights of shape (predictors, gates), and the adaptive map's log-odds offsets."""

    weights: np.ndarray
    shifts: np.ndarray

    def predict(
        self, logits: np.ndarray, levels: np.ndarray, partial: np.ndarray
    ) -> tuple:
        """Return each event's gate, mixed log odds, adaptive map cell and refined log odds."""
        gates = (levels[-1] * LEVELS + levels[-2]).astype(np.intp)
        mixed = sum(
            weights.take(gates) * logit for weights, logit in zip(self.weights, logits)
        )
        bucket = np.clip(mixed + ODDS_CELLS // 2, 0, ODDS_CELLS - 1).astype(np.intp)
        cells = partial * ODDS_CELLS + bucket
        return gates, mixed, cells, mixed + self.shifts.take(cells)


class OnlineTrainer:
    """Holds the model state during a single pass over the training text."""

    def __init__(self, contexts: ContextConfig):
        self.contexts = contexts
        self.counts = np.zeros((contexts.slots, 2), np.uint32)
        self.mixer = untrained_mixer(contexts)
        self.seen_bytes = 0
        self._squared_slopes = Mixer(*(np.ones(params.shape) for params in self.mixer))

    def learn(self, texts: pa.Array) -> None:
        """Train in gradually larger rounds: predict, update the mixer, then update the counts."""
        windows = self.contexts.windows(*arrays.to_byte_buffers(texts))
        while len(windows):
            batch, windows = np.split(
                windows, [FIRST_ROUND_BYTES + self.seen_bytes // 2]
            )
            self._learn_round(batch)
            self.seen_bytes += len(batch)

    def _learn_round(self, windows: np.ndarray) -> None:
        # Counts are fixed within a round, so deduplicate the windows and weight them by frequency.
        value_counts = pa.array(windows).value_counts()
        distinct, frequencies = (value_counts.field(i).to_numpy() for i in (0, 1))
        n_steps = -(-len(distinct) // WINDOWS_PER_STEP)
        pending_updates = []
        for step in range(n_steps):
            events = self.contexts.events(distinct[step::n_steps])
            sample_weights = np.repeat(frequencies[step::n_steps].astype(np.uint32), 8)
            self._adapt(events, sample_weights.astype(np.float32))
            pending_updates.append((2 * events.slots + events.bits, sample_weights))
        for indices_by_order, sample_weights in pending_updates:
            for indices in indices_by_order:
                np.add.at(self.counts.reshape(-1), indices, sample_weights)

    def _adapt(self, events: Events, sample_weights: np.ndarray) -> None:
        """Apply one AdaGrad step to the mixer and the adaptive map, each on its own log loss."""
        counts = self.counts.take(events.slots, axis=0).astype(np.float32)
        logits = log_odds(counts)
        gates, mixed, cells, refined = self.mixer.predict(
            logits, levels(counts[-2:]), events.partial
        )
        mixer_error, map_error = (
            sample_weights * (events.bits - np.float32(0.5) - np.tanh(logit / 2) / 2)
            for logit in (mixed, refined)
        )
        grads = (
            np.array(
                [np.bincount(gates, mixer_error * logit, GATES) for logit in logits]
            ),
            np.bincount(cells, map_error, len(self.mixer.shifts)),
        )
        rates = (MIXER_RATE, MAP_RATE)
        for params, grad, grad_sq_sum, rate in zip(
            self.mixer, grads, self._squared_slopes, rates
        ):
            grad_sq_sum += grad**2
            params += rate * grad / np.sqrt(grad_sq_sum)


class Predictor(NamedTuple):
    """A trained model. It is frozen, so each text's score is independent of other scored texts."""

    contexts: ContextConfig
    odds: np.ndarray
    levels: np.ndarray
    mixer: Mixer

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length (negative log-likelihood) in bits."""
        data, offsets = arrays.to_byte_buffers(texts)
        encoded = pa.array(self.contexts.windows(data, offsets)).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        nll = np.empty(len(distinct))
        for start in range(0, len(distinct), 4 * WINDOWS_PER_STEP):
            batch = slice(start, start + 4 * WINDOWS_PER_STEP)
            slots, partial, bits = self.contexts.events(distinct[batch])
            inputs = self.odds.take(slots)
            count_levels = self.levels.take(slots[-2:])
            *_, logits = self.mixer.predict(inputs, count_levels, partial)
            neg_margin = np.clip(logits * (1 - 2 * bits), -30, 30)
            nll[batch] = np.log(
                (1.0 + np.exp(neg_margin, dtype=float)).reshape(-1, 8).prod(axis=1)
            )
        return arrays.sum_by_item(
            nll.take(encoded.indices.to_numpy()), offsets
        ) / np.log(2)


def untrained_mixer(contexts: ContextConfig) -> Mixer:
    """Create a mixer with uniform predictor weights and zero adaptive map offsets."""
    n_inputs = len(contexts.orders)
    return Mixer(
        np.full((n_inputs, GATES), 1 / n_inputs, np.float32),
        np.zeros(256 * ODDS_CELLS, np.float32),
    )


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute the smoothed log odds of a 1 bit from (zeros, ones) count pairs."""
    return np.log((counts[..., 1] + PRIOR_COUNT) / (counts[..., 0] + PRIOR_COUNT))


def levels(counts: np.ndarray) -> np.ndarray:
    """Bucket each count pair's total on a log scale: 0 if unseen, then one level per factor of 4."""
    _, bit_length = np.frexp(counts[..., 0] + counts[..., 1])
    return np.minimum((bit_length + 1) >> 1, LEVELS - 1).astype(np.uint8)
