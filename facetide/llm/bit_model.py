"""Numerical routines for logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each byte is predicted bit by bit. Each *predictor* hashes the preceding bytes and the current byte's bit prefix to a
pair of counters and outputs their log odds. A *gate*, derived from the bit position and the observation counts of the
longest contexts, selects the mixing weights. During scoring, a final stage refines the mix through online learning.

A *gram* is a byte n-gram (a byte and its preceding context) packed into a little-endian integer. All log odds are
signed so that positive values favour the observed bit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from facetide.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    expand_counts,
    chunk_slices,
    hash64,
)

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text symbol.
BOUNDARY = 0xFF

# Additive smoothing for both counters of a pair, so no bit has zero probability.
_PRIOR_COUNT = np.float32(0.3)

# A predictor's confidence level is the number of these thresholds that its observation count has reached.
_CONFIDENCE_STEPS = (1, 8, 128)
_CONFIDENCE_LEVELS = len(_CONFIDENCE_STEPS) + 1
GATES = 8 * _CONFIDENCE_LEVELS**2

_GRAMS_PER_STEP = 2_048
_MAX_STEP = 0.25

# The refinement stage resets after this many bytes, so a text's segments can be scored in parallel.
SEGMENT_BYTES = 1_024
REFINEMENT_RATE = np.float32(0.002)
_BATCH_BYTES = 2 << 20

# Quantization step for storing log odds as 16-bit integers.
_UNIT = np.float32(1 / 512)


def extract_padded_grams(
    data: np.ndarray, offsets: np.ndarray, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit words with grams in their low bytes, and the index of each text's first gram.

    Each gram has ``max_order`` bytes of context. A text has one gram per byte plus one for the end-of-text symbol.
    """
    padded = np.insert(data, np.repeat(offsets, max_order + 1), BOUNDARY)
    return (
        sliding_uint64(padded),
        offsets[:-1] + (max_order + 1) * np.arange(len(offsets) - 1) + 1,
    )


def low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)


def counter_indices(
    grams: np.ndarray, orders: Sequence[int], slot_bits: int
) -> np.ndarray:
    """Return the observed bit's counter index by predictor, gram and bit. The opposite counter is at ``index ^ 1``."""
    max_order = max(orders)
    marked_bytes = (grams >> np.uint64(8 * max_order)).astype(np.int32)[:, None] | 256
    bit_prefixes = marked_bytes >> np.arange(7, -1, -1, dtype=np.int32)
    contexts = np.stack(
        [
            (grams >> np.uint64(8 * (max_order - order))) & low_bytes_mask(order)
            for order in orders
        ]
    )
    contexts |= np.array(orders, np.uint64)[:, None] << np.uint64(56)
    slots = (hash64(contexts) >> np.uint64(64 - slot_bits)).astype(np.int32)
    return (2 * slots[:, :, None] + bit_prefixes) & ((2 << slot_bits) - 1)


@dataclass(frozen=True)
class BitModel:
    """Context-mixing model: ascending context orders, hashed 16-bit counter pairs and weights by gate and predictor."""

    orders: tuple[int, ...]
    counters: np.ndarray
    weights: np.ndarray

    def offers(
        self, grams: np.ndarray, leave_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds by predictor, gram and bit, and the gate index for each bit.

        For grams in the training data, ``leave_out=1`` gives leave-one-out predictions.
        """
        indices = counter_indices(
            grams, self.orders, len(self.counters).bit_length() - 2
        )
        observed_counts = np.maximum(
            self.counters.take(indices).astype(np.float32) - leave_out, 0
        )
        opposite_counts = self.counters.take(indices ^ 1).astype(np.float32)
        gates = np.broadcast_to(np.arange(8, dtype=np.uint8), observed_counts.shape[1:])
        for totals in observed_counts[-2:] + opposite_counts[-2:]:
            gates = gates * _CONFIDENCE_LEVELS + sum(
                (totals >= cutoff).view(np.uint8) for cutoff in _CONFIDENCE_STEPS
            )
        return np.log(
            (observed_counts + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT)
        ), gates.astype(np.intp)

    def learn(
        self, grams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one online pass over gram counts. Return the new weights and the approximate Hessian (their precision).

        Uses online Newton steps because the predictors are highly correlated, so gradient descent converges slowly.
        """
        weights = self.weights.copy()
        num_predictors = len(self.orders)
        hessian = np.tile(np.eye(num_predictors), (GATES, 1, 1))
        for start in range(0, len(grams), _GRAMS_PER_STEP):
            batch = slice(start, start + _GRAMS_PER_STEP)
            logits, gates = self.offers(grams[batch], leave_out=1)
            logits, gates, bit_counts = (
                logits.reshape(num_predictors, -1),
                gates.ravel(),
                np.repeat(counts[batch], 8),
            )
            error = (1 - np.tanh(_mix(weights, logits, gates) / 2)) / 2
            curvature = bit_counts * error * np.maximum(error, 1 - error)
            hessian += np.array(
                [
                    [np.bincount(gates, curvature * a * b, GATES) for a in logits]
                    for b in logits
                ]
            ).T
            gradient = np.array(
                [[np.bincount(gates, bit_counts * error * a, GATES) for a in logits]]
            ).T
            update = np.linalg.solve(hessian, gradient)[:, :, 0]
            weights += update / np.maximum(
                1, np.abs(update).max(axis=1, keepdims=True) / _MAX_STEP
            )
        return weights, hessian

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits, including the end-of-text symbol."""
        words, text_starts = extract_padded_grams(data, offsets, max(self.orders))
        symbol_counts = np.diff(offsets) + 1
        text_indices, segment_indices = expand_counts(
            -(-symbol_counts // SEGMENT_BYTES)
        )
        starts = text_starts[text_indices] + segment_indices * SEGMENT_BYTES
        lengths = np.minimum(
            symbol_counts[text_indices] - segment_indices * SEGMENT_BYTES, SEGMENT_BYTES
        )
        nats = [
            self._read(words, starts[batch], lengths[batch])
            for batch in chunk_slices(lengths, _BATCH_BYTES)
        ]
        return np.bincount(text_indices, np.concatenate(nats)) / np.log(2)

    def _read(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score segments in parallel, one byte of each per step, and return their code lengths in nats.

        Each segment has separate refinement weights for the eight bit positions, so a byte's bits are processed
        independently. Segments are sorted by descending length, so the active ones always form a prefix.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, active_counts = starts[order], np.searchsorted(
            -lengths[order], -np.arange(lengths.max())
        )
        words_by_step = np.concatenate(
            [words[starts[:count] + step] for step, count in enumerate(active_counts)]
        )
        grams = pa.array(
            words_by_step & low_bytes_mask(max(self.orders) + 1)
        ).dictionary_encode()
        table = self._input_table(grams.dictionary.to_numpy())

        refinement_weights = np.zeros((len(table), 8 * len(starts)), np.float32)
        refinement_weights[0] = _UNIT
        nats = np.zeros(8 * len(starts))
        for gram_indices in np.split(
            grams.indices.to_numpy(), lengths_to_offsets(active_counts)[1:-1]
        ):
            inputs = (
                table.take(gram_indices, axis=1)
                .reshape(len(table), -1)
                .astype(np.float32)
            )
            active = slice(inputs.shape[1])
            inverse_odds = np.exp(
                -np.einsum("pn,pn->n", refinement_weights[:, active], inputs).clip(
                    -30, 30
                )
            )
            inverse_probability = 1 + inverse_odds
            nats[active] += np.log(inverse_probability)
            inputs *= inverse_odds / inverse_probability * (REFINEMENT_RATE * _UNIT**2)
            refinement_weights[:, active] += inputs
        return nats.reshape(-1, 8).sum(axis=1)[np.argsort(order)]

    def _input_table(self, grams: np.ndarray) -> np.ndarray:
        """Build the quantized refinement inputs for each distinct gram: the mixed log odds, then each predictor's."""
        table = np.empty((1 + len(self.orders), len(grams), 8), np.int16)
        weights = self.weights.astype(np.float32)
        int16_max = np.iinfo(np.int16).max
        for start in range(0, len(grams), _GRAMS_PER_STEP):
            batch = slice(start, start + _GRAMS_PER_STEP)
            logits, gates = self.offers(grams[batch])
            table[0, batch] = np.rint(_mix(weights, logits, gates) / _UNIT).clip(
                -int16_max, int16_max
            )
            table[1:, batch] = np.rint(logits / _UNIT)
        return table


def _mix(weights: np.ndarray, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
    return sum(
        gate_weights.take(gates) * logit
        for gate_weights, logit in zip(weights.T, logits)
    )
