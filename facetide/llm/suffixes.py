"""Longest previous factors from a suffix array (Crochemore and Ilie, "Computing Longest Previous Factor", 2008).

A suffix shares its longest common prefixes with its neighbours in the suffix array. Its longest match in an earlier
document is therefore with the nearest preceding or following suffix that has a smaller document id.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, max_length: int
) -> np.ndarray:
    """For each suffix of ``data`` at ``starts``, return its longest match length among those with a smaller doc id.

    Lengths are capped at ``max_length``, and each suffix must have at least that many bytes. Later bytes cannot affect
    the result, so they are excluded from the sort key.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    sort_keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(max_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.intp)
    factors = np.zeros(len(starts), np.intp)
    for order in (suffix_array, suffix_array[::-1]):
        neighbours = previous_smaller_indices(doc_ids[order])
        current = order[neighbours >= 0]
        earlier = order[neighbours[neighbours >= 0]]
        lcp_lengths = _common_prefix_lengths(
            prefixes.take(current, axis=0), prefixes.take(earlier, axis=0)
        )
        factors[current] = np.maximum(factors[current], lcp_lengths)
    return factors


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if there is none.

    Each search ascends a min segment tree until a left sibling contains a smaller value, then descends into that
    sibling. Most searches finish immediately, and the worst case is O(log n) steps.
    """
    min_tree = [values]
    while len(min_tree[-1]) > 1:
        min_tree.append(np.minimum(min_tree[-1][:-1:2], min_tree[-1][1::2]))
    result = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, level in enumerate(min_tree):
        node = pending >> height
        has_smaller_sibling = (node & 1).astype(bool) & (
            level.take(node - 1, mode="clip") < values[pending]
        )
        resolved = pending[has_smaller_sibling]
        node = node[has_smaller_sibling] - 1
        for child_level in reversed(min_tree[:height]):
            node = 2 * node + (child_level[2 * node + 1] < values[resolved])
        result[resolved] = node
        pending = pending[~has_smaller_sibling]
    return result


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        left.shape[1],
    )
