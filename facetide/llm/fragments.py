"""Split texts into fragments so identical byte windows can be co-located without shuffling each window separately.

A window's *anchor* is its minimizer: the smallest hash among its substrings of a fixed, shorter length. Identical
windows therefore have identical anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor, and a run of such windows is a *fragment*. Every window
belongs to exactly one fragment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from facetide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    expand_counts,
    hash64,
)

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_RUN = 1 << 15


@dataclass(frozen=True)
class Fragments:
    """Parallel arrays of each fragment's source ``row``, ``start`` in the buffer, number of ``windows`` and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the anchor length in bytes: about half a window, aligned to 64-bit words.

    Shorter anchors cause spurious matches, while longer ones produce more fragments.
    """
    return max(8, window_size // 16 * 8)


def max_windows(window_size: int) -> int:
    """Return the maximum number of windows per fragment. The average is about half of this."""
    return window_size - anchor_length(window_size) + 1


def split_into_fragments(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> Fragments:
    """Split concatenated texts into fragments. Texts shorter than ``window_size`` produce none."""
    anchors = _compute_anchors(data, window_size)
    start_limits = np.maximum(bounds[:-1], bounds[1:] - window_size + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : max(1, len(anchors))] = anchors[1:] != anchors[:-1]
    is_boundary[bounds] = is_boundary[start_limits] = True
    split_points = np.flatnonzero(is_boundary)
    start = split_points[:-1]
    run_lengths = np.diff(split_points)
    row, _ = expand_counts(np.diff(np.searchsorted(split_points, bounds)))

    # The anchor never changes in periodic text, so split long runs. Drop runs whose windows cross a text boundary.
    limit = max_windows(window_size)
    run, chunk = expand_counts(-(-run_lengths // limit) * (start < start_limits[row]))
    start = start[run] + chunk * limit
    return Fragments(
        row[run],
        start,
        np.minimum(run_lengths[run] - chunk * limit, limit),
        anchors[start].view(np.int64),
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    width = lengths.max(initial=1)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return to_binary_array(
        rows[np.tri(width + 1, width, -1, bool)[lengths]], lengths_to_offsets(lengths)
    )


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor at each byte offset where a full window fits in ``data``."""
    words = sliding_uint64(data)
    num_candidates = max_windows(window_size)
    anchors = np.empty(max(0, len(data) - window_size + 1), np.uint64)
    for start in range(0, len(anchors), _RUN):
        num_positions = min(_RUN, len(anchors) - start) + num_candidates - 1
        chunk = words[start : start + _RUN + window_size].copy()
        hashes = hash64(chunk[:num_positions])
        for offset in range(8, anchor_length(window_size), 8):
            hashes = hash64(hashes + chunk[offset : offset + num_positions])
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + _RUN] = hashes
    return anchors
