"""Array helpers for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits, for multiplicative hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column without nulls, end to end, and their bounds: value ``i`` ends at ``bounds[i + 1]``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when they are laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give item ``i`` ``counts[i]`` members, and return each member's item and its number there, from 0."""
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) - lengths_to_offsets(counts)[items]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at each byte, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit value."""
    mixed = values * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def chunk_slices(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a sequence of items into runs that exceed ``size`` in length by less than their last item."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
    )
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(lengths)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones with about ``size`` bytes of ``text``. None is empty, and no text is cut."""
    for batch in batches:
        _, bounds = flatten_bytes(batch["text"])
        for rows in chunk_slices(np.diff(bounds), size):
            yield batch[rows]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream batches that are sorted by an integer column as groups of batches, without holding a group in memory."""

    def cut_where_key_changes() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for first, end in pairwise([0, *changes.tolist(), len(batch)]):
                yield batch[first:end]

    return groupby(cut_where_key_changes(), lambda batch: batch[key][0].as_py())
