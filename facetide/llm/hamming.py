"""Link 64-bit fingerprints within a Hamming radius using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower bound on their
distance from each other. A table of distances to many pivots therefore prunes most pairs, and only the remaining
candidates are compared (Micó, Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating
Search Algorithm", 1994).

A single table over the whole corpus would still visit every pair, so fingerprints are first partitioned into small
cells. When the bits that vary within a cell are split across ``radius + 1`` masks, any two fingerprints within the
radius match under at least one mask. Oversized cells are split this way recursively, so no edge is lost regardless
of data size or skew.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from facetide.llm.frames import store

CELL_SIZE = 2_048

_PIVOTS = 32
_MEMBERS_PER_TABLE = 32_768


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connected components as all pairs within ``radius``.

    ``fingerprint`` must be unique. Each pivot table emits a spanning forest to avoid listing all pairs in a dense
    cluster.
    """
    members, max_rows = _partition_into_cells(fingerprints, radius, cell_size)
    num_tables = max(1, math.ceil(max_rows / _MEMBERS_PER_TABLE))

    def build_edges(cells: pa.Table) -> pa.Table:
        high, low = _build_spanning_forest(
            cells["cell"].to_numpy(), cells["fingerprint"].to_numpy(), radius
        )
        return pa.table({"high": high, "low": low})

    bucketed = members.withColumn("table", pmod("cell", lit(num_tables)))
    return bucketed.groupBy("table").applyInArrow(build_edges, "high long, low long")


def _partition_into_cells(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to cells so that every pair within ``radius`` shares a cell.

    Returns the (``cell``, ``fingerprint``) rows and an upper bound on their count.
    """
    bits = np.int64(1) << np.arange(64)
    initial_masks = np.array(
        [np.bitwise_or.reduce(bits[i :: radius + 1]) for i in range(radius + 1)]
    )
    with_masks = fingerprints.select(
        lit(0).alias("cell"), "fingerprint", lit(initial_masks).alias("masks")
    )
    leaf_cells, max_rows = [], 0
    while True:
        exploded = with_masks.select(
            "cell", "fingerprint", explode("masks").alias("mask")
        )
        child_cell = xxhash64(
            "cell", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        members = store(exploded.select(child_cell.alias("cell"), "fingerprint"))
        max_rows += members.count

        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = members.rows.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        splittable = cell_stats.filter(
            (col("size") > cell_size) & (bit_count("varying") > radius)
        )
        oversized = store(
            splittable.select(
                "cell", _split_bit_mask(col("varying"), radius + 1).alias("masks")
            )
        )
        if not oversized.count:
            return reduce(DataFrame.union, leaf_cells, members.rows), max_rows
        with_masks = oversized.joined_to(members.rows, "cell", "left")
        leaf_cells.append(with_masks.filter(col("masks").isNull()).drop("masks"))


def _split_bit_mask(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across an array of ``num_masks`` masks."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    all_bits = transform(
        sequence(lit(0), lit(63)), lambda shift: call_function("shiftleft", one, shift)
    )
    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(mask_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint (column) to each of a fixed set of random pivots (row)."""
    pivots = np.frombuffer(np.random.default_rng(0).bytes(8 * _PIVOTS), np.uint64)
    return np.bitwise_count(pivots[:, None] ^ fingerprints.view(np.uint64)).view(
        np.int8
    )


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search multiple cells at once and pair each non-root fingerprint with the smallest one in its component.

    Rows are sorted by cell, largest first, so the cells with a pair ``gap`` positions apart form a prefix of the table.
    """
    _, cell_ids, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    order = np.lexsort((cell_ids, -sizes[cell_ids]))
    cell_ids = cell_ids[order]
    fingerprints = fingerprints[order]
    pivot_distances = compute_pivot_distances(fingerprints)
    bits = fingerprints.view(np.uint64)
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for gap in range(1, sizes.max()):
        end = sizes[sizes > gap].sum()
        lower_bounds = np.abs(
            pivot_distances[:, gap:end] - pivot_distances[:, : end - gap]
        ).max(axis=0)
        candidates = np.flatnonzero(
            (lower_bounds <= radius) & (cell_ids[gap:end] == cell_ids[: end - gap])
        )
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + gap]) <= radius
        ]
        roots = _union_roots(roots, node_ids[matches], node_ids[matches + gap])
    has_parent = roots != np.arange(len(unique_fingerprints))
    return unique_fingerprints[has_parent], unique_fingerprints[roots[has_parent]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a fully path-compressed union-find forest, where each tree's root is its smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
