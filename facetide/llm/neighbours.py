"""Approximate nearest neighbours by inner product, for any number of queries against an inverted multi-index.

Index entries are ordered by cell and partitioned into equal-sized blocks, so a large cell spans several blocks. Each
query is routed to the blocks containing the cells it probes. The entries in those cells are reranked by exact inner
product, and only each block's top candidates are passed to the final ranking.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, xxhash64

from facetide.llm.arrays import lengths_to_offsets, expand_counts, iter_sorted_groups
from facetide.llm.frames import MaterializedTable
from facetide.llm.multi_index import (
    MultiIndex,
    as_matrix,
    sample_vectors,
    traverse_cells,
    prepare_vectors,
)
from facetide.operators.ordering import top_n_per_group

_QUERY_BATCH_SIZE = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell int"

# Bound on how much summation order can change an inner product, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of non-empty ``cells`` to probe per query, and the resulting ``recall`` against brute-force search."""

    cells: int
    recall: float


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    calibration_queries: int = 256,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find ``k`` approximate neighbours per query. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``. A query never matches its own id. Up to ``calibration_queries``
    queries are first searched by brute force to determine how many cells to probe for the target ``recall``. A query
    probes more cells if needed to find ``k`` entries. If the index has fewer than that, all of them are returned.

    The score is the double-precision inner product of the original vectors. Ties are broken by the smaller id. Null,
    zero, non-finite and duplicate rows are handled as in ``prepare_vectors``. If either input is empty, so is the result.
    """
    spark = queries.sparkSession
    valid_queries = prepare_vectors(queries)
    index = index.contenders(k)
    calibration = calibrate(index, valid_queries, k, recall, calibration_queries)
    dim = 2 * index.codebooks.shape[2]
    block_rows = min(
        block_rows,
        int(index.cell_sizes.sum()) // spark.sparkContext.defaultParallelism + 1,
    )
    layout = spark.sparkContext.broadcast(
        (index.codebooks, lengths_to_offsets(index.cell_sizes))
    )

    @arrow_udf("long")
    def assign_blocks(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        offsets = layout.value[1]
        cell_ids = cells.to_numpy()
        return pa.array(
            (
                offsets[cell_ids]
                + hashes.to_numpy() % (offsets[cell_ids + 1] - offsets[cell_ids])
            )
            // block_rows
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, offsets = layout.value
        cell_sizes = np.diff(offsets).tolist()
        for batch in _split_query_batches(batches):
            vectors = as_matrix(batch["embedding"], dim)
            probes = [
                _select_probe_cells(
                    traverse_cells(codebooks, vector),
                    cell_sizes,
                    calibration.cells,
                    k + 1,
                )
                for vector in vectors
            ]
            yield _assign_queries_to_blocks(batch, probes, offsets, block_rows)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in iter_sorted_groups(batches, "block"):
            entry_batches, block = [], None
            for batch in group:
                if len(entries := batch.filter(batch["cell"].is_valid())):
                    entry_batches.append(entries)
                for query_batch in _split_query_batches(
                    [batch.filter(batch["cell"].is_null())] if entry_batches else []
                ):
                    block = block or _Block.of(pa.concat_batches(entry_batches), dim, k)
                    vectors = as_matrix(query_batch["embedding"], dim)
                    yield block.best(
                        query_batch["vec_id"].to_numpy(),
                        vectors,
                        block.scan(vectors, query_batch["cells"]),
                    )

    entries = index.entries.withColumn(
        "block", assign_blocks("cell", xxhash64("vec_id"))
    )
    num_partitions = min(
        valid_queries.count // _QUERY_BATCH_SIZE + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned_queries = valid_queries.rows.repartition(num_partitions, "vec_id")
    routed_queries = partitioned_queries.mapInArrow(
        route_queries,
        f"{partitioned_queries.schema.toDDL()}, block long, cells array<int>",
    )
    colocated = entries.unionByName(
        routed_queries, allowMissingColumns=True
    ).repartition("block")
    candidates = colocated.sortWithinPartitions(
        "block", col("cell").isNull()
    ).mapInArrow(rerank, _CANDIDATE_SCHEMA)
    return _rank_candidates(candidates, k).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def calibrate(
    index: MultiIndex,
    queries: MaterializedTable,
    k: int,
    recall: float,
    sample_size: int,
) -> ProbeCalibration:
    """Estimate how many cells to probe for the target ``recall`` by brute-force searching a sample of queries."""
    sample = sample_vectors(queries.rows, queries.count, sample_size)
    dim = 2 * index.codebooks.shape[2]
    ids = sample["vec_id"].to_numpy()
    vectors = as_matrix(sample["embedding"].combine_chunks(), dim)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = _Block.of(batch, dim, k)
            yield block.best(ids, vectors, vectors @ block.vectors.T)

    ground_truth = (
        _rank_candidates(
            index.entries.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
        )
        .select("query_id", "cell")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    probe_depths = []
    for query_id, vector in zip(ids, vectors):
        cell_scores = np.add.outer(
            *np.einsum("hcd,hd->hc", index.codebooks, vector.reshape(2, -1))
        ).ravel()
        nonempty_scores = cell_scores[index.cell_sizes > 0]
        probe_depths += [
            np.count_nonzero(nonempty_scores >= cell_scores[cell])
            for cell in true_cells[query_ids == query_id]
        ]
    if not probe_depths:
        return ProbeCalibration(len(index.cell_sizes), 1.0)
    num_probes = int(np.quantile(probe_depths, recall, method="higher"))
    return ProbeCalibration(
        num_probes, float(np.mean(np.array(probe_depths) <= num_probes))
    )


@dataclass(frozen=True)
class _Block:
    """A block of index entries sorted by cell, searched for each query's top ``count`` matches."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray
    count: int

    @classmethod
    def of(cls, entries: pa.RecordBatch, dim: int, k: int) -> "_Block":
        entries = entries.sort_by("cell")
        vectors = as_matrix(entries["embedding"], dim)
        return cls(entries["vec_id"].to_numpy(), entries["cell"].to_numpy(), vectors, k)

    def scan(self, queries: np.ndarray, probes: pa.ListArray) -> np.ndarray:
        """Compute the query-by-entry inner product matrix. Entries outside a query's probed cells score -inf."""
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        query_idx = expand_counts(probes.value_lengths().to_numpy())[0]
        probed_cells = probes.flatten().to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        cells, group_starts = np.unique(probed_cells[order], return_index=True)
        starts, ends = np.searchsorted(self.cells, [cells, cells + 1])
        for query_rows, start, end in zip(
            np.split(query_idx[order], group_starts[1:]), starts, ends
        ):
            scores[query_rows, start:end] = (
                queries[query_rows] @ self.vectors[start:end].T
            )
        return scores

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top ``count`` entries for each query.

        Rounding in a matrix product varies by position, which would break ties arbitrarily. ``scores`` is therefore
        only used to shortlist candidates, which are then rescored by summing their components in a fixed order.
        """
        scores[query_ids[:, None] == self.ids] = -np.inf
        kth = max(0, len(self.ids) - self.count)
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self.vectors, axis=1).max()
        )
        threshold = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
        )
        query_idx, entry_idx = np.nonzero(scores >= threshold[:, None])
        exact_scores = np.zeros(len(query_idx))
        for query_component, entry_component in zip(queries.T, self.vectors.T):
            exact_scores += query_component[query_idx] * entry_component[entry_idx]
        top_idx = np.lexsort((self.ids[entry_idx], -exact_scores, query_idx))[
            expand_counts(np.bincount(query_idx))[1] < self.count
        ]
        query_idx = query_idx[top_idx]
        entry_idx = entry_idx[top_idx]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": self.ids[entry_idx],
                "score": exact_scores[top_idx],
                "cell": self.cells[entry_idx],
            }
        )


def _split_query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch.slice(start, _QUERY_BATCH_SIZE)


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], min_cells: int, min_entries: int
) -> np.ndarray:
    """Take non-empty cells until both ``min_cells`` and ``min_entries`` are reached, and return them sorted by id."""
    probed_cells, num_entries = [], 0
    for cell in cells:
        if cell_sizes[cell]:
            probed_cells.append(cell)
            num_entries += cell_sizes[cell]
            if len(probed_cells) >= min_cells and num_entries >= min_entries:
                break
    return np.sort(np.array(probed_cells, np.int32))


def _assign_queries_to_blocks(
    queries: pa.RecordBatch,
    probes: list[np.ndarray],
    offsets: np.ndarray,
    block_rows: int,
) -> pa.RecordBatch:
    """Return one row per (query, block) pair, listing the query's probed cells that overlap the block."""
    query_idx = expand_counts(np.array([len(cells) for cells in probes]))[0]
    cell_ids = np.concatenate(probes)
    first_block = offsets[cell_ids] // block_rows
    last_block = (offsets[cell_ids + 1] - 1) // block_rows
    probe_idx, block_offset = expand_counts(last_block - first_block + 1)
    query_idx = query_idx[probe_idx]
    cell_ids = cell_ids[probe_idx]
    block_ids = first_block[probe_idx] + block_offset
    group_starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(block_ids, prepend=-1)
    )
    cells = pa.ListArray.from_arrays(
        np.append(group_starts, len(cell_ids)).astype(np.int32), cell_ids
    )
    return (
        queries.take(query_idx[group_starts])
        .append_column("block", pa.array(block_ids[group_starts]))
        .append_column("cells", cells)
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
