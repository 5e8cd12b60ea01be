"""An inverted multi-index of vectors (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector is quantised with a separate codebook, and the resulting centroid pair is the vector's *cell*.
Two small codebooks define a large number of cells, which a query can probe in order without enumerating them all.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from facetide.llm.frames import MaterializedTable, store
from facetide.operators.ordering import top_n_per_group

_ROWS_PER_CELL = 32

# Limits the broadcast array of cell sizes to 8 MiB.
_MAX_CENTROIDS = 1_024

# Approximate codebooks are sufficient because the number of cells to probe is calibrated afterwards.
_KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class MultiIndex:
    """A vector index with two ``codebooks``, ``cell_sizes`` per centroid pair, and ``entries`` (id, embedding, cell)."""

    codebooks: np.ndarray
    cell_sizes: np.ndarray
    entries: DataFrame

    @classmethod
    def of(cls, codebooks: np.ndarray, entries: DataFrame) -> "MultiIndex":
        """Create an index from materialized entries, counting the entries in each cell."""
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.shape[1] ** 2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, cell_sizes, entries)

    def contenders(self, k: int) -> "MultiIndex":
        """Prune duplicate vectors that cannot appear in any query's top ``k`` results.

        Identical vectors tie, and ties are broken by the smaller id. Only the first ``k + 1`` copies of a vector are
        needed, as one of them may be the query itself. Hashes are counted first so that only vectors with more copies
        than that are shuffled.
        """
        hashed = self.entries.withColumn("hash", xxhash64("embedding"))
        frequent_hashes = store(
            hashed.groupBy("hash")
            .agg(count("*").alias("copies"))
            .filter(col("copies") > k + 1)
        )
        if not frequent_hashes.count:
            return self
        with_counts = frequent_hashes.joined_to(hashed, "hash", "left")
        is_rare = col("copies").isNull()
        rare_entries, duplicates = (
            with_counts.filter(condition).select(*self.entries.columns)
            for condition in (is_rare, ~is_rare)
        )
        retained_duplicates = store(
            top_n_per_group(duplicates, ["cell", "embedding"], ["vec_id"], k + 1).drop(
                "place"
            )
        ).rows
        return self.of(self.codebooks, rare_entries.unionByName(retained_duplicates))


def prepare_vectors(vectors: DataFrame) -> MaterializedTable:
    """Materialize one valid ``embedding`` per ``vec_id``. Single-precision vectors are only upcast during scoring.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or non-finite component.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    return store(_deduplicate_by_id(_filter_valid_vectors(vectors)))


def sample_vectors(vectors: DataFrame, num_vectors: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` of the ``num_vectors`` vectors by hashing their ids."""
    bucket = pmod(xxhash64("vec_id"), lit(max(1, num_vectors)))
    return (
        vectors.filter(bucket < sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def as_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Truncated components would only multiply zeros."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def build_index(vectors: DataFrame, training_rows: int = 32_768) -> MultiIndex:
    """Index the vectors that ``prepare_vectors`` would keep, fitting codebooks on at most ``training_rows`` samples."""
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors, dim = valid_vectors.agg(
        count_distinct("vec_id"), F.max(size("embedding"))
    ).first()
    deduplicated = _deduplicate_by_id(valid_vectors)
    half_dim = math.ceil((dim or 1) / 2)
    num_centroids = min(_MAX_CENTROIDS, math.isqrt(num_vectors // _ROWS_PER_CELL) + 1)
    sample = as_matrix(
        sample_vectors(deduplicated, num_vectors, training_rows)[
            "embedding"
        ].combine_chunks(),
        2 * half_dim,
    )
    codebooks = np.stack(
        [_fit_codebook(half, num_centroids) for half in np.hsplit(sample, 2)]
    )

    @arrow_udf("int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _nearest_centroids,
            np.hsplit(as_matrix(embeddings, 2 * half_dim), 2),
            codebooks,
        )
        return pa.array(first_codes * num_centroids + second_codes, pa.int32())

    return MultiIndex.of(
        codebooks,
        store(deduplicated.withColumn("cell", assign_cells("embedding"))).rows,
    )


def traverse_cells(codebooks: np.ndarray, query: np.ndarray) -> Iterator[int]:
    """Yield all cells in ascending order of the summed distance from the query's halves to the cell's centroids.

    Distance is the negative inner product. With both codebooks sorted by distance, the next pair is always adjacent
    to a visited one, so a heap only needs to track that frontier.
    """
    distances = -np.einsum("hcd,hd->hc", codebooks, query.reshape(2, -1))
    first_codes, second_codes = np.argsort(distances, kind="stable").tolist()
    first_distances, second_distances = np.sort(distances).tolist()
    num_centroids = len(first_codes)
    frontier = [(first_distances[0] + second_distances[0], 0, 0)]
    while frontier:
        _, i, j = heappop(frontier)
        yield first_codes[i] * num_centroids + second_codes[j]
        if j + 1 < num_centroids:
            heappush(frontier, (first_distances[i] + second_distances[j + 1], i, j + 1))
        if j == 0 and i + 1 < num_centroids:
            heappush(frontier, (first_distances[i + 1] + second_distances[0], i + 1, 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    ((_, input_type),) = vectors.select("embedding").dtypes
    embedding = col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    typed_vectors = vectors.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed_vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 1_024 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means on the distinct points, so a heavily duplicated vector gets at most one centroid."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (num_centroids, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, component, num_centroids) for component in points.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
