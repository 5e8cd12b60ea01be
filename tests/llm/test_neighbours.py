from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from facetide.llm.multi_index import build_index, traverse_cells, prepare_vectors
from facetide.llm.neighbours import calibrate, nearest_neighbours
from facetide.llm.queries import nearest_embeddings
from tests.llm.corpus import table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(neighbours, vectors, query_ids, k):
    """Validate ordering, ranks and scores, and return recall@k against the exact nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours, key=lambda row: row.rank):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(-scores[r.vec_id], r.vec_id) for r in rows}
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(scores, key=lambda i: (-scores[i], i))[:k])
        )
    return hits / k / len(rows_by_query)


def test_cells_are_traversed_by_ascending_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = rng.normal(size=(2, 9, 3))
    query = rng.normal(size=6)
    distances = -np.add.outer(
        codebooks[0] @ query[:3], codebooks[1] @ query[3:]
    ).ravel()
    assert list(traverse_cells(codebooks, query)) == np.argsort(distances).tolist()


def test_query_meets_recall_target(spark, larger_data):
    embeddings = pq.read_table(f"{larger_data}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    neighbours = nearest_embeddings(spark, larger_data).collect()
    assert (
        validate_and_compute_recall(
            neighbours, vectors, [i for i in vectors if i % 20 == 0], 20
        )
        >= 0.9
    )


def test_heavily_duplicated_vector_among_clusters_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 15))[rng.integers(40, size=3_000)] + 0.2 * rng.normal(
        size=(3_000, 15)
    )
    matrix *= rng.uniform(0.5, 2, (3_000, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.cell_sizes.sum() == index.entries.count() == 3_000
    assert index.contenders(10).cell_sizes.sum() == 2_011
    assert (
        calibrate(index, prepare_vectors(queries_df), 10, 0.95, 100).cells
        < np.count_nonzero(index.cell_sizes) / 2
    )

    neighbours = nearest_neighbours(
        index, queries_df, 10, calibration_queries=100, block_rows=200
    ).collect()
    assert (
        validate_and_compute_recall(neighbours, vectors, range(0, 3_000, 10), 10) >= 0.9
    )
    assert sorted(row.vec_id for row in neighbours if row.query_id == 0) == list(
        range(3, 33, 3)
    )


@pytest.mark.parametrize("query_type", ["float", "double"])
def test_float32_vectors_are_stored_unchanged_and_scored_in_float64(spark, query_type):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(200, 7)).astype(np.float32).tolist()
        )
    )
    index = build_index(
        table(spark, vectors.items(), "vec_id long, embedding array<float>")
    )
    assert dict(index.entries.dtypes)["embedding"] == "array<float>"
    queries_df = table(
        spark, list(vectors.items())[:20], f"vec_id long, embedding array<{query_type}>"
    )
    assert (
        validate_and_compute_recall(
            nearest_neighbours(index, queries_df, 5).collect(), vectors, range(20), 5
        )
        >= 0.9
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [2.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 or vec_id >= 10"), 20
    ).collect()
    assert sorted(neighbours) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize(
    "indexed", [[], [(1, [1.0, 2.0])]], ids=["nothing", "only the query"]
)
def test_returns_empty_result_without_candidates(spark, indexed):
    index = build_index(make_vectors_df(spark, indexed))
    assert (
        nearest_neighbours(
            index, make_vectors_df(spark, [(1, [1.0, 2.0])]), 5
        ).collect()
        == []
    )
    assert nearest_neighbours(index, make_vectors_df(spark, []), 5).collect() == []
