"""Tests that sharded HNSW search has high recall, exact scores and deterministic ordering."""

from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.hnsw import Graph
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.corpus import table, with_colliding_columns
from tests.support.tables import values

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(
    neighbours_df, ids: np.ndarray, vectors: np.ndarray, k: int
) -> float:
    """Validate the result's ranks, scores and ordering, and return recall@k against brute-force search."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(neighbours_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]], rel=1e-12
        )
    assert sorted(neighbours_by_query) == sorted(ids[ids % 20 == 0])
    assert all(
        len(set(neighbours)) == k and neighbours == sorted(neighbours)
        for neighbours in neighbours_by_query.values()
    )
    ground_truth = {
        query_id: brute_force.find_nearest_ids(ids, vectors, index_by_id[query_id], k)
        for query_id in neighbours_by_query
    }
    return np.mean(
        [
            vec_id in ground_truth[query_id]
            for query_id, neighbours in neighbours_by_query.items()
            for _, vec_id in neighbours
        ]
    )


def test_recall_on_sample(spark, sample, sample_rows):
    rows = sample_rows("embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, sample), ids, vectors, 20
        )
        >= 0.99
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    ids = np.arange(4500)
    vectors = (
        (rng.normal(size=(4500, 24)) * rng.lognormal(0, 0.5, (4500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = 4 * vectors[0]
    vectors_df = table(spark, VECTORS_SCHEMA, zip(ids.tolist(), vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, shard_rows=1600),
        vectors_df.where("vec_id % 20 = 0"),
        10,
        block_rows=100,
    )
    assert validate_and_compute_recall(neighbours_df, ids, vectors, 10) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, -0.0]),
        (13, [1, None]),
        (14, [nan, 1]),
        (15, [-inf, 1]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 1]),
        (1, [7, 7]),
        (4, [1, 1, 1]),
    ]
    vectors_df = with_colliding_columns(
        table(spark, VECTORS_SCHEMA, invalid_rows + valid_rows)
    )
    index = build_index(vectors_df)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id NOT BETWEEN 1 AND 3"), 20
    )
    assert values(neighbours_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert find_nearest_neighbours(index, vectors_df.limit(0), 20).isEmpty()


def test_empty_index_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        build_index(table(spark, VECTORS_SCHEMA, [])),
        table(spark, VECTORS_SCHEMA, [(0, [1])]),
        5,
    ).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 17, 300])
def test_every_graph_node_is_reachable(size):
    vectors = (
        np.random.default_rng(size).normal(size=(size, 3))
        * np.logspace(-3, 30, size)[:, None]
    )
    assert sorted(
        Graph.build(vectors, degree=4, breadth=8).search(vectors[:1], size)[0]
    ) == list(range(size))
