"""Test multi-index nearest-neighbour search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows
from thermoline.llm.multi_index import MultiIndex
from thermoline.llm.neighbours import SearchConfig, find_nearest_neighbours


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        cell=pa.string(),
    )


def test_high_recall_and_exact_scores_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    vectors = 2 * rng.normal(size=(20, 16))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    vectors = vectors.astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(calibration_queries=60, shard_rows=200, block_queries=50)
    neighbours = defaultdict(list)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    for query_id, _, vec_id, score in sorted(
        collect_rows(find_nearest_neighbours(embeddings_df, queries_df, 10, config))
    ):
        neighbours[query_id].append((score, vec_id))

    hits = 0
    for query_id in range(0, 3000, 10):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        scores, ids = zip(*neighbours[query_id])
        assert neighbours[query_id] == sorted(neighbours[query_id]) and len(ids) == 10
        assert np.allclose(scores, distances[list(ids)], rtol=1e-12, atol=0)
        assert query_id % 3 or list(ids) == expected_ids
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.93 * 3000


def test_duplicate_vectors_break_ties_by_smallest_id_excluding_self(spark):
    embeddings_df = embeddings(
        spark, [*((i, [1, 2]) for i in range(5000)), (-1, [1, 3])]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (-1, 0, 2, 4999)"), k=2
    ).drop("score")
    expected = {-1: [0, 1], 0: [1, 2], 2: [0, 1], 4999: [0, 1]}
    assert_same_rows(
        collect_rows(neighbours_df),
        [
            (query_id, *hit)
            for query_id, ids in expected.items()
            for hit in enumerate(ids, 1)
        ],
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0]), (2, [4, 4]), (3, [1, 5]), (3, [1, 5]), (3, [9, 9])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 1])]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(collect_rows(neighbours_df), [(1, 1, 2, 5.0), (1, 2, 3, 5.0)])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2])]])
def test_returns_no_rows_without_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    )
    assert neighbours_df.isEmpty() and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(1)
    index = MultiIndex.fit(rng.normal(size=(500, 7)), centroids=9)
    query = rng.normal(size=7)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    assert (
        list(index.traverse(query))
        == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    )
    assert len(index.probe(query, np.full(81, 10), candidates=25)) == 3
