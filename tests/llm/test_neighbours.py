"""Test graph-based approximate nearest neighbour search for high recall, exact scores and result ordering."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.neighbours import GraphIndex
from starcast.llm.tables import read_table
from tests.llm.made_up import EMBEDDING_SCHEMA, INVALID_VECTORS
from tests.support import assert_same_rows, get_data_dir, collect_rows


def brute_force_knn(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_k, 1)
        ]
    return rows


def assert_high_recall(actual: list[tuple], vectors: dict) -> None:
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        math.isclose(score, np.dot(vectors[query_id], vectors[vec_id]), rel_tol=1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_query_has_high_recall(spark):
    vectors = dict(collect_rows(read_table(spark, get_data_dir("sf0.1"), "embeddings")))
    assert_high_recall(
        collect_rows(queries.nearest_embeddings(spark, get_data_dir("sf0.1"))), vectors
    )


def test_recall_across_shards_with_clusters_varying_norms_and_duplicate_vectors(frame):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(25, 24)).repeat(80, axis=0) + rng.normal(
        0, 0.1, (2000, 24)
    )
    matrix = np.vstack(
        [clustered * rng.lognormal(0, 0.5, (2000, 1)), np.full((1000, 24), 2.0)]
    )
    vectors = dict(enumerate(rng.permutation(matrix).tolist()))
    df = frame(vectors.items(), EMBEDDING_SCHEMA)
    index = GraphIndex.build(df, shard_size=800)
    assert index.n_shards == 4
    assert_high_recall(
        collect_rows(index.search(df.where("vec_id % 20 = 0"), 20, block_size=60)),
        vectors,
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(frame):
    vectors = {
        1: [1.0, 0.0, 0.0, 0.0],
        2: [1.0, 5.0, 0.0, 0.0],
        3: [1.0, 0.0, 0.0, 0.0],
        4: [-2.0, 0.0, 0.0, 0.0],
    }
    df = frame(
        [
            *vectors.items(),
            (1, vectors[1]),
            (None, vectors[1]),
            *enumerate(INVALID_VECTORS, 10),
        ],
        EMBEDDING_SCHEMA,
    )
    index = GraphIndex.build(df)
    assert_same_rows(index.search(df, 20), brute_force_knn(vectors, list(vectors), 20))
    assert collect_rows(index.search(frame([(1, [1.0])], EMBEDDING_SCHEMA), 20)) == []


def test_large_norm_outlier_does_not_degrade_recall(frame):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(600, 8)).tolist())
    ) | {601: [1e60] * 8}
    df = frame(vectors.items(), EMBEDDING_SCHEMA)
    assert_high_recall(
        collect_rows(GraphIndex.build(df).search(df.where("vec_id % 20 = 0"), 20)),
        vectors,
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_candidates(frame, rows):
    assert (
        collect_rows(
            GraphIndex.build(frame(rows, EMBEDDING_SCHEMA)).search(
                frame(rows, EMBEDDING_SCHEMA), 20
            )
        )
        == []
    )
