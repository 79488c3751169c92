"""Test that the grid order join finds the same pairs as brute force while pruning distant blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.llm import queries
from starcast.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from starcast.llm.tasks.grid_order import BlockJoin
from tests.llm import brute_force
from tests.llm.made_up import EMBEDDING_SCHEMA, INVALID_VECTORS
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    squared_norms = (vectors**2).sum(axis=1)
    adjacency = (
        vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms)) >= 0.9
    )
    component_ids = brute_force.connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]


def test_groups_match_brute_force_with_many_blocks_and_skewed_groups(spark, frame):
    rng = np.random.default_rng(0)
    angles = np.arange(8)[:, None] * 0.4
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((8, 8))])
    near_duplicates = rng.normal(size=10) + rng.normal(0, 0.2, (150, 10))
    vectors = rng.permutation(
        np.vstack(
            [rng.normal(size=(500, 10)), chain, near_duplicates, np.ones((300, 10))]
        )
    )
    with session_settings(spark, NO_BROADCAST):
        actual = find_near_duplicate_vectors(
            frame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA), block_size=30
        )
        assert_same_rows(actual, brute_force_dedup(vectors))


def test_edge_case_vectors_and_similarity_threshold_boundary(frame):
    # Vectors 1 and 2 have a cosine similarity of exactly 0.9, and 3 falls short by about 1e-9.
    # The squared norms of 4 and 5 overflow and underflow a double.
    valid_vectors = [
        [3.0, 1.0, 0.0, 0.0],
        [3.0, 0.0, 1.0, 0.0],
        [3.0, 0.0, 0.0, 1.00000001],
    ]
    valid_vectors += [[0.0, 0.0, -1e200, 0.0], [0.0, 0.0, -1e-200, 0.0]]
    rows = [
        *enumerate(valid_vectors, 1),
        (1, valid_vectors[0]),
        (None, valid_vectors[0]),
        *enumerate(INVALID_VECTORS * 2, 10),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    expected += [(None, 0, None, True)]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(INVALID_VECTORS * 2, 10)
    ]
    assert_same_rows(
        find_near_duplicate_vectors(frame(rows, EMBEDDING_SCHEMA)), expected
    )


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [
        *np.random.default_rng(0).normal(size=(1500, 12)).tolist(),
        None,
        [0.0] * 12,
        [None] * 12,
    ]
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_sql(
        queries.embedding_groups(spark, str(tmp_path)),
        queries.EMBEDDING_GROUPS_SQL,
        str(tmp_path),
    )


def test_empty_input_returns_no_groups(frame):
    assert collect_rows(find_near_duplicate_vectors(frame([], EMBEDDING_SCHEMA))) == []


def test_only_adjacent_blocks_are_paired_in_one_dimension(table):
    blocks = [
        (block, [{"leading": [float(block)]}, {"leading": [block + 0.9]}])
        for block in range(300)
    ]
    pairs = find_candidate_block_pairs(
        table(blocks, "block bigint, members array<struct<leading:array<double>>>"),
        300,
        1,
        0.5,
    )
    assert_same_rows(pairs, [(i, j) for i in range(300) for j in (i, i + 1) if j < 300])


def test_block_join_prunes_distant_intervals_without_missing_close_pairs():
    points = np.linspace(0, 40, 4096)
    comparison_counts = np.zeros((4096, 4096), int)
    for rows, columns in BlockJoin(0.9, 0.5).close_intervals(
        points[None], slice(0, 4096), slice(0, 4096)
    ):
        comparison_counts[rows, columns] += 1
    assert (
        comparison_counts[np.triu(abs(points[:, None] - points) <= 0.5)] == 1
    ).all() and comparison_counts.mean() < 0.25
