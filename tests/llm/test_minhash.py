"""Test MinHash near-duplicate detection against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import minhash, queries
from starcast.llm.components import ConnectedComponents
from starcast.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, words
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
)


def make_text(prefix: str, indices: range) -> str:
    return " ".join(f"{prefix}{i}" for i in indices)


def make_adversarial_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_words = words(1, 120)
    shared_passage = words(2, 80)
    variants = [
        " ".join(word if rng.random() > 0.03 else f"v{i}" for word in base_words)
        for i in range(60)
    ]
    overlapping = [
        " ".join(shared_passage + words(100 + i // 2, 12) + [f"end{i}"])
        for i in range(60)
    ]
    chain = [make_text("c", range(8 * step, 8 * step + 100)) for step in range(12)]
    # One pair at the Jaccard threshold (80 of 100 shingles shared) and one just below it (79 of 100).
    borderline = [
        make_text(prefix, range(n_words))
        for prefix, n_words in [("a", 103), ("a", 83), ("b", 103), ("b", 82)]
    ]
    long_text = make_text("w", range(60_000))
    texts = [
        *variants,
        *overlapping,
        *chain,
        *borderline,
        *["One  two"] * 70,
        "one TWO",
        "É",
        "é",
        long_text,
        f"new {long_text}",
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


def test_groups_match_brute_force_with_small_tiles_and_chunks_and_no_broadcast(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(minhash, "_SHELF_SHINGLES", 3000)
    docs = make_adversarial_corpus()
    with session_settings(spark, NO_BROADCAST):
        groups = find_near_duplicate_groups(
            frame(docs), MinHashConfig(width=4, tile_size=8)
        )
        assert_same_rows(groups, brute_force.find_duplicate_groups(docs, 4))


def test_query_matches_reference_sql(spark, generated_dir):
    assert_matches_sql(
        queries.document_groups(spark, generated_dir),
        queries.DOCUMENT_GROUPS_SQL,
        generated_dir,
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_null_ids(frame):
    text = make_text("w", range(50))
    docs = frame(
        [
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (3, "a"),
            (3, "b"),
            (4, None),
            (None, text),
            (None, text),
        ]
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        frame([(1, text), (3, "b"), (4, None), (None, text), (None, text)]),
    )


def test_empty_input_returns_no_groups(frame):
    assert collect_rows(find_near_duplicate_groups(frame([]))) == []


def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    config = MinHashConfig(width=1)

    def make_signatures(n_words: int) -> pa.Array:
        texts = pa.array(
            [make_text(f"d{doc_id}w", range(n_words)) for doc_id in range(500)]
        )
        return config.sketcher()(texts).field("signature")

    assert all(
        config.sequential_test()(make_signatures(50), make_signatures(40)).to_pylist()
    )
    assert not any(
        config.sequential_test()(make_signatures(50), make_signatures(20)).to_pylist()
    )


def test_min_matches_is_smallest_count_where_posterior_reaches_miss_probability():
    config = MinHashConfig(miss_probability=1e-3)
    similarity = np.linspace(0, 1, 200_001)
    match_prob = similarity + (1 - similarity) / 256

    def posterior(n_matches: int, n_hashes: int) -> float:
        density = match_prob**n_matches * (1 - match_prob) ** (n_hashes - n_matches)
        return density[similarity >= config.threshold].sum() / density.sum()

    for stage, min_matches in enumerate(config.sequential_test().needed, 1):
        assert (
            posterior(min_matches - 1, 32 * stage)
            < 1e-3
            <= posterior(min_matches, 32 * stage)
        )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_match_brute_force_on_path_and_star_graphs(
    table, links_per_task
):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 190)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    nodes = table(
        [(node, node) for node in range(200)], "node bigint, component bigint"
    )
    components_df = ConnectedComponents(
        table(edges, "a bigint, b bigint").repartition(5), links_per_task
    ).relabel(nodes)
    assert dict(collect_rows(components_df)) == brute_force.connected_components(
        range(200), edges
    )
