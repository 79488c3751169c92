"""Brute-force reference implementations of several operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles. A non-empty text with fewer words yields a single shingle."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_duplicate_groups(docs: list[tuple], width: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` from all-pairs Jaccard similarity of ``(doc_id, text)`` rows."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}

    def is_near_duplicate(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)

    component_ids = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
