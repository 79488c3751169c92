"""Union-find over the edges found by one task, so that it returns a spanning forest instead of every pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets of nodes numbered from 0. ``roots`` maps each node to the smallest node in its set."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def contract_links(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges, about ``limit`` at a time, linking each ``node`` to its component's smallest node, ``other``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(
        np.concatenate(pa.concat_batches(edge_batches).columns), return_inverse=True
    )
    forest = UnionFind(len(node_ids))
    forest.unite(*endpoints.reshape(2, -1))
    return pa.record_batch({"node": node_ids, "other": node_ids[forest.roots]}).filter(
        node_ids != node_ids[forest.roots]
    )
