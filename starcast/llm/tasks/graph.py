"""Batched construction and search of a per-shard Vamana graph with robust pruning (Subramanya et al., 2019)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.tasks.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    l2_normalize,
    row_indices,
    concat_ranges,
)

_SEARCH_BATCH_SIZE = 128
_EXPANDED_PER_STEP = 4
_NO_EDGE = -1
_MAX_POINT_MAGNITUDE = 1e15


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters. Pruning keeps up to ``degree`` edges per node, from a search of width ``beam``.

    An edge is pruned if an already selected neighbour is ``alpha`` times closer to its target than the node is.
    """

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2

    def __call__(self, shards: pa.ListArray) -> pa.StructArray:
        """Build each shard's ``edges`` and entry points (``entries``), as indices into its distinct vectors."""
        graphs = [self._build(_ShardNodes(shard.values)) for shard in shards]
        fields = [
            to_list_array(
                np.concatenate(parts, axis=None, dtype=np.int32),
                lengths_to_offsets([part.size for part in parts]),
            )
            for parts in zip(*graphs)
        ]
        return pa.StructArray.from_arrays(fields, ["edges", "entries"])

    def _build(self, nodes: _ShardNodes) -> tuple[np.ndarray, np.ndarray]:
        """Build the graph by cosine similarity and return its edges and entry points.

        The entry points are a random sample, the vectors with the largest norms, and all nodes with no incoming edge.
        """
        points = l2_normalize(nodes.vectors).astype(np.float32)
        norms = np.linalg.norm(nodes.points, axis=1)
        order = np.random.default_rng(0).permutation(len(points))
        n_entries = self.beam + math.isqrt(len(points))
        # Allow a node to exceed the degree by 50% before it is pruned again.
        edges = np.full((len(points), self.degree * 3 // 2), _NO_EDGE, np.int32)
        n_inserted = 1
        while n_inserted < len(points):
            new_nodes = order[
                n_inserted : n_inserted + min(n_inserted // 4 + 1, _SEARCH_BATCH_SIZE)
            ]
            candidates = beam_search(
                points,
                edges,
                order[: min(n_inserted, n_entries)],
                points[new_nodes],
                self.beam,
            )
            self._prune(points, edges, new_nodes, np.hstack(candidates))
            self._link_back(points, edges, new_nodes)
            n_inserted += len(new_nodes)
        unreachable = np.setdiff1d(order, edges)
        return edges, np.unique(
            np.concatenate(
                [order[:n_entries], np.argsort(-norms)[:n_entries], unreachable]
            )
        )

    def _prune(
        self,
        points: np.ndarray,
        edges: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Select each node's neighbours by robust pruning, first with an alpha of 1, then with the relaxed alpha."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_EDGE
        candidates = np.sort(candidates, axis=1)[
            :, -(candidates != _NO_EDGE).sum(axis=1).max() :
        ]
        deltas = points[candidates] - points[nodes, None]
        distances = np.where(
            candidates == _NO_EDGE, np.inf, np.einsum("ncd,ncd->nc", deltas, deltas)
        )
        nearest_first = np.arange(len(nodes))[:, None], distances.argsort(axis=1)
        candidates = candidates[nearest_first]
        deltas = deltas[nearest_first]
        distances = distances[nearest_first]
        pair_distances = (
            distances[:, :, None]
            + distances[:, None, :]
            - 2 * deltas @ deltas.transpose(0, 2, 1).copy()
        )
        is_kept = np.zeros(candidates.shape, bool)
        for alpha in (1.0, self.alpha):
            occluded_by = np.tril(alpha**2 * pair_distances < distances[:, :, None], -1)
            n_kept = is_kept.sum(axis=1)
            for i in range(candidates.shape[1]):
                is_eligible = ~(
                    (occluded_by[:, i] & is_kept).any(axis=1) | is_kept[:, i]
                ) & (n_kept < self.degree)
                is_eligible &= candidates[:, i] != _NO_EDGE
                is_kept[:, i] |= is_eligible
                n_kept += is_eligible
        edges[nodes] = _NO_EDGE
        edges[np.repeat(nodes, n_kept), concat_ranges(0, n_kept)] = candidates[is_kept]

    def _link_back(
        self, points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges for the new nodes, and prune any node whose adjacency list overflows."""
        rows, columns = np.nonzero(edges[new_nodes] != _NO_EDGE)
        neighbours = edges[new_nodes[rows], columns]
        targets, n_added = np.unique(neighbours, return_counts=True)
        n_existing = (edges[targets] != _NO_EDGE).sum(axis=1)
        padded = np.pad(
            edges[targets], [(0, 0), (0, n_added.max())], constant_values=_NO_EDGE
        )
        padded[row_indices(n_added), concat_ranges(n_existing, n_added)] = new_nodes[
            rows[neighbours.argsort(kind="stable")]
        ]
        edges[targets] = padded[:, : edges.shape[1]]
        (overflowing,) = (n_existing + n_added > edges.shape[1]).nonzero()
        for start in range(0, len(overflowing), 2 * _SEARCH_BATCH_SIZE):
            batch = overflowing[start : start + 2 * _SEARCH_BATCH_SIZE]
            self._prune(points, edges, targets[batch], padded[batch])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's approximate top ``width`` points by inner product, and the points expanded in its search.

    Each step expands the best unexpanded points in the beam, until none remain.
    """
    rows = np.arange(len(queries))[:, None]
    # Mark each visited point with the column through which it was first reached. The last column represents _NO_EDGE.
    visited = np.zeros((len(queries), len(points) + 1), np.int16)
    visited[:, entry_points] = visited[:, _NO_EDGE] = -1
    visited = visited.ravel()
    row_offsets = rows * (len(points) + 1)
    beam = np.tile(entry_points, (len(queries), 1))
    scores = queries @ points[entry_points].T
    is_open, expanded = np.ones(beam.shape, bool), []
    while True:
        best = rows, np.argsort(-scores, axis=1)[:, :width]
        beam = beam[best]
        scores = scores[best]
        is_open = is_open[best]
        if not is_open.any():
            return beam, np.hstack(expanded)
        to_expand = (
            rows,
            np.argsort(~is_open, axis=1, kind="stable")[:, :_EXPANDED_PER_STEP],
        )
        expanded.append(np.where(is_open[to_expand], beam[to_expand], _NO_EDGE))
        neighbours = np.where(
            is_open[to_expand][:, :, None], edges[beam[to_expand]], _NO_EDGE
        ).reshape(len(queries), -1)
        is_open[to_expand] = False

        flat_indices = row_offsets + neighbours
        query, column = (visited[flat_indices] == 0).nonzero()
        visited[flat_indices[query, column]] = column + 1
        is_first = visited[flat_indices[query, column]] == column + 1
        query, column = query[is_first], column[is_first]
        n_discovered = np.bincount(query, minlength=len(queries))
        discovered = np.full((len(queries), n_discovered.max()), _NO_EDGE)
        discovered[query, concat_ranges(0, n_discovered)] = neighbours[query, column]
        inner_products = (points.take(discovered, axis=0) @ queries[:, :, None])[
            :, :, 0
        ]
        beam = np.hstack([beam, discovered])
        is_open = np.hstack([is_open, discovered != _NO_EDGE])
        scores = np.hstack(
            [scores, np.where(discovered != _NO_EDGE, inner_products, -np.inf)]
        )


def search_shards(
    batch: pa.RecordBatch, k: int, width: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    """Search each row's ``right`` shard and yield the top ``k`` ``(query_id, vec_id, score)`` per query in ``left``."""
    for queries, shard in zip(batch["left"], batch["right"]):
        nodes = _ShardNodes(shard["members"].values)
        entry_points = shard["entries"].values.to_numpy()
        edges = shard["edges"].values.to_numpy().reshape(len(nodes.points), -1)
        entry_points = np.union1d(
            entry_points, np.arange(min(k + 1, len(nodes.points)))
        )
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            query_batch = queries.values[start : start + _SEARCH_BATCH_SIZE]
            query_ids = query_batch.field("id").to_numpy()
            vectors = to_matrix(query_batch.field("vector"))
            scaled_queries = (
                vectors / np.abs(vectors).max(axis=1, keepdims=True)
            ).astype(np.float32)
            candidates, _ = beam_search(
                nodes.points, edges, entry_points, scaled_queries, max(width, k + 1)
            )
            query = np.nonzero(candidates != _NO_EDGE)[0]
            node = candidates[candidates != _NO_EDGE]
            scores = (vectors[query] * nodes.vectors[node]).cumsum(axis=1)[:, -1]
            # Among duplicate vectors, only the first k ids other than the query's own can be in the top k.
            n_ids = np.minimum(np.diff(nodes.bounds)[node], k + 1)
            ids = nodes.ids[concat_ranges(nodes.bounds[node], n_ids)]
            query = query.repeat(n_ids)
            scores = scores.repeat(n_ids)
            order = np.lexsort((ids, -scores, query))
            order = order[(ids != query_ids[query])[order]] if exclude_self else order
            top_k = order[concat_ranges(0, np.bincount(query[order])) < k]
            yield pa.record_batch(
                {
                    "query_id": query_ids[query[top_k]],
                    "vec_id": ids[top_k],
                    "score": scores[top_k],
                }
            )


class _ShardNodes:
    """A shard's distinct ``vectors``, the sorted ``ids`` of each, and scaled float32 ``points`` for graph traversal."""

    def __init__(self, members: pa.StructArray):
        ids = members.field("id").to_numpy()
        vectors = to_matrix(members.field("vector"))
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, first_indices, node_indices = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        self.vectors = vectors[first_indices]
        scale = np.median(np.abs(self.vectors).max(axis=1))
        self.points = (
            (self.vectors / scale)
            .clip(-_MAX_POINT_MAGNITUDE, _MAX_POINT_MAGNITUDE)
            .astype(np.float32)
        )
        self.ids = ids[np.lexsort((ids, node_indices))]
        self.bounds = lengths_to_offsets(np.bincount(node_indices))
