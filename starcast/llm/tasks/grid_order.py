"""Similarity join of two blocks of vectors sorted by grid cell, using recursive splitting to prune distant ranges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.tasks.arrays import to_matrix, l2_normalize, rescale_vectors
from starcast.llm.tasks.forest import UnionFind

_LEAF_SIZE = 512


@dataclass(frozen=True)
class BlockJoin:
    """Match vectors with cosine similarity of at least ``threshold``, i.e. within ``epsilon`` once normalized."""

    threshold: float
    epsilon: float

    def __call__(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the matched vectors of each ``(i, j, left, right)`` row as ``(id, n_links, root)``.

        ``n_links`` counts neighbors, including duplicates. ``root`` identifies the connected component within the row.
        """
        for i, j, left, right in zip(
            *(batch[name] for name in ("i", "j", "left", "right"))
        ):
            records = (
                left.values if i == j else pa.concat_arrays([left.values, right.values])
            )
            ids = records.field("id").to_numpy()
            n_copies = records.field("n_copies").to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            union_find = UnionFind(len(ids))
            for a, b in self._links(
                records, slice(0, len(left)), slice(len(ids) - len(right), len(ids))
            ):
                np.add.at(n_links, a, n_copies[b])
                np.add.at(n_links, b, n_copies[a])
                union_find.unite(a, b)
            yield pa.record_batch(
                {"id": ids, "n_links": n_links, "root": ids[union_find.roots]}
            ).filter(n_links > 0)

    def close_intervals(
        self, leading_dims: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield pairs of leaf intervals whose bounding boxes in the leading dimensions are within ``epsilon``."""
        a = leading_dims[:, left]
        b = leading_dims[:, right]
        gaps = np.maximum(
            a.min(axis=1) - b.max(axis=1), b.min(axis=1) - a.max(axis=1)
        ).clip(min=0)
        if left.start >= right.stop or gaps @ gaps > self.epsilon**2:
            return
        if max(a.shape[1], b.shape[1]) <= _LEAF_SIZE:
            yield left, right
        elif a.shape[1] >= b.shape[1]:
            for half in _split_interval(left):
                yield from self.close_intervals(leading_dims, half, right)
        else:
            for half in _split_interval(right):
                yield from self.close_intervals(leading_dims, left, half)

    def _links(
        self, records: pa.StructArray, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index pairs, using float32 and rechecking in float64 within rounding error of the threshold."""
        vectors = rescale_vectors(to_matrix(records.field("vector")))
        sq_norms = (vectors * vectors).sum(axis=1)
        unit_f32 = l2_normalize(vectors).astype(np.float32)
        tolerance = (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        for rows, columns in self.close_intervals(
            to_matrix(records.field("leading")).T.copy(), left, right
        ):
            cosines = (unit_f32[rows] @ unit_f32[columns].T).ravel()
            (candidates,) = (cosines >= self.threshold - tolerance).nonzero()
            if len(candidates):
                a, b = np.divmod(candidates, columns.stop - columns.start)
                a, b = a + rows.start, b + columns.start
                is_match = a < b
                (borderline,) = (
                    is_match & (cosines[candidates] < self.threshold + tolerance)
                ).nonzero()
                dots = (
                    (vectors[rows] @ vectors[columns].T).ravel()[candidates[borderline]]
                    if len(borderline)
                    else 0
                )
                is_match[borderline] = (
                    dots / np.sqrt(sq_norms[a[borderline]] * sq_norms[b[borderline]])
                    >= self.threshold
                )
                yield a[is_match], b[is_match]


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
