"""Exact maximum inner product search over movie factors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from starcast.factors.tasks.batches import Batches, factor_matrix

MATCH_SCHEMA = "id bigint, movie_ids array<bigint>, scores array<double>"

_MAX_SCORES_PER_BATCH = 1 << 19


def highest_products(batches: Batches, movies: Broadcast, k: int) -> Batches:
    """Yield the top ``k`` non-excluded movies by descending dot product for each ``(id, factors, excluded)`` row."""
    movie_ids, movie_factors = movies.value
    chunk_size = 1 + _MAX_SCORES_PER_BATCH // (1 + len(movie_ids))
    for batch in batches:
        factors = factor_matrix(batch["factors"])
        movie_factors_t = np.ascontiguousarray(
            movie_factors.reshape(len(movie_ids), factors.shape[1]).T
        )
        excluded_rows = np.repeat(
            np.arange(len(batch)), batch["excluded"].value_lengths().to_numpy()
        )
        excluded_cols = np.searchsorted(
            movie_ids, batch["excluded"].flatten().to_numpy()
        )
        chunk_matches = []
        for start in range(0, len(batch), chunk_size):
            scores = factors[start : start + chunk_size] @ movie_factors_t
            exclusion_slice = slice(
                *np.searchsorted(excluded_rows, [start, start + chunk_size])
            )
            scores[
                excluded_rows[exclusion_slice] - start, excluded_cols[exclusion_slice]
            ] = -np.inf
            top_indices = _top_k_indices(scores, k)
            chunk_matches.append(
                (
                    movie_ids[top_indices],
                    np.take_along_axis(scores, top_indices, axis=1),
                )
            )
        yield _build_match_batch(batch["id"], *map(np.vstack, zip(*chunk_matches)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, in descending score order.

    Columns are assigned to groups round-robin. The top ``k`` scores must lie in the ``k`` groups with the highest
    maxima or in the few remainder columns, so only those candidates are sorted.
    """
    n_rows, n_columns = scores.shape
    group_size = math.isqrt(n_columns // (4 * k))
    candidates = np.broadcast_to(np.arange(n_columns), scores.shape)
    if group_size > 1:
        n_groups = n_columns // group_size
        group_maxima = (
            scores[:, : group_size * n_groups]
            .reshape(n_rows, group_size, n_groups)
            .max(axis=1)
        )
        top_groups = np.argpartition(group_maxima, -k, axis=1)[:, -k:, None]
        top_group_cols = (top_groups + n_groups * np.arange(group_size)).reshape(
            n_rows, -1
        )
        candidates = np.hstack([top_group_cols, candidates[:, group_size * n_groups :]])
    order = np.argsort(-np.take_along_axis(scores, candidates, axis=1), axis=1)
    return np.take_along_axis(candidates, order[:, :k], axis=1)


def _build_match_batch(
    ids: pa.Array, movie_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    valid_mask = scores > -np.inf
    offsets = np.concatenate([[0], valid_mask.sum(axis=1).cumsum()]).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[valid_mask])
        for values in (movie_ids, scores)
    ]
    return pa.record_batch([ids, *list_arrays], names=["id", "movie_ids", "scores"])
