"""Viterbi segmentation of text batches into the subword pieces with the highest total log score, and detokenization."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    take_rows,
)
from starcast.llm.tasks.trie import DoubleArrayTrie

_SPACE = ord(" ")


@dataclass(frozen=True)
class ViterbiSegmenter:
    """Segment texts using a ``trie`` from pieces (with literal spaces) to ids, ``scores`` by id, and 256 fallback byte ids.

    ``splits_words`` means no piece has a space after a non-space, so each distinct word is segmented only once.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    splits_words: bool

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, after prefixing non-empty texts with a space. Nulls are preserved."""
        data, offsets = from_binary_array(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = take_rows(
            *self._best_paths(*from_binary_array(words.dictionary)),
            words.indices.to_numpy(),
        )
        return to_list_array(
            ids, word_offsets[boundaries.searchsorted(offsets)], texts.is_null()
        )

    def _best_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi algorithm, vectorized over lattice segments separated by cut points that no piece spans."""
        starts, ends, ids, max_ends = self._lattice(data, offsets)
        is_cut_point = np.append(
            True, np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        )
        cut_points = np.flatnonzero(is_cut_point)
        depths = concat_ranges(0, np.diff(cut_points))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        edge_scores = self.scores[ids]

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            path_scores = (
                edge_scores[lo:hi] + best_scores[starts[lo:hi]]
                if lo
                else edge_scores[:hi]
            )
            (improved,) = (path_scores > best_scores[ends[lo:hi]]).nonzero()
            improved_ends = ends[lo + improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                lo + improved,
            )

        path_ids = np.full(len(data), -1, np.int32)
        positions = cut_points[1:]
        while len(positions):
            edges = backpointers[positions]
            positions = starts[edges]
            path_ids[positions] = ids[edges]
            positions = positions[~is_cut_point[positions]]
        return path_ids[path_ids >= 0], lengths_to_offsets(path_ids >= 0)[offsets]

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each edge's start, end and id, and the maximum edge end per position. Every byte has an edge."""
        positions = np.arange(len(data))
        single_byte_ids = self.byte_ids[data]
        max_ends = positions + 1
        edges = [(positions, positions + 1, single_byte_ids)]
        for length, starts, ids in self.trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        ):
            if length == 1:
                single_byte_ids[starts] = ids
            else:
                edges.append((starts, starts + length, ids))
                max_ends[starts] = starts + length
        return *map(np.concatenate, zip(*edges)), max_ends


def join_pieces(lists: pa.ListArray, surfaces: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of ids to bytes and strip one leading space. Unknown ids map to the last of ``surfaces``."""
    unknown_id = len(surfaces) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    pieces = surfaces.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(to_list_array(pieces, offsets, lists.is_null()), b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )
