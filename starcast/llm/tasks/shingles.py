"""Word shingling, MinHash signatures, sequential signature comparison and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    row_indices,
    slices_by_size,
    concat_ranges,
    unique_per_row,
    row_sums,
    is_run_start,
    take_rows,
)
from starcast.llm.tasks.forest import UnionFind
from starcast.llm.tasks.words import Fields, Vocabulary

_MAX_VALUES_PER_BATCH = 1 << 17


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the row offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-empty text with fewer words yields one shingle.
    """
    words = Fields.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    # Zero-pad each text so that one shorter than ``width`` still fills a shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = mix64(
        Vocabulary(*from_binary_array(words.distinct)).hashes()
    )[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    return unique_per_row(
        mix64(hashes[concat_ranges(starts[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


@dataclass(frozen=True)
class MinHasher:
    """Compute each text's shingle count, 128-bit fingerprint, LSH bucket per band and 8-bit MinHash signature."""

    width: int
    n_bands: int
    band_rows: int

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = shingle_sets(texts, self.width)
        buckets, signatures = self.sketch(shingles, offsets)
        fingerprints = np.column_stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
        )
        rows = np.arange(len(texts) + 1)
        columns = {
            "n_shingles": np.diff(offsets),
            "fingerprint": to_binary_array(fingerprints.ravel(), rows * 2).cast(
                pa.binary()
            ),
            "buckets": to_list_array(buckets.ravel(), rows * self.n_bands),
            "signature": to_binary_array(
                signatures.ravel(), rows * signatures.shape[1]
            ).cast(pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH buckets and MinHash signatures, with one row per shingle set."""
        minhashes = self._minima(shingles.astype(np.uint32), offsets)
        buckets = mix64(np.arange(1, self.n_bands + 1))
        for row in range(self.band_rows):
            buckets = mix64(buckets + minhashes[:, row :: self.band_rows])
        return buckets.view(np.int64), minhashes.astype(np.uint8)

    def _minima(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash values. The inputs are already well mixed, so odd multipliers act as random permutations."""
        multipliers = (
            mix64(np.arange(1, self.n_bands * self.band_rows + 1)).astype(np.uint32) | 1
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint32)
        for chunk in (
            slices_by_size(np.diff(offsets)[nonempty_rows], _MAX_VALUES_PER_BATCH)
            if len(nonempty_rows)
            else ()
        ):
            rows = nonempty_rows[chunk]
            chunk_values, starts = (
                values[offsets[rows[0]] : offsets[rows[-1] + 1]],
                offsets[rows] - offsets[rows[0]],
            )
            minhashes[rows] = np.transpose(
                [
                    np.minimum.reduceat(chunk_values * factor, starts)
                    for factor in multipliers
                ]
            )
        return minhashes


@dataclass(frozen=True)
class SequentialTest:
    """Compare signatures in stages of ``step`` bytes, pruning pairs with fewer than ``needed[stage]`` matches so far."""

    step: int
    needed: tuple[int, ...]

    def __call__(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of signatures passes the test."""
        pairs = np.arange(len(left))
        passed, _ = self.survivors(
            from_binary_array(pa.concat_arrays([left, right]))[0],
            pairs,
            pairs + len(left),
        )
        return pa.array(np.isin(pairs, passed))

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs ``(a, b)`` that pass every stage."""
        signatures = signatures.reshape(-1, len(self.needed), self.step)
        matches = np.zeros(len(a), np.int32)
        for stage, min_matches in enumerate(self.needed):
            if not len(a):
                break
            matches += (signatures[a, stage] == signatures[b, stage]).sum(
                axis=1, dtype=np.int32
            )
            passed = matches >= min_matches
            a = a[passed]
            b = b[passed]
            matches = matches[passed]
        return a, b

    def across_tiles(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Test the pairs between each row's ``left`` and ``right`` lists that are in different components.

        ``is_same`` marks a self-join. Passing pairs are grouped by their ``shelf`` values: each output row holds a
        ``(low, high)`` pair of shelves and the ``ids`` that occur in a passing pair between them.
        """
        records = pa.concat_arrays([batch["left"].flatten(), batch["right"].flatten()])
        ids, components, shelves = (
            records.field(name).to_numpy() for name in ("id", "component", "shelf")
        )
        signatures, (shelves, shelf_idx) = from_binary_array(
            records.field("signature")
        )[0], np.unique_inverse(shelves)
        n_left, n_right = (
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("left", "right")
        )
        row = row_indices(n_left)
        left_idx = np.arange(n_left.sum())
        n_skipped = (concat_ranges(0, n_left) + 1) * batch["is_same"].to_numpy(
            zero_copy_only=False
        )[row]
        right_starts = len(left_idx) + lengths_to_offsets(n_right)[row] + n_skipped
        n_pairs = n_right[row] - n_skipped
        for chunk in slices_by_size(n_pairs, _MAX_VALUES_PER_BATCH):
            a = np.repeat(left_idx[chunk], n_pairs[chunk])
            b = concat_ranges(right_starts[chunk], n_pairs[chunk])
            is_cross_component = components[a] != components[b]
            endpoints = np.stack(
                self.survivors(signatures, a[is_cross_component], b[is_cross_component])
            )
            group_keys = shelf_idx[endpoints].min(axis=0) * len(shelves) + shelf_idx[
                endpoints
            ].max(axis=0)
            group_keys, record_idx = np.divmod(
                np.unique(group_keys * len(records) + endpoints), len(records)
            )
            starts = np.flatnonzero(is_run_start(group_keys))
            low, high = np.sort(
                shelves[np.stack(np.divmod(group_keys[starts], len(shelves)))], axis=0
            )
            yield pa.record_batch(
                {
                    "low": low,
                    "high": high,
                    "ids": to_list_array(ids[record_idx], [*starts, len(record_idx)]),
                }
            )


def verify_edges(
    docs: pa.Table, hasher: MinHasher, test: SequentialTest, threshold: Fraction
) -> pa.Table:
    """Return spanning edges ``(a, b)`` between the components of near-duplicate ``(component, shelf, text)`` rows.

    A pair must share an LSH bucket, pass the sequential test, and have an exact Jaccard similarity of at least
    ``threshold``. Pairs that are already connected are skipped. ``docs`` holds one or two ``shelf`` values; with two,
    only cross-shelf pairs are compared.
    """
    docs = docs.sort_by("shelf")
    shingles, offsets = shingle_sets(docs["text"].combine_chunks(), hasher.width)
    buckets, signatures = hasher.sketch(shingles, offsets)
    component_ids, node_idx = np.unique(
        docs["component"].to_numpy(), return_inverse=True
    )
    union_find = UnionFind(len(component_ids))
    second_shelf_start = int(docs["shelf"].to_numpy().argmax())
    for doc in range(second_shelf_start or len(docs)):
        start = second_shelf_start or doc + 1
        candidates = (
            start
            + (
                union_find.roots[node_idx[start:]] != union_find.roots[node_idx[doc]]
            ).nonzero()[0]
        )
        candidates = candidates[(buckets[candidates] == buckets[doc]).any(axis=1)]
        _, candidates = test.survivors(
            signatures, np.full(len(candidates), doc), candidates
        )
        if not len(candidates):
            continue
        query, (targets, target_offsets) = shingles[
            offsets[doc] : offsets[doc + 1]
        ], take_rows(shingles, offsets, candidates)
        n_shared = row_sums(
            query.take(query.searchsorted(targets), mode="clip") == targets,
            target_offsets,
            np.int64,
        )
        n_union = len(query) + np.diff(target_offsets) - n_shared
        matched_nodes = node_idx[
            candidates[
                n_shared * threshold.denominator >= n_union * threshold.numerator
            ]
        ]
        union_find.unite(matched_nodes, np.full(len(matched_nodes), node_idx[doc]))
    return pa.table({"a": component_ids, "b": component_ids[union_find.roots]})
