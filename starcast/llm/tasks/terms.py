"""Extraction of *terms* (whole words and word prefixes) and term-based text scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    take_rows,
)
from starcast.llm.tasks.words import Vocabulary, TokenizedTexts, as_strings

_SHORTEST_STEM, _LONGEST_STEM = 3, 7
_TYPICAL_WORDS = 100


@dataclass(frozen=True)
class TermMatrix:
    """Sparse document-term matrix in COO format. Values are log term frequencies with mild length normalization."""

    terms: np.ndarray
    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray | None = None) -> TermMatrix:
        """Build the matrix for the given term hashes, or for all terms in ``texts``. Entries are sorted by row."""
        words = TokenizedTexts.of(as_strings(texts))
        hashes, word_ids = _hash_terms(words.vocabulary)
        terms = pc.unique(hashes).to_numpy() if terms is None else terms
        column_idx = (
            pc.index_in(hashes, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
        )
        n_terms = np.bincount(
            word_ids[column_idx >= 0], minlength=len(words.vocabulary)
        )
        positions = np.flatnonzero(n_terms[words.ids])
        columns, offsets = take_rows(
            column_idx[column_idx >= 0],
            lengths_to_offsets(n_terms),
            words.ids[positions],
        )
        rows = np.repeat(
            np.searchsorted(words.bounds, positions, "right") - 1, np.diff(offsets)
        )
        packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        rows = packed_keys >> 32
        columns = packed_keys & 0xFFFFFFFF
        values = (
            np.log2(1 + counts) / ((1 + words.counts / _TYPICAL_WORDS) ** 0.25)[rows]
        )
        return cls(terms, len(texts), rows, columns, values)

    @classmethod
    def from_arrow(cls, entries: pa.ListArray, terms: np.ndarray) -> TermMatrix:
        """Rebuild a matrix from the output of :meth:`to_arrow`."""
        columns, values = (field.to_numpy() for field in entries.flatten().flatten())
        return cls(
            terms,
            len(entries),
            row_indices(entries.value_lengths().to_numpy()),
            columns,
            values,
        )

    def to_arrow(self) -> pa.ListArray:
        """Return one list of ``(column, value)`` structs per text."""
        entries = pa.StructArray.from_arrays(
            [self.columns, self.values], ["column", "value"]
        )
        return to_list_array(
            entries, lengths_to_offsets(np.bincount(self.rows, minlength=self.n_rows))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``, with one value per text."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``, with one value per term."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], len(self.terms)
        )


def term_totals(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate ``(text, is_positive)`` rows by term into per-class value sums and the number of positive texts."""
    matrix = TermMatrix.of(batch["text"])
    is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
    totals = {
        "term": matrix.terms,
        "positive": matrix.transposed_times(is_positive).astype(float),
        "unlabelled": matrix.transposed_times(~is_positive).astype(float),
        "n_positive": np.bincount(
            matrix.columns[is_positive[matrix.rows]], minlength=len(matrix.terms)
        ),
    }
    return pa.record_batch(totals)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _hash_terms(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of all words, grouped by word, and the word id of each hash."""
    prefix_hashes = vocabulary.prefix_hashes()
    word_starts = vocabulary.bounds[:-1]
    n_terms = (
        np.clip(vocabulary.lengths, _SHORTEST_STEM - 1, _LONGEST_STEM)
        - _SHORTEST_STEM
        + 2
    )
    term_ends = concat_ranges(word_starts + _SHORTEST_STEM - 1, n_terms)
    full_word_idx = lengths_to_offsets(n_terms)[1:] - 1
    term_ends[full_word_idx] = vocabulary.bounds[1:] - 1
    hashes = prefix_hashes[term_ends]
    hashes[full_word_idx] ^= GOLDEN_RATIO_64.view(np.int64)
    return hashes, row_indices(n_terms)
