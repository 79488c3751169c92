"""Text batches as code points and dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def map_characters(
    texts: Sequence[str], func: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``func`` to every character and return the values and row offsets. A newline is appended to each text."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128]).tolist()
    lookup_table = np.zeros(alphabet[-1] + 1, dtype)
    lookup_table[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, stored as flattened code points (``letters``) and word offsets (``bounds``)."""

    letters: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """Number of letters in each word."""
        return np.diff(self.bounds)

    def prefix_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the word prefix ending at each letter, inclusive."""
        letter_hashes = mix64(concat_ranges(1, self.lengths) << 32 | self.letters)
        prefix_sums = np.cumsum(letter_hashes)
        starts = self.bounds[:-1]
        return (
            prefix_sums
            - np.repeat(prefix_sums[starts] - letter_hashes[starts], self.lengths)
        ).view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.prefix_hashes()[self.bounds[1:] - 1]


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words, where a word is a lowercased run of Unicode letters and combining marks.

    ``ids`` index the vocabulary, ``bounds`` are the row offsets into ``ids``, and ``starts`` are the words' character
    positions within their text.
    """

    vocabulary: Vocabulary
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Split each text into words and dictionary-encode them."""
        letters, text_offsets = map_characters(texts, _casefold_letter, np.uint32)
        is_letter = letters > 0
        starts, ends = runs(is_letter)
        encoded = to_binary_array(
            letters[is_letter], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        vocabulary = Vocabulary(*from_binary_array(encoded.dictionary, np.uint32))
        relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(vocabulary, encoded.indices.to_numpy(), relative_starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)


def _casefold_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


@dataclass(frozen=True)
class Fields:
    """Dictionary-encoded fields of split texts, such as words or lines, with empty fields dropped.

    ``ids`` index the ``distinct`` values, and ``bounds`` are the row offsets into ``ids``.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> Fields:
        """Build from one nullable list of strings per text."""
        encoded = split_texts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(split_texts.value_lengths().fill_null(0).to_numpy())
        ]
        return cls(encoded.dictionary, ids[is_nonempty], offsets)

    @property
    def counts(self) -> np.ndarray:
        """Number of fields in each text."""
        return np.diff(self.bounds)
