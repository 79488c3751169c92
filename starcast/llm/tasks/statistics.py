"""Language-independent text statistics and their random Fourier features."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import to_list_array, unique_per_row, row_sums
from starcast.llm.tasks.words import Fields, as_strings, map_characters

_CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "stop", "comma", "symbol")
_STOPS, _COMMAS = ".!?…。！？", ",;:、，"

STATISTICS = (
    "log_characters",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "log_line_words",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(texts: pa.Array) -> pa.ListArray:
    """Compute the ``STATISTICS`` of each text. All values are 0 for a null or empty text."""
    classes, offsets = map_characters(as_strings(texts), _character_class, np.uint8)
    classes[offsets[1:] - 1] = len(_CHARACTER_CLASSES)
    n_characters = np.diff(offsets) - 1
    words = Fields.of(pc.ascii_split_whitespace(texts))
    lines = Fields.of(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    ends_sentence = pc.match_substring_regex(
        lines.distinct, f"[{_STOPS}][\"')]?\\s*$"
    ).to_numpy(zero_copy_only=False)
    columns = [
        np.log1p(n_characters),
        *(
            _mean(classes == class_id, offsets, n_characters)
            for class_id in range(len(_CHARACTER_CLASSES))
        ),
        np.log1p(_mean(word_lengths, words.bounds, words.counts)),
        _mean(word_lengths <= 3, words.bounds, words.counts),
        _duplicate_fraction(words.ids, words),
        _duplicate_fraction(_encode_bigrams(words), words),
        np.log1p(words.counts / np.maximum(lines.counts, 1)),
        _duplicate_fraction(lines.ids, lines),
        _mean(ends_sentence[lines.ids], lines.bounds, lines.counts),
    ]
    return to_list_array(
        np.stack(columns, axis=1).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel (Rahimi and Recht, 2007).

    Inputs are standardized, then clipped so that outliers stay close to the most similar training examples.
    """

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    clip: float = 4.0

    @property
    def width(self) -> int:
        """Number of output features: one cosine and one sine per frequency."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        angles = (
            np.clip((inputs - self.mean) / self.spread, -self.clip, self.clip)
            @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        name = "upper" if character.isupper() else "lower"
    elif category[0] == "N":
        name = "digit"
    elif character.isspace():
        name = "space"
    else:
        name = (
            "stop"
            if character in _STOPS
            else "comma" if character in _COMMAS else "symbol"
        )
    return _CHARACTER_CLASSES.index(name)


def _mean(values: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets, np.int32) / np.maximum(counts, 1)


def _encode_bigrams(words: Fields) -> np.ndarray:
    """Encode each word and the previous word in the same text as a single integer."""
    prev_ids = np.roll(words.ids.astype(np.int64) + 1, 1)
    prev_ids[words.bounds[:-1][words.counts > 0]] = 0
    return prev_ids << 32 | words.ids


def _duplicate_fraction(values: np.ndarray, fields: Fields) -> np.ndarray:
    """Return the fraction of each text's values that duplicate an earlier value in that text."""
    n_distinct = np.diff(unique_per_row(values, fields.bounds)[1])
    return (fields.counts - n_distinct) / np.maximum(fields.counts, 1)
