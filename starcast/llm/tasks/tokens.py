"""Batch tokenization with the ``tokenizers`` library, and chunking of the tokenized documents."""

from __future__ import annotations

import codecs
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from starcast.llm.tasks.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    row_indices,
    slices_by_size,
    concat_ranges,
)
from starcast.llm.tasks.memory import WordCache

TOKEN_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 64 << 10
_BLANKS, _STOPS = b" \n", b".,!?;:"

# An optional space followed by Latin, Greek or Cyrillic letters. A byte-level pre-tokenizer never splits such a word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΎ-ΡΣ-ϵЀ-ҁ]+$"


class BatchTokenizer:
    """Tokenizer wrapper that returns identical token ids but only tokenizes words that are not already cached.

    ``state`` is a dictionary that may outlive this object. It must contain the tokenizer's ``definition``, and is
    populated on first use with the loaded tokenizer and a bounded cache of token ids per word.
    """

    def __init__(self, state: dict):
        if "tokenizer" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state.update(tokenizer=tokenizer, words=WordCache(_CACHE_BYTES))
        self._memory = state
        self._tokenizer = state["tokenizer"]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the row offsets. Null texts produce no tokens."""
        data, offsets = from_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._ends_tokens_with_words():
            is_boundary[1:-1] = _word_boundaries(data)
        if self._leaves_plain_words_whole():
            is_boundary[
                _plain_word_boundaries(data, offsets, self._free_punctuation())
            ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._memory["words"].recall(encoded.dictionary, self._ids_of)
        ids, word_offsets = from_binary_array(
            ids_by_word.take(encoded.indices), TOKEN_DTYPE
        )
        return ids, word_offsets[boundaries.searchsorted(offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        chunks = slices_by_size(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        tokenize = (
            self._tokenize_by_kind
            if self._leaves_plain_words_whole()
            else self._tokenize
        )
        return pa.concat_arrays([tokenize(words[chunk]) for chunk in chunks])

    def _tokenize_by_kind(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words.view(pa.large_string()), _PLAIN_WORD)
        is_other = pc.invert(is_plain)
        ids = pc.replace_with_mask(
            words, is_plain, self._apply_model(words.filter(is_plain))
        )
        return pc.replace_with_mask(
            ids, is_other, self._tokenize(words.filter(is_other))
        )

    def _apply_model(self, words: pa.Array) -> pa.Array:
        """Call the model directly on words that need no splitting.

        This skips pre-tokenization and offset tracking, which cost about as much as the model itself.
        """
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            byte_level_word, _ = codecs.charmap_decode(word, "strict", alphabet)
            for token in tokenize(byte_level_word):
                ids.append(token.id)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_DTYPE), np.array(offsets))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_DTYPE), lengths_to_offsets(lengths)
        )

    def _ends_tokens_with_words(self) -> bool:
        """Return whether this is a standard byte-level tokenizer, whose tokens never cross :func:`_word_boundaries`."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or set(token.content.encode()) & set(_BLANKS + _STOPS)
                for token in added_tokens
            )
        )

    def _leaves_plain_words_whole(self) -> bool:
        """Return whether a ``_PLAIN_WORD`` reaches the model unsplit, because no added token can start inside it."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return self._ends_tokens_with_words() and not any(
            token.content[:1].isalpha() for token in added_tokens
        )

    def _free_punctuation(self) -> list[int]:
        """Return the punctuation bytes that occur in no added token.

        ``_`` is excluded because ``single_word`` added tokens treat it as a word character.
        """
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return [
            ord(char) for char in punctuation if char != "_" and char not in added_chars
        ]


def chunk_documents(
    batch: pa.RecordBatch, tokenize: BatchTokenizer, eos_id: int, max_length: int
) -> pa.RecordBatch:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id``, and split each into chunks of at most ``max_length``."""
    ids, offsets = tokenize(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // max_length)
    doc_idx = row_indices(n_chunks)
    starts = concat_ranges(0, n_chunks) * max_length
    lengths = np.minimum(doc_tokens[doc_idx] - starts, max_length)
    chunks = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_idx],
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
    }
    return pa.record_batch(chunks)


def _byte_alphabet() -> str:
    """Return the byte-to-character table of a byte-level vocabulary. Non-printable bytes map to U+0100 onwards."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes)
        for byte in range(0x100)
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag adjacent bytes where a space or newline follows a visible character, or punctuation follows a letter."""
    is_letter = _is_letter(data)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space, is_punct = (
        np.logical_or.reduce([data[1:] == byte for byte in chars])
        for chars in (_BLANKS, _STOPS)
    )
    return is_visible[:-1] & is_space | is_letter[:-1] & is_punct


def _plain_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, punct_bytes: list[int]
) -> np.ndarray:
    """Return extra token boundaries: between a letter and punctuation, and around a newline that precedes a letter."""
    is_letter = _is_letter(data)
    word_ends = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != ord(" "))) + 1
    )
    # Exclude text boundaries: a trailing newline is unrelated to the first letter of the next text.
    line_starts = np.setdiff1d(
        np.flatnonzero((data[:-1] == ord("\n")) & is_letter[1:]) + 1, offsets
    )
    return np.concatenate(
        [word_ends[np.isin(data[word_ends], punct_bytes)], line_starts - 1, line_starts]
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))
