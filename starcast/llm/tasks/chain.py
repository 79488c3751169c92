"""A word-level linear-chain conditional random field: feature hashing and forward-backward for texts of any length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import to_list_array, row_sums, is_run_start
from starcast.llm.tasks.words import Vocabulary, TokenizedTexts, as_strings

FEATURE_BITS = 17

_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_CHUNK_SIZE = 128
_CONVERGENCE_TOLERANCE = 1e-5
# The 32-bit FNV prime and the Fibonacci hashing multiplier.
_GRAM_MULTIPLIER = np.uint32(0x01000193)
_BUCKET_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Lexicon:
    """The hashes of common ``words``, each with a hash of the set of ``languages`` in which it is common."""

    words: np.ndarray
    languages: np.ndarray


@dataclass(frozen=True)
class WordFeatures:
    """Hashed vocabulary features: n-grams indexed by their last character, and affixes and lexicon entries by word."""

    of_letters: list[np.ndarray]
    of_words: list[np.ndarray]
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, lexicon: Lexicon) -> WordFeatures:
        """Hash the features of every word."""
        first_chars = vocabulary.bounds[:-1]
        last_chars = vocabulary.bounds[1:] - 1
        ngrams = [vocabulary.letters]
        while len(ngrams) < _LONGEST_AFFIX:
            shifted = np.roll(ngrams[-1], 1)
            shifted[first_chars] = 0
            ngrams.append(shifted * _GRAM_MULTIPLIER + vocabulary.letters)
        prefixes = [
            ngram[np.minimum(first_chars + index, last_chars)]
            for index, ngram in enumerate(ngrams)
        ]
        suffixes = [ngram[last_chars] for ngram in ngrams]
        entry_ids = (
            pc.index_in(vocabulary.hashes(), pa.array(lexicon.words))
            .fill_null(-1)
            .to_numpy()
        )
        lexicon_features = [
            entry_ids.astype(np.uint32),
            np.append(lexicon.languages, 0)[entry_ids].astype(np.uint32),
        ]
        buckets = [
            (values ^ np.uint32(feature_type << 27)) * _BUCKET_MULTIPLIER
            >> np.uint32(32 - FEATURE_BITS)
            for feature_type, values in enumerate(
                [*ngrams[:_LONGEST_GRAM], *prefixes, *suffixes, *lexicon_features]
            )
        ]
        return cls(buckets[:_LONGEST_GRAM], buckets[_LONGEST_GRAM:], vocabulary.bounds)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum one label's feature weights for each word."""
        char_scores = sum(weights.take(buckets) for buckets in self.of_letters)
        return row_sums(char_scores, self.bounds) + sum(
            weights.take(buckets) for buckets in self.of_words
        )

    def gradient(self, score_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient with respect to each word's score to one label's weights."""
        groups = (self.of_letters, np.repeat(score_grads, np.diff(self.bounds))), (
            self.of_words,
            score_grads,
        )
        return sum(
            np.bincount(buckets, grads, 1 << FEATURE_BITS)
            for features, grads in groups
            for buckets in features
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with per-label feature ``weights`` and scores for label ``transitions`` between adjacent words."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def posterior(self, features: WordFeatures, words: TokenizedTexts) -> Posterior:
        """Run forward-backward on a batch of texts."""
        scores = np.stack([features.scores(weights) for weights in self.weights])
        emissions = np.exp(np.maximum(scores - scores.max(axis=0), -40)).take(
            words.ids, axis=1
        )
        return Posterior.of(emissions, np.exp(self.transitions), words.bounds)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's dominant label, its expected share of the words, and the runs of same-label words.

        Runs use each word's most likely label. A text with no letters gets a null label, a share of 0 and no runs.
        """
        words = TokenizedTexts.of(
            [text if any(map(str.isalpha, text)) else "" for text in as_strings(texts)]
        )
        marginals = self.posterior(
            WordFeatures.of(words.vocabulary, self.lexicon), words
        ).marginals()
        shares = np.stack(
            [row_sums(row, words.bounds, np.float64) for row in marginals]
        ) / np.maximum(words.counts, 1)
        word_labels = marginals.argmax(axis=0).astype(np.int32)
        run_start_mask = is_run_start(word_labels)
        run_start_mask[words.bounds[words.bounds < len(word_labels)]] = True
        run_starts = np.flatnonzero(run_start_mask)
        fields = [
            word_labels[run_starts],
            words.starts[run_starts],
            np.diff(run_starts, append=len(word_labels)),
        ]
        runs = pa.StructArray.from_arrays(fields, ["label", "start", "n_words"])
        columns = {
            "label": pa.array(
                shares.argmax(axis=0), pa.int32(), mask=words.counts == 0
            ),
            "share": shares.max(axis=0).clip(0, 1),
            "runs": to_list_array(runs, run_starts.searchsorted(words.bounds)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


@dataclass(frozen=True)
class Posterior:
    """The ``emissions`` and the forward (``before``) and backward (``after``) messages for each label and word."""

    emissions: np.ndarray
    transitions: np.ndarray
    is_first: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> Posterior:
        """Compute the posterior from positive potentials, for concatenated sequences delimited by ``offsets``."""
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = True
        forward = _forward_messages(emissions, transitions.T, is_boundary[:-1])
        backward = _forward_messages(
            emissions[:, ::-1], transitions, is_boundary[:0:-1]
        )[:, ::-1]
        return cls(emissions, transitions, is_boundary[:-1], forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word."""
        joint = self.before * self.emissions * self.after
        return joint / joint.sum(axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected number of transitions between each pair of labels."""
        non_first = np.flatnonzero(~self.is_first)
        left = (self.before * self.emissions)[:, non_first - 1]
        right = (self.emissions * self.after)[:, non_first]
        return self.transitions * (
            left / (left * (self.transitions @ right)).sum(axis=0) @ right.T
        )


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the scaled forward message into each word.

    The words are split into chunks that are processed together as a vectorized batch. A chunk is recomputed whenever
    the message from the previous chunk changes. The influence of the initial message decays quickly, so this almost
    always converges in two passes.
    """
    n_labels, n_words = emissions.shape
    n_chunks = n_words // _CHUNK_SIZE + 1
    padding = (0, n_chunks * _CHUNK_SIZE - n_words)
    chunks = np.pad(emissions, [(0, 0), padding], constant_values=1).reshape(
        n_labels, n_chunks, _CHUNK_SIZE
    )
    chunks = np.ascontiguousarray(chunks.transpose(2, 0, 1))
    reset_mask = (
        np.pad(is_first, padding, constant_values=True)
        .reshape(n_chunks, _CHUNK_SIZE)
        .T.copy()
    )
    messages = np.empty_like(chunks)
    incoming = np.ones((n_labels, n_chunks + 1), emissions.dtype)
    start, end = 0, n_chunks
    while True:
        message = incoming[:, start:end].copy()
        for pos in range(_CHUNK_SIZE):
            np.copyto(message, 1, where=reset_mask[pos, start:end])
            messages[pos, :, start:end] = message
            message = transitions @ (message * chunks[pos, :, start:end])
            message /= message.sum(axis=0)
        has_changed = (
            np.abs(message - incoming[:, start + 1 : end + 1])
            > _CONVERGENCE_TOLERANCE * message
        ).any(axis=0)
        incoming[:, start + 1 : end + 1] = message
        stale_chunks = start + 1 + np.flatnonzero(has_changed[: n_chunks - start - 1])
        if not len(stale_chunks):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        start, end = stale_chunks[0], stale_chunks[-1] + 1
