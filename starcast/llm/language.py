"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

Each word's features are its affixes, character n-grams and lexicon entry. Learned transition weights resolve ambiguous
words from their neighbours. Corpora are labelled per document rather than per word, so code-switched training texts
are synthesized by concatenating passages from labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, map_batches
from starcast.llm.descent import Adam
from starcast.llm.sampling import balanced_sample
from starcast.llm.tasks.arrays import slices_by_size
from starcast.llm.tasks.chain import FEATURE_BITS, LinearChainCRF, Lexicon, WordFeatures
from starcast.llm.tasks.words import TokenizedTexts, as_strings

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "struct<label:int,share:double,runs:array<struct<label:int,start:bigint,n_words:bigint>>>"
_LEXICON_MIN_SHARE, _LEXICON_MIN_COUNT = 1e-4, 5
_PASSAGE_CHARS = range(30, 400)
_PASSAGES_PER_TEXT = 4
_N_BATCHES, _N_EPOCHS = 8, 5
_MAX_CHAR_LABEL_PRODUCT = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF whose labels are indexes into ``languages``."""

    languages: tuple[str, ...]
    chain: LinearChainCRF

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``language`` struct column ``(lang, score, segments)`` predicted from the full ``text``.

        ``lang`` is the language with the highest expected word count, with ties broken by name, and ``score`` is its
        share of the words. ``segments`` are runs ``(lang, start, n_words)`` of words with the same most likely
        language, where ``start`` is in code points. A text that is null or has no letters gets ``und``, a score of 0
        and no segments. All rows are preserved, including duplicates, and an existing ``language`` column is replaced.
        """
        crf = self.chain
        max_slice_size = _MAX_CHAR_LABEL_PRODUCT // len(self.languages)

        def predict(texts: pa.Array) -> pa.StructArray:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    crf.label(texts[chunk])
                    for chunk in slices_by_size(sizes, max_slice_size)
                ]
            )

        prediction = F.col("language")
        lang_names = F.lit(list(self.languages))
        lang = F.coalesce(F.get(lang_names, prediction["label"]), F.lit(UNDETERMINED))
        segments = F.transform(
            prediction["runs"],
            lambda run: F.struct(
                lang_names[run["label"]].alias("lang"),
                run["start"].alias("start"),
                run["n_words"].alias("n_words"),
            ),
        )
        result = F.struct(
            lang.alias("lang"),
            prediction["share"].alias("score"),
            segments.alias("segments"),
        )
        return docs.withColumn(
            "language", batch_column(docs, predict, _PREDICTION_SCHEMA, "text")
        ).withColumn("language", result)


def fit_language_model(
    docs: DataFrame, max_passages: int = 8_000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the ``(doc_id, text, lang)`` rows with a non-null ``lang``.

    The lexicon is built from all labelled documents. The weights are trained on a class-balanced sample of at most
    ``max_passages`` documents, using one passage of up to 400 characters from each. Without training data, the model's
    only language is ``und``.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label")).where(
        F.isnotnull("label")
    )
    languages = sorted(
        row.label for row in labelled.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    n_labels = max(len(languages), 1)
    weights, transitions = (
        np.zeros((n_labels, width), np.float32)
        for width in (1 << FEATURE_BITS, n_labels)
    )
    crf = LinearChainCRF(_build_lexicon(labelled), weights, transitions)

    sample = balanced_sample(labelled, labelled, max_passages, seed)
    passages = sample.withColumn("text", _sample_passage("text")).toArrow()
    passages = passages.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    labels = np.array(
        [languages.index(label) for label in passages["label"].to_pylist()], np.int64
    )
    _train_crf(crf, np.array(as_strings(passages["text"]), object), labels, seed)
    return LanguageModel(tuple(languages or [UNDETERMINED]), crf)


def _build_lexicon(labelled: DataFrame) -> Lexicon:
    """Build a lexicon of the words that reach the minimum count and relative frequency in at least one language.

    Each language contributes at most ``1 / _LEXICON_MIN_SHARE`` words, which bounds the size of the result.
    """

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(as_strings(batch["text"]))
        labels = batch["label"].dictionary_encode()
        word_labels = np.repeat(
            labels.indices.to_numpy().astype(np.int64), words.counts
        )
        packed_keys, counts = np.unique(
            word_labels << 32 | words.ids, return_counts=True
        )
        hashes = words.vocabulary.hashes()[packed_keys & 0xFFFFFFFF]
        return pa.record_batch(
            {
                "label": labels.dictionary.take(packed_keys >> 32),
                "word": hashes,
                "n": counts,
            }
        )

    partial_counts = map_batches(
        labelled.select("label", "text"),
        count_words,
        "label string, word bigint, n bigint",
    )
    counts = partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
    # Safe to broadcast: there are at most MAX_LANGUAGES rows.
    totals = F.broadcast(counts.groupBy("label").agg(F.sum("n").alias("total")))
    min_count = F.greatest(
        F.col("total") * _LEXICON_MIN_SHARE, F.lit(_LEXICON_MIN_COUNT)
    )
    frequent_words = counts.join(totals, "label").where(F.col("n") >= min_count)
    entries = frequent_words.groupBy("word").agg(
        F.hash(F.sort_array(F.collect_list("label"))).alias("languages")
    )
    return Lexicon(
        *(column.to_numpy() for column in entries.toArrow().sort_by("word").columns)
    )


def _sample_passage(text_col: str) -> Column:
    """Extract a passage whose length and offset are derived from text hashes, trimming partial words at both ends."""
    length = _PASSAGE_CHARS.start + F.pmod(F.hash(text_col), len(_PASSAGE_CHARS))
    padded = F.concat(F.lit(" "), text_col, F.lit(" "))
    start = F.pmod(
        F.xxhash64(text_col), F.greatest(F.length(padded) - length + 1, F.lit(1))
    ).cast("int")
    return F.regexp_replace(
        padded.substr(start + 1, length), r"^\S{0,20}\s|\s\S{0,20}$", ""
    )


def _train_crf(
    crf: LinearChainCRF, passages: np.ndarray, labels: np.ndarray, seed: int
) -> None:
    """Train the CRF in place by maximizing the conditional log-likelihood of concatenated passages.

    Each word is labelled with the language of its source document.
    """
    batches = []
    for batch_indices in np.array_split(
        np.random.default_rng(seed).permutation(len(passages)), _N_BATCHES
    ):
        words = TokenizedTexts.of(passages[batch_indices])
        concatenated = replace(
            words,
            bounds=np.append(words.bounds[:-1:_PASSAGES_PER_TEXT], words.bounds[-1]),
        )
        if len(words.ids):
            features = WordFeatures.of(words.vocabulary, crf.lexicon)
            batches.append(
                (features, concatenated, np.repeat(labels[batch_indices], words.counts))
            )
    optimizers = Adam(crf.weights, rate=0.1, floor=1e-4), Adam(
        crf.transitions, rate=0.1
    )
    for batch in batches * _N_EPOCHS:
        for optimizer, gradient in zip(optimizers, likelihood_gradients(crf, *batch)):
            optimizer.step(gradient)


def likelihood_gradients(
    crf: LinearChainCRF,
    features: WordFeatures,
    words: TokenizedTexts,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the per-word negative log-likelihood with respect to the weights and transitions."""
    posterior = crf.posterior(features, words)
    errors = posterior.marginals()
    errors[labels, np.arange(len(labels))] -= 1
    weight_grad = np.stack(
        [
            features.gradient(np.bincount(words.ids, row, len(words.vocabulary)))
            for row in errors
        ]
    )
    transition_grad = posterior.transition_counts()
    non_first_indices = np.flatnonzero(~posterior.is_first)
    np.subtract.at(
        transition_grad, (labels[non_first_indices - 1], labels[non_first_indices]), 1
    )
    return weight_grad / len(labels), transition_grad / len(labels)
