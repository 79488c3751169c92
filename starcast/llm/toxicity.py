"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

Unlabelled text is a mixture with a known fraction of toxic text, the class *prior*. The negative-class risk is
therefore the risk on the mixture minus the prior-weighted risk on toxic text. A flexible model can drive that estimate
below zero by overfitting, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, map_batches
from starcast.llm.descent import Adam
from starcast.llm.sampling import balanced_sample
from starcast.llm.tasks.terms import TermMatrix, sigmoid, term_totals
from starcast.storage import checkpoint

THRESHOLD = 0.7

_ENTRIES_SCHEMA = "array<struct<column:bigint,value:double>>"
_MIN_EVIDENCE = 5.0
_MIN_LIFT = 0.4
_KEEP_PROBABILITY = 0.8
_L2_PENALTY = 0.02
_N_STEPS = 300
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with non-negative weights over hashed words and word prefixes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> Column:
        """Score the toxicity of each row's full ``text`` from 0 to 1. Null and empty texts get the lowest score."""
        terms = self.terms
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(TermMatrix.of(texts, terms).times(weights) + bias))

        return batch_column(docs, score_batch, "double", "text")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``toxicity`` score column on every row, including duplicates."""
        return docs.withColumn("toxicity", self.score(docs))

    def reject(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter out toxic rows, returning those that score below the threshold unchanged."""
        return docs.where(self.score(docs) < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 12_000,
    max_terms: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on unlabelled ``(doc_id, text)`` rows, using the ids in ``confirmed`` as positive (toxic) examples.

    Samples at most ``max_examples`` texts, half of them positives if there are enough. The ``max_terms`` most
    overrepresented terms are selected in Spark, and only those features are collected to the driver for training.
    With no positive examples, or with a prior of 0, the model scores everything 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share of all texts, not {prior}")
    label_dfs = [
        df.select("doc_id", F.lit(label).alias("label"))
        for df, label in ((confirmed, True), (docs, False))
    ]
    sample = balanced_sample(docs, label_dfs[0].union(label_dfs[1]), max_examples, seed)
    sample = checkpoint(sample.withColumnRenamed("label", "is_positive"))
    n_positive, n_unlabelled = sample.agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    ).first()
    if not (n_positive and n_unlabelled and prior):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    terms = _select_discriminative_terms(
        sample, n_positive / n_unlabelled, prior, max_terms
    )
    entries = batch_column(
        sample,
        lambda texts: TermMatrix.of(texts, terms).to_arrow(),
        _ENTRIES_SCHEMA,
        "text",
    )
    examples = sample.select(
        "doc_id", "is_positive", entries.alias("entries")
    ).toArrow()
    examples = examples.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    matrix = TermMatrix.from_arrow(examples["entries"].combine_chunks(), terms)
    return _minimize_risk(matrix, examples["is_positive"].to_numpy(), prior, seed)


def non_negative_risk(
    scores: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and its gradient with respect to each example's logit."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    negative_risk = negative_weights @ scores
    score_grads = (negative_weights if negative_risk > 0 else 0) - positive_weights
    return positive_weights @ (1 - scores) + max(
        negative_risk, 0
    ), score_grads * scores * (1 - scores)


def _select_discriminative_terms(
    sample: DataFrame, positives_per_unlabelled: float, prior: float, limit: int
) -> np.ndarray:
    """Select the terms that are strongly and significantly overrepresented in positive versus unlabelled texts.

    A term used only in toxic texts has a lift of ``1 / prior``. Significance is measured by the log-likelihood ratio
    of a Poisson count.
    """
    subtotals = map_batches(
        sample,
        term_totals,
        "term bigint, positive double, unlabelled double, n_positive bigint",
    )
    totals = subtotals.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in subtotals.columns[1:])
    )
    observed = F.col("positive")
    expected = (F.col("unlabelled") + 1) * positives_per_unlabelled
    llr = F.round(observed * F.log(observed / expected) - observed + expected, 6)
    has_min_lift = observed > expected * (1 + _MIN_LIFT * (1 / prior - 1))
    candidates = totals.where(
        (F.col("n_positive") > 1) & has_min_lift & (llr > _MIN_EVIDENCE)
    )
    return np.sort(
        candidates.orderBy(llr.desc(), "term").limit(limit).toArrow()["term"].to_numpy()
    )


def _minimize_risk(
    matrix: TermMatrix, is_positive: np.ndarray, prior: float, seed: int
) -> ToxicityModel:
    """Fit the weights with Adam, using dropout so a term gets weight even when others already explain the example."""
    rng = np.random.default_rng(seed)
    parameters = np.append(np.zeros(len(matrix.terms)), np.log(prior))
    weights = parameters[:-1]
    optimizer = Adam(parameters, _LEARNING_RATE)
    for _ in range(_N_STEPS):
        masked = replace(
            matrix,
            values=matrix.values * (rng.random(len(matrix.values)) < _KEEP_PROBABILITY),
        )
        _, logit_grads = non_negative_risk(
            sigmoid(masked.times(weights) + parameters[-1]), is_positive, prior
        )
        l2_grad = _L2_PENALTY * prior / is_positive.sum() * weights
        optimizer.step(
            np.append(masked.transposed_times(logit_grads) + l2_grad, logit_grads.sum())
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        matrix.terms[weights > 0], weights[weights > 0], float(parameters[-1])
    )
