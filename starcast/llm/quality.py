"""Text quality scoring with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, so fitting reduces to one small linear system whose terms are
summed per partition. Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on
leave-one-out scores, which ridge regression provides in closed form, so every example is used in both steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, sum_batches
from starcast.llm.rows import build_lookup
from starcast.llm.tasks.statistics import STATISTICS, FourierFeatures, text_statistics
from starcast.storage import stage

THRESHOLD = 0.5

_MIN_STDDEV = 0.01
_CALIBRATION_BINS = 200


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with calibrated ``probabilities`` at the increasing scores in ``knots``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, statistics: Column | None = None) -> Column:
        """Return the probability that each row's full ``text`` is high quality, using ``statistics`` if provided.

        A null text gets the same score as an empty one.
        """
        features = self.features
        weights = self.weights
        knots = self.knots
        probabilities = self.probabilities

        def predict_proba(values: pa.ListArray) -> pa.Array:
            return pa.array(np.interp(features(values) @ weights, knots, probabilities))

        return batch_column(
            docs,
            predict_proba,
            "double",
            compute_text_statistics(docs) if statistics is None else statistics,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the score as a ``quality`` column, replacing any existing one. Duplicate rows are preserved."""
        return docs.withColumn("quality", self.score(docs))

    def reject(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.where(self.score(docs) >= threshold)


def compute_text_statistics(docs: DataFrame) -> Column:
    """Return an array column of the statistics used to score each row's ``text``."""
    return batch_column(docs, text_statistics, "array<double>", "text")


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``(doc_id, text)`` with ``(doc_id, label)`` on ``doc_id`` and return ``(statistics, label)`` rows.

    Texts are never shuffled. If the labels are small enough to broadcast, the join runs first and statistics are
    computed only for labelled texts; otherwise they are computed for all texts and then joined. Other columns are not
    read.
    """
    texts = docs.select("doc_id", "text")
    label_lookup = build_lookup(labels.select("doc_id", "label"), "doc_id")
    statistics = compute_text_statistics(texts).alias("statistics")
    if label_lookup.is_small:
        return label_lookup.join_to(texts, "inner").select(statistics, "label")
    return (
        texts.select("doc_id", statistics)
        .join(label_lookup.table, "doc_id")
        .drop("doc_id")
    )


def fit_quality_model(
    examples: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``(statistics, label)`` rows with a non-null label: 1 for high quality, 0 for low quality.

    ``bandwidth`` is the kernel bandwidth in standard deviations. Duplicate rows count once per occurrence. If all
    labels are equal, every text gets that value as its score; if there are no labels, every text scores 0.5.
    """
    examples = stage(
        examples.select("statistics", F.col("label").cast("double")).dropna(
            subset="label"
        )
    )
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    positive_rate, mean, stddev = examples.agg(
        F.avg("label"),
        F.array(*map(F.avg, stat_cols)),
        F.array(*map(F.stddev_pop, stat_cols)),
    ).first()
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), n_frequencies)
    )
    if positive_rate is None:
        features = FourierFeatures(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), frequencies
        )
        return QualityModel(
            features, np.zeros(features.width), np.zeros(1), np.array([0.5])
        )
    features = FourierFeatures(
        np.array(mean), np.maximum(stddev, _MIN_STDDEV), frequencies
    )

    def normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = features(batch["statistics"])
        return design_matrix.T @ np.column_stack(
            [design_matrix, batch["label"].to_numpy() - positive_rate]
        )

    equations = sum_batches(
        examples, normal_equations, (features.width, features.width + 1)
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after a fork, and starting Spark forks.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(features.width), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def leave_one_out_scores(statistics: pa.ListArray, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            (design_matrix @ weights - leverage * (labels.to_numpy() - positive_rate))
            / (1 - leverage)
        )

    scored = examples.withColumn(
        "score",
        batch_column(examples, leave_one_out_scores, "double", "statistics", "label"),
    )
    return QualityModel(features, weights, *_calibrate(scored))


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to points sorted by ``x`` and return the weighted mean ``x`` and ``y`` of each block.

    Uses the pool adjacent violators algorithm: adjacent blocks are merged until their mean ``y`` strictly increases.
    """
    blocks: list[np.ndarray] = []
    for block in np.column_stack([x * weights, y * weights, weights]):
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block = block + blocks.pop()
        blocks.append(block)
    x_sums, y_sums, weight_sums = np.transpose(blocks)
    return x_sums / weight_sums, y_sums / weight_sums


def _calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on narrow score bins aggregated in Spark. The arctangent bounds the number of bins."""
    bin_id = F.floor(F.atan("score") * _CALIBRATION_BINS)
    bins = scored.groupBy(bin_id).agg(F.avg("score"), F.avg("label"), F.count("*"))
    _, scores, positive_rates, counts = np.array(sorted(bins.collect())).T
    knots, probabilities = fit_isotonic(scores, positive_rates, counts)
    return knots, probabilities.clip(0, 1)
