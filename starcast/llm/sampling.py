"""Deterministic, size-limited document sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import Lookup


def balanced_sample(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``limit`` ``(doc_id, label, text)`` rows, stratified by the ``(doc_id, label)`` rows in ``labels``.

    Each label gets an equal quota, and a rare label's unused quota goes to the others. Rows are selected by a hash of
    the id, so the sample doesn't depend on partitioning. Null ids and labels are excluded, and duplicate ids count
    once, keeping the greatest text. Only the sampled texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = Lookup.of(
        labels.groupBy("label").agg(F.count_distinct("doc_id").alias("size")), "label"
    )
    # Approximate each row's rank within its class in hash order.
    rank = (F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5) * F.col("size")
    candidates = (
        class_sizes.join_to(labels)
        .select(rank.alias("rank"), "doc_id", "label")
        .where(F.col("rank") <= limit)
    )
    sampled = candidates.distinct().orderBy(*candidates.columns).limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
