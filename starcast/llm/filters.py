"""Fit the toxicity and quality filters on the labelled documents in a data directory, excluding held-out ones."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starcast.llm.quality import (
    QualityModel,
    fit_quality_model,
    build_labelled_examples,
)
from starcast.llm.tables import is_held_out, read_table, training_labels
from starcast.llm.toxicity import ToxicityModel, fit_toxicity_model


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model with toxic labels as confirmed positives. Labels of 0 only help estimate the prior."""
    docs_df = read_table(spark, data_dir, "documents").where(~is_held_out())
    labels_df = training_labels(spark, data_dir, "toxic")
    prior = labels_df.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0]
    return fit_toxicity_model(
        docs_df, labels_df.where(F.col("label") == 1), prior or 0.0
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on all training documents that have a quality label."""
    docs_df = read_table(spark, data_dir, "documents").where(~is_held_out())
    return fit_quality_model(
        build_labelled_examples(docs_df, training_labels(spark, data_dir, "quality"))
    )
