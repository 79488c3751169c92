"""Prediction error metrics, computed over rows with ``rating`` and ``prediction`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.models.effects import EffectsModel
from starcast.operators.interactions import usable_triples

# A model meets the target when its root mean squared error on held-out ratings is below this value.
RMSE_TARGET = 0.86490


def error(prediction: Column | str = "prediction") -> Column:
    """Return the signed error: rating minus prediction."""
    return F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE over non-null predictions; it is null if there are none."""
    return F.sqrt(F.avg(error(prediction) * error(prediction)))


def with_meets_target(results: DataFrame, target: float = RMSE_TARGET) -> DataFrame:
    """Add a ``meets_target`` column indicating whether ``rmse`` is below the target."""
    return results.withColumn("meets_target", F.col("rmse") < target)


def scored_rows(model: EffectsModel, held_out: DataFrame) -> DataFrame:
    """Add predictions to the usable held-out rows, dropping those the model cannot predict."""
    return model.predict(usable_triples(held_out)).where(
        F.col("prediction").isNotNull()
    )


def score(predictions: DataFrame) -> DataFrame:
    """Return a single row ``(n_scored, rmse)`` computed over non-null predictions."""
    return predictions.agg(
        F.count("prediction").alias("n_scored"), rmse().alias("rmse")
    )


def compute_strict_rmse(predictions: DataFrame) -> DataFrame:
    """Return a single row ``(n, n_scored, rmse_scored, rmse)``, where ``rmse`` is null if any prediction is null."""
    n, n_scored = F.count("*"), F.count("prediction")
    return predictions.agg(
        n.alias("n"),
        n_scored.alias("n_scored"),
        rmse().alias("rmse_scored"),
        F.when(n == n_scored, rmse()).alias("rmse"),
    )
