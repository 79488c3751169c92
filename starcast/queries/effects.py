"""Queries that fit effect models and generate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.literals import double_lit
from starcast.models.effects import EffectsModel, TrainingSet
from starcast.models.joint import fit_joint_effects
from starcast.models.penalties import best_penalty, holdout_curves, movie_curve
from starcast.operators.interactions import usable_triples
from starcast.queries import sql
from starcast.sources.tables import read_table, read_tables
from starcast.storage import Folder


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count ``n`` and mean ``mu`` of the usable ratings."""
    usable_ratings = usable_triples(read_table(spark, data_dir, "ratings"))
    return usable_ratings.agg(F.count("*").alias("n"), F.avg("rating").alias("mu"))


GLOBAL_MEAN_SQL = (
    f"SELECT count(*) AS n, avg(rating) AS mu FROM {sql.usable('ratings')}"
)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count and residual sum, which are sufficient to derive its effect for any penalty."""
    training = TrainingSet(read_table(spark, data_dir, "ratings"))
    return training.movies.table.withColumn("mu", double_lit(training.mu))


RESIDUAL_STATS_SQL = f"""
WITH {sql.effects()}
SELECT movie_id, count(*) AS n_i, sum(rating - mu) AS s, mu FROM fitted, mean GROUP BY movie_id, mu
"""


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating with the global mean baseline."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return TrainingSet(ratings).fit_mean().predict(test)


MEAN_MODEL_SQL = (
    f"WITH {sql.effects()} SELECT t.*, mu AS prediction FROM test_ratings t, mean"
)


def movie_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating as the global mean plus the unregularized movie effect."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return TrainingSet(ratings).fit_movie_effects(lam=0).predict(test)


MOVIE_EFFECT_MODEL_SQL = f"""
WITH {sql.effects(penalties=sql.penalty(0))}
SELECT t.*, b_i, mu + b_i AS prediction FROM test_ratings t LEFT JOIN movie_effects USING (movie_id)
"""


def movie_user_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating as the global mean plus the unregularized movie and user effects."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return TrainingSet(ratings).fit_effects(lam=0).predict(test)


MOVIE_USER_EFFECT_MODEL_SQL = f"""
WITH {sql.effects(penalties=sql.penalty(0))}
SELECT t.*, b_i, b_u, mu + b_i + b_u AS prediction
FROM test_ratings t LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
"""


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rating with its regularized prediction, which is null for an unseen user or movie."""
    ratings, validation = read_tables(spark, data_dir, "ratings", "validation_ratings")
    return (
        TrainingSet(ratings)
        .fit_effects()
        .predict(validation)
        .select("user_id", "movie_id", "rating", "prediction")
    )


VALIDATION_PREDICTIONS_SQL = f"""
WITH {sql.effects()}
SELECT user_id, movie_id, rating, mu + b_i + b_u AS prediction
FROM validation_ratings LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
"""


def regularized_movie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized movie effects using the penalty that minimizes test RMSE."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    training = TrainingSet(ratings)
    model = training.fit_movie_effects(best_penalty(movie_curve(training, test)))
    return model.movies.table.withColumns(
        {"mu": double_lit(model.mu), "lam": F.lit(model.lam)}
    )


REGULARIZED_MOVIE_MODEL_SQL = f"""
WITH chosen AS (SELECT lam FROM {sql.min_rmse_row(sql.curve('mu + b_i'))}), {sql.effects(penalties='chosen')}
SELECT movie_id, n_i, b_i, mu, lam FROM movie_effects
"""


def regularized_movie_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized movie and user effects using the shared penalty that minimizes test RMSE."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    training = TrainingSet(ratings)
    model = training.fit_effects(
        best_penalty(holdout_curves(training, test).movie_user)
    )
    return model.effects_by_side().withColumn("lam", F.lit(model.lam))


REGULARIZED_MOVIE_USER_MODEL_SQL = f"""
WITH chosen AS (SELECT lam FROM {sql.min_rmse_row(sql.curve('mu + b_i + b_u'))}), {sql.effects(penalties='chosen')}
SELECT 'movie' AS side, movie_id AS id, n_i AS n, b_i AS effect, mu, lam FROM movie_effects
UNION ALL SELECT 'user', user_id, n_u, b_u, mu, lam FROM user_effects, mean
"""


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects with alternating updates until convergence."""
    return fit_joint_effects(
        TrainingSet(read_table(spark, data_dir, "ratings"))
    ).effects_by_side()


def lookup_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the regularized model, then score every request, using a zero effect for unseen IDs."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "score_requests")
    store = Folder.given_or_fresh(spark, output, "effects-model")
    TrainingSet(ratings).fit_effects().save(store)
    return EffectsModel.load(store).predict(requests, unseen_as_zero=True)


LOOKUP_EFFECTS_SQL = f"""
WITH {sql.effects()}
SELECT r.*, b_i, b_u, (SELECT mu FROM mean) + coalesce(b_i, 0) + coalesce(b_u, 0) AS prediction
FROM score_requests r LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
"""
