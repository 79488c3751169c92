"""Queries for hyperparameter tuning, evaluation and error analysis of the effect models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.models import backtest, diagnostics, evaluation, penalties
from starcast.models.effects import TrainingSet
from starcast.operators.frames import union_with_label
from starcast.operators.interactions import usable_triples
from starcast.plans.evaluation import final_effects_evaluation
from starcast.plans.leaderboard import compare_effect_models
from starcast.queries import sql
from starcast.sources.tables import RATING_SETS, read_table, read_tables
from starcast.storage import Folder


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return TrainingSet(ratings), test


def _score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    training, test = _load_train_and_test(spark, data_dir)
    return evaluation.scored_rows(training.fit_effects(), test)


def rmse_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unregularized model's RMSE on each split; ``rmse`` is null if any usable row cannot be scored."""
    splits = dict(zip(RATING_SETS, read_tables(spark, data_dir, *RATING_SETS)))
    model = TrainingSet(splits["ratings"]).fit_effects(lam=0)
    metrics = {
        name: evaluation.compute_strict_rmse(model.predict(usable_triples(df)))
        for name, df in splits.items()
    }
    return union_with_label("set_name", metrics)


_SET_RMSE_TEMPLATE = f"""
SELECT '<set>' AS set_name, count(*) AS n, count(b_i + b_u) AS n_scored,
    sqrt(avg(pow(rating - mu - b_i - b_u, 2))) AS rmse_scored, CASE WHEN n = n_scored THEN rmse_scored END AS rmse
FROM {sql.usable('<set>')} LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
"""

RMSE_BY_SET_SQL = f"WITH {sql.effects(penalties=sql.penalty(0))} {sql.union_over_tables(_SET_RMSE_TEMPLATE, *RATING_SETS)}"


def lambda_sweep_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the regularized movie model over a grid of 41 penalties."""
    return penalties.movie_curve(*_load_train_and_test(spark, data_dir))


LAMBDA_SWEEP_MOVIE_SQL = sql.curve("mu + b_i")


def lambda_sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the regularized movie and user model over a grid of 41 penalties."""
    return penalties.holdout_curves(*_load_train_and_test(spark, data_dir)).movie_user


LAMBDA_SWEEP_MOVIE_USER_SQL = sql.curve("mu + b_i + b_u")


def best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty with the lowest test RMSE per regularized model; empty if no test rating can be scored."""
    curves = penalties.holdout_curves(*_load_train_and_test(spark, data_dir))
    curves_df = union_with_label(
        "model",
        {
            "regularized_movie": curves.movie,
            "regularized_movie_user": curves.movie_user,
        },
    )
    return curves_df.where("is_best").drop("is_best")


BEST_PENALTIES_SQL = f"""
SELECT 'regularized_movie' AS model, lam, n_scored, rmse FROM ({LAMBDA_SWEEP_MOVIE_SQL}) WHERE is_best
UNION ALL SELECT 'regularized_movie_user', lam, n_scored, rmse FROM ({LAMBDA_SWEEP_MOVIE_USER_SQL}) WHERE is_best
"""


def lambda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-fold cross-validated RMSE over a grid of 41 penalties, without using the test set."""
    return penalties.cross_validated_curve(read_table(spark, data_dir, "ratings"))


_FOLD_ERRORS_TEMPLATE = f"""
WITH {sql.effects('(SELECT * FROM dealt WHERE fold <> <set>)', sql.PENALTY_GRID)}
SELECT lam, rating - (SELECT mu FROM mean) - coalesce(b_i, 0) - coalesce(b_u, 0) AS error
FROM (SELECT * FROM dealt, {sql.PENALTY_GRID} WHERE fold = <set>)
    LEFT JOIN movie_effects USING (lam, movie_id) LEFT JOIN user_effects USING (lam, user_id)
"""

LAMBDA_CROSS_VALIDATION_SQL = f"""
WITH dealt AS (SELECT *, ((CAST(user_id AS HUGEINT) + movie_id) % 5 + 5) % 5 AS fold FROM {sql.usable('ratings')}),
errors AS ({sql.union_over_tables(_FOLD_ERRORS_TEMPLATE, '0', '1', '2', '3', '4')}),
pooled AS (
    SELECT lam, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
    FROM {sql.PENALTY_GRID} LEFT JOIN errors USING (lam) GROUP BY lam)
SELECT *, {sql.is_best('lam')} AS is_best FROM pooled
"""


def effect_model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the mean baseline and the four effect models by test RMSE; write the tuning curves and leaderboard."""
    store = Folder.given_or_fresh(spark, output, "effect-leaderboard")
    return compare_effect_models(
        *read_tables(spark, data_dir, "ratings", "test_ratings"), store
    )


EFFECT_MODEL_LEADERBOARD_SQL = f"""
WITH movie AS ({LAMBDA_SWEEP_MOVIE_SQL}), movie_user AS ({LAMBDA_SWEEP_MOVIE_USER_SQL}),
board AS (
    SELECT 1 AS step, 'mean' AS model, NULL AS lam, n_scored, rmse FROM ({sql.curve('mu')}) WHERE lam = 0
    UNION ALL SELECT 2, 'movie', lam, n_scored, rmse FROM movie WHERE lam = 0
    UNION ALL SELECT 3, 'movie_user', lam, n_scored, rmse FROM movie_user WHERE lam = 0
    UNION ALL SELECT 4, 'regularized_movie', * FROM {sql.min_rmse_row('FROM movie')}
    UNION ALL SELECT 5, 'regularized_movie_user', * FROM {sql.min_rmse_row('FROM movie_user')})
SELECT *, {sql.is_best('step')} AS is_best FROM board
"""


def effects_final_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the effects on the full dev set and compute validation RMSE; write tuning curves, models and results."""
    store = Folder.given_or_fresh(spark, output, "final-effects")
    return final_effects_evaluation(*read_tables(spark, data_dir, *RATING_SETS), store)


EFFECTS_FINAL_EVALUATION_SQL = f"""
WITH final AS ({sql.curve('mu + b_i + b_u', '(FROM ratings UNION ALL FROM test_ratings)', 'validation_ratings')}),
chosen AS (
    SELECT 'validation' AS tuned_on, lam FROM {sql.min_rmse_row('FROM final')}
    UNION ALL SELECT 'test', lam FROM {sql.min_rmse_row(LAMBDA_SWEEP_MOVIE_USER_SQL)})
SELECT tuned_on, lam, n_scored, rmse, rmse < 0.86490 AS meets_target FROM chosen JOIN final USING (lam)
"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's RMSE using regularized effects fitted on all earlier years."""
    return backtest.yearly_backtest(read_table(spark, data_dir, "ratings"))


YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, {sql.YEAR_RATED} AS year FROM {sql.usable('ratings')}),
fitted AS (
    SELECT later.year, user_id, movie_id, rating
    FROM dated JOIN (SELECT DISTINCT year FROM dated) later ON dated.year < later.year),
means AS (SELECT year, count(*) AS n_fitted, avg(rating) AS mu FROM fitted GROUP BY year),
movie_effects AS (
    SELECT year, movie_id, sum(rating - mu) / (count(*) + 5) AS b_i
    FROM fitted JOIN means USING (year) GROUP BY year, movie_id),
user_effects AS (
    SELECT year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM fitted JOIN means USING (year) JOIN movie_effects USING (year, movie_id) GROUP BY year, user_id)
SELECT year AS year_rated, n_fitted, count(*) AS n_scored, count(*) - count(b_i + b_u) AS n_unseen,
    sqrt(avg(pow(rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse,
    sqrt(avg(pow(rating - mu, 2))) AS rmse_mean
FROM dated JOIN means USING (year)
    LEFT JOIN movie_effects USING (year, movie_id) LEFT JOIN user_effects USING (year, user_id)
GROUP BY year, n_fitted
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE with and without regularization, bucketed by the movie's and user's training row counts."""
    return diagnostics.error_by_support(
        diagnostics.predict_all_models(*_load_train_and_test(spark, data_dir))
    )


ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.effects(penalties=sql.penalty(0, 5))}
SELECT CAST(pow(10, length(CAST(n_i AS VARCHAR)) - 1) AS BIGINT) AS movie_support,
    CAST(pow(10, length(CAST(n_u AS VARCHAR)) - 1) AS BIGINT) AS user_support, count(*) FILTER (lam = 0) AS n_scored,
    sqrt(avg(pow(rating - mu - b_i - b_u, 2)) FILTER (lam = 0)) AS rmse_plain,
    sqrt(avg(pow(rating - mu - b_i - b_u, 2)) FILTER (lam = 5)) AS rmse_regularized
FROM {sql.scored()} GROUP BY movie_support, user_support
"""


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE and mean error per genre for the regularized model, which does not use genres."""
    return diagnostics.error_by_genre(
        _score_test_rows(spark, data_dir), read_table(spark, data_dir, "movies")
    )


ERROR_BY_GENRE_SQL = f"""
WITH {sql.effects()}
SELECT genre, count(*) AS n_scored, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM (SELECT {sql.EXPLODED_GENRE} AS genre, rating - mu - b_i - b_u AS error FROM {sql.enriched(sql.scored())})
GROUP BY genre
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the regularized model's absolute test errors."""
    return diagnostics.error_quantiles(_score_test_rows(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean regularized prediction with mean rating per half-star bin; include unclipped and clipped RMSE."""
    return diagnostics.calibration(_score_test_rows(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.effects()}
SELECT floor(round(2 * prediction, 9) + 0.5) / 2 AS stars, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
    sqrt(avg(pow(rating - least(greatest(prediction, 0.5), 5), 2))) AS rmse_clipped
FROM (SELECT rating, mu + b_i + b_u AS prediction FROM {sql.scored()}) GROUP BY stars
"""


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each effect, and the default penalty, gives a statistically significant reduction in test MSE."""
    return diagnostics.compare_to_baselines(
        diagnostics.predict_all_models(*_load_train_and_test(spark, data_dir))
    )


MODEL_GAINS_SQL = f"""
WITH {sql.effects(penalties=sql.penalty(0, 5))},
predictions AS (
    SELECT 'mean' AS model, user_id, rating, mu AS prediction FROM {sql.scored()} WHERE lam = 0
    UNION ALL SELECT if(lam = 0, '', 'regularized_') || 'movie', user_id, rating, mu + b_i FROM {sql.scored()}
    UNION ALL SELECT if(lam = 0, '', 'regularized_') || 'movie_user', user_id, rating, mu + b_i + b_u
    FROM {sql.scored()}),
by_user AS (SELECT model, user_id, count(*) AS n, sum(pow(rating - prediction, 2)) AS squares
    FROM predictions GROUP BY model, user_id),
steps(model, baseline) AS (VALUES ('movie', 'mean'), ('movie_user', 'movie'), ('regularized_movie', 'movie'),
    ('regularized_movie_user', 'movie_user')),
gains AS (
    SELECT steps.model, baseline, new.n, old.squares - new.squares AS gain,
        sum(old.squares - new.squares) OVER step / sum(new.n) OVER step AS mean_gain
    FROM steps LEFT JOIN by_user new USING (model)
        LEFT JOIN by_user old ON old.model = baseline AND old.user_id = new.user_id
    WINDOW step AS (PARTITION BY steps.model))
SELECT model, baseline, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_scored, any_value(mean_gain) AS mse_gain,
    CASE WHEN count(n) > 1 THEN sqrt(sum(pow(gain - mean_gain * n, 2))) / sum(n) END AS standard_error,
    round(mse_gain - 1.96 * standard_error, 9) > 0 AS is_significant
FROM gains GROUP BY model, baseline
"""
