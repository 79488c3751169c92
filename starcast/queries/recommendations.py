"""Movie recommendation queries based on the regularized effects model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.models import recommend
from starcast.models.effects import TrainingSet
from starcast.operators.interactions import enrich_with_movies
from starcast.queries import sql
from starcast.sources.tables import read_tables
from starcast.storage import Folder, checkpoint

_TOP_N_CTES = f"""
{sql.effects()},
ranking AS (SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS rank FROM movie_effects),
candidates AS (SELECT user_id, b_u, unnest(range(1, n_u + 11)) AS rank FROM user_effects),
lists AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS place, movie_id,
        mu + b_i + b_u AS prediction
    FROM candidates JOIN ranking USING (rank) ANTI JOIN fitted USING (user_id, movie_id) QUALIFY place <= 10)
"""


def recommend_top_n(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's top ten unrated movies by predicted rating."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    training = TrainingSet(ratings)
    top_n = enrich_with_movies(
        recommend.recommend(training.fit_effects(), training.rows),
        movies.select("movie_id", "title"),
    )
    store = Folder.given_or_fresh(spark, output, "recommendations")
    return store.write(
        "recommendations",
        top_n.select("user_id", "place", "movie_id", "title", "prediction"),
    )


RECOMMEND_TOP_N_SQL = f"""
WITH {_TOP_N_CTES} SELECT user_id, place, movie_id, title, prediction FROM lists LEFT JOIN movies USING (movie_id)
"""


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, precision@k and recall@k for k = 1 to 10 against the movies users liked in the test set."""
    ratings, test_ratings = read_tables(spark, data_dir, "ratings", "test_ratings")
    training = TrainingSet(ratings)
    model = training.fit_effects()
    liked_movies = checkpoint(recommend.liked_movies(test_ratings))
    top_n = recommend.recommend(
        model, training.rows, users=liked_movies.select("user_id").distinct()
    )
    return recommend.hit_rates(top_n, liked_movies, model.users.table)


RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {_TOP_N_CTES},
liked AS (
    SELECT DISTINCT user_id, movie_id FROM {sql.usable('test_ratings')} SEMI JOIN user_effects USING (user_id)
    WHERE rating >= 4),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 11)),
by_user AS (
    SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (place <= k) AS hits
    FROM liked LEFT JOIN lists USING (user_id, movie_id), ks GROUP BY k, user_id)
SELECT k, count(user_id) AS n_users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
    avg(hits / k) AS precision_at_k, avg(hits / n_liked) AS recall_at_k
FROM ks LEFT JOIN by_user USING (k) GROUP BY k
"""


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies with and without regularization, which suppresses rarely rated movies."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    ranked_movies = recommend.best_and_worst_movies(TrainingSet(ratings)).join(
        movies, "movie_id", "left"
    )
    return ranked_movies.select(
        "lam", "direction", "place", "movie_id", "title", "n_i", "b_i"
    )


BEST_AND_WORST_MOVIES_SQL = f"""
WITH {sql.effects(penalties=sql.penalty(0, 5))}
SELECT lam, direction,
    CAST(row_number() OVER (PARTITION BY lam, direction ORDER BY sign * round(b_i, 9), movie_id) AS INTEGER) AS place,
    movie_id, title, n_i, b_i
FROM movie_effects LEFT JOIN movies USING (movie_id), (VALUES ('best', -1), ('worst', 1)) directions(direction, sign)
QUALIFY place <= 10
"""
