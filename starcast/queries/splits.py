"""Train/test split queries that keep cold-start users and movies out of the holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import sampling, splitting
from starcast.operators.interactions import enrich_with_movies
from starcast.operators.splitting import KnownIds
from starcast.queries import sql
from starcast.sources.tables import read_table, read_tables


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic holdout of exactly 10% of each rating stratum."""
    return sampling.stratified_holdout(read_table(spark, data_dir, "ratings"))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable rating as train, test or validation, with no unseen users or movies in the holdout sets."""
    return splitting.three_way_split(read_table(spark, data_dir, "ratings"))


def known_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose user and movie both appear in the training set."""
    ratings, test_ratings = read_tables(spark, data_dir, "ratings", "test_ratings")
    return KnownIds(ratings).known_rows(test_ratings)


KNOWN_TEST_RATINGS_SQL = f"SELECT * FROM test_ratings WHERE {sql.is_known()}"


def unseen_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start test ratings, which must move back to the training set, with their titles."""
    ratings, test_ratings, movies = read_tables(
        spark, data_dir, "ratings", "test_ratings", "movies"
    )
    return enrich_with_movies(KnownIds(ratings).unseen_rows(test_ratings), movies)


UNSEEN_TEST_RATINGS_SQL = (
    f"SELECT * FROM {sql.enriched('test_ratings')} WHERE NOT {sql.is_known()}"
)


def repaired_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training ratings and the cold-start test ratings."""
    ratings, test_ratings = read_tables(spark, data_dir, "ratings", "test_ratings")
    return ratings.unionByName(KnownIds(ratings).unseen_rows(test_ratings))


REPAIRED_TRAINING_SET_SQL = f"SELECT * FROM ratings UNION ALL SELECT * FROM test_ratings WHERE NOT {sql.is_known()}"


def warm_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test ratings labelled by split, with cold-start test ratings moved to training."""
    return splitting.warm_start_split(
        *read_tables(spark, data_dir, "ratings", "test_ratings")
    )


WARM_START_SPLIT_SQL = f"""
SELECT *, 'train' AS split, false AS moved FROM ratings
UNION ALL SELECT *, if({sql.is_known()}, 'test', 'train'), NOT {sql.is_known()} FROM test_ratings
"""
