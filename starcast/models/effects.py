"""The effects model: a rating is the global mean ``mu``, plus a movie effect ``b_i``, plus a user effect ``b_u``.

An effect is the sum of the residuals of a movie's or user's ``n`` ratings, divided by ``n + lam``. The regularization
penalty ``lam`` shrinks effects estimated from few ratings; 0 gives unregularized means. Movie effects are fitted
first, then user effects, in one pass each. Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import double_lit
from starcast.operators.frames import create_small_df, union_users_and_movies
from starcast.operators.interactions import usable_triples
from starcast.operators.lookup import Lookup
from starcast.operators.skew import HotKeys
from starcast.session import run_concurrently
from starcast.storage import Folder

# Regularization penalty used when the model is not tuned.
DEFAULT_PENALTY = 5.0

_SETTINGS_SCHEMA = "mu double, lam double, has_movies boolean, has_users boolean"


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``mu`` is None if the training set was empty. User effects, or both effects, may be omitted."""

    mu: float | None
    lam: float | None = None
    movies: Lookup | None = None
    users: Lookup | None = None

    def predict(self, df: DataFrame, unseen_as_zero: bool = False) -> DataFrame:
        """Add the model's effects and ``prediction`` to every row.

        Ids not seen in training get a null effect, and a null prediction unless ``unseen_as_zero`` is set.
        """
        prediction = double_lit(self.mu)
        for effects, effect_col in ((self.movies, "b_i"), (self.users, "b_u")):
            if effects is not None:
                df = effects.select(effect_col).join_to(df)
                prediction += (
                    F.coalesce(effect_col, F.lit(0.0))
                    if unseen_as_zero
                    else F.col(effect_col)
                )
        return df.withColumn("prediction", prediction)

    def effects_by_side(self) -> DataFrame:
        """Return the union of user and movie effects as ``(side, id, n, effect, mu)``."""
        users = self.users.table.select(
            "user_id", F.col("n_u").alias("n"), F.col("b_u").alias("effect")
        )
        movies = self.movies.table.select(
            "movie_id", F.col("n_i").alias("n"), F.col("b_i").alias("effect")
        )
        return union_users_and_movies(users, movies).withColumn(
            "mu", double_lit(self.mu)
        )

    def save(self, store: Folder) -> None:
        """Write the model to the tables ``settings``, ``movie_effects`` and ``user_effects``."""
        settings = (self.mu, self.lam, self.movies is not None, self.users is not None)
        tables = {
            "settings": create_small_df(store.spark, [settings], _SETTINGS_SCHEMA)
        }
        for name, effects in (
            ("movie_effects", self.movies),
            ("user_effects", self.users),
        ):
            if effects is not None:
                tables[name] = effects.table
        store.write_all(tables)

    @classmethod
    def load(cls, store: Folder) -> EffectsModel:
        """Load a model written by :meth:`save`."""
        settings = store.read("settings", _SETTINGS_SCHEMA).first()

        def load_effects(is_stored: bool, name: str, key: str) -> Lookup | None:
            return Lookup.of_stored(store.read(name), key) if is_stored else None

        movies, users = run_concurrently(
            store.spark,
            partial(load_effects, settings.has_movies, "movie_effects", "movie_id"),
            partial(load_effects, settings.has_users, "user_effects", "user_id"),
        )
        return cls(settings.mu, settings.lam, movies, users)


class TrainingSet:
    """The usable rows of a ratings table, with precomputed aggregates shared by all models and penalties.

    ``movies`` holds each movie's rating count ``n_i`` and the sum ``s`` of its ratings' deviations from ``mu``.
    ``largest`` is the maximum absolute rating.
    """

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        self.rows = usable_triples(ratings)
        by_movie = self.rows.groupBy("movie_id").agg(
            F.count("*").alias("n_i"),
            F.sum("rating").alias("total"),
            F.max(F.abs("rating")).alias("largest"),
        )
        mu = F.sum("total") / F.sum("n_i")
        totals = Lookup.of(
            by_movie,
            "movie_id",
            n_ratings=F.sum("n_i"),
            mu=mu,
            largest=F.max("largest"),
        )
        self.largest: float = totals.measures.largest or 0.0
        self.n_rows: int = totals.measures.n_ratings or 0
        self.mu: float | None = totals.measures.mu
        self.movies = totals.select(
            "n_i", (F.col("total") - F.col("n_i") * double_lit(self.mu)).alias("s")
        )

    @cached_property
    def hot_movies(self) -> HotKeys:
        """Hot ``movie_id`` keys, derived from the precomputed counts without rescanning the ratings."""
        return HotKeys.of_counts(self.movies.table, "movie_id", "n_i")

    def join_movies(
        self, movies: Lookup, df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a movie lookup table to ``df``, the training rows or a subset of them, scanning ``df`` only once."""
        return movies.join_to(
            df, how, hot_keys=None if movies.is_small else self.hot_movies
        )

    def fit_mean(self) -> EffectsModel:
        """Return the baseline model that always predicts ``mu``."""
        return EffectsModel(self.mu)

    def fit_movie_effects(self, lam: float = DEFAULT_PENALTY) -> EffectsModel:
        """Fit the model ``mu + b_i`` without rescanning the ratings."""
        if lam < 0:
            raise ValueError(f"a penalty cannot be negative: {lam}")
        b_i = F.col("s") / (F.col("n_i") + lam)
        return EffectsModel(
            self.mu, float(lam), self.movies.select("n_i", b_i.alias("b_i"))
        )

    def fit_effects(self, lam: float = DEFAULT_PENALTY) -> EffectsModel:
        """Fit the model ``mu + b_i + b_u``."""
        return self.fit_user_effects(self.fit_movie_effects(lam))

    def fit_user_effects(self, model: EffectsModel) -> EffectsModel:
        """Extend a movie effects model with user effects fitted to its residuals."""
        residual = F.col("rating") - (double_lit(model.mu) + F.col("b_i"))
        users = self.join_movies(model.movies.select("b_i"), self.rows).groupBy(
            "user_id"
        )
        users = users.agg(
            F.count("*").alias("n_u"),
            (F.sum(residual) / (F.count("*") + model.lam)).alias("b_u"),
        )
        return EffectsModel(
            model.mu, model.lam, model.movies, Lookup.of(users, "user_id")
        )
