"""Train, test and validation splits in which every held-out user and movie also appears in the training data."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.operators.frames import split_by_condition, union_with_label, union_all
from starcast.operators.lookup import Lookup
from starcast.operators.sampling import (
    HOLDOUT_SHARE,
    StratifiedSample,
    StratifiedSampler,
    rating_counts,
)
from starcast.session import run_concurrently
from starcast.storage import checkpoint, stage

_ID_COLUMNS = ("user_id", "movie_id")

# An ID's status (``standing``) after sample 1 of 2: no rows left, only candidates for sample 2, or a non-candidate row.
_GONE, _AT_RISK, _SAFE = range(3)


class KnownIds:
    """The distinct user and movie IDs in the training data, regardless of the values in other columns."""

    def __init__(self, training: DataFrame):
        exploded_df = training.select(
            F.posexplode(F.array(*_ID_COLUMNS)).alias("side", "id")
        )
        ids_df = stage(exploded_df.distinct(), partition_by=["side"])

        def build_lookup(side: int, key: str) -> Lookup:
            return Lookup.of_stored(
                ids_df.where(F.col("side") == side).select(F.col("id").alias(key)), key
            )

        tasks = (
            partial(build_lookup, side, key) for side, key in enumerate(_ID_COLUMNS)
        )
        self.users, self.movies = run_concurrently(training.sparkSession, *tasks)

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``known``: the user and movie both appear in training, not necessarily together. Nulls never match."""
        df = self.movies.select(F.lit(True).alias("_movie")).join_to(df)
        df = self.users.select(F.lit(True).alias("_user")).join_to(df)
        return df.withColumn(
            "known", F.isnotnull("_movie") & F.isnotnull("_user")
        ).drop("_movie", "_user")

    def known_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that a model fitted on the training data can score."""
        return self.users.join_to(self.movies.join_to(df, "left_semi"), "left_semi")

    def unseen_rows(self, df: DataFrame) -> DataFrame:
        """Return the cold-start rows, the exact complement of :meth:`known_rows`."""
        return self.flag(df).where(~F.col("known")).drop("known")


def warm_start_split(training: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Union both tables with a ``split`` label; holdout rows with an unseen ID are ``moved`` to training.

    IDs are looked up once, in the original ``training``, so moving a row does not make its IDs known.
    """
    is_known = F.col("known")
    flagged_df = KnownIds(training).flag(holdout_df)
    labelled_df = flagged_df.withColumns(
        {"split": F.when(is_known, "test").otherwise("train"), "moved": ~is_known}
    ).drop("known")
    return training.withColumns(
        {"split": F.lit("train"), "moved": F.lit(False)}
    ).unionByName(labelled_df)


def three_way_split(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Label each usable row ``train``, ``test`` or ``validation`` in ``split``.

    Validation is sampled from all rows (``drawn_first``) and test from the remainder (``drawn_second``). Both samples
    are stratified by rating, and sampled rows are put back if their user or movie would have no rows left.

    Most IDs have a row outside both samples' candidate partitions, so they always remain in training. The full dataset
    is aggregated once to find the *rare* IDs with no such row, and only their rows are rechecked for the second sample.
    """
    sampler = StratifiedSampler(ratings.where(is_usable()), share, [seed, seed + 1])
    counts_df, rare_ids_df = _get_rating_counts_and_rare_ids(sampler)
    first_sample = sampler.draw(0, sampler.rows, counts_df)
    is_non_candidate = sampler.is_far(0) & sampler.is_far(1) & ~first_sample.drawn
    non_candidates_df = sampler.rows.where(is_non_candidate).withColumn(
        "drawn_first", F.lit(False)
    )
    candidates_df = sampler.rows.where(~is_non_candidate).withColumn(
        "drawn_first", first_sample.drawn
    )
    validation_df, safe_df, at_risk_df = _stage_split_candidates(
        sampler, candidates_df, _find_at_risk_ids(sampler, first_sample, rare_ids_df)
    )

    dev_df = union_all([non_candidates_df, safe_df, at_risk_df])
    second_sample = sampler.draw(
        1, dev_df, rating_counts(validation_df, taken_from=counts_df)
    )
    if second_sample.stays_near:
        known_df = union_all([non_candidates_df, safe_df]).withColumns(
            {"drawn_second": second_sample.drawn, "known": F.lit(True)}
        )
        dev_df = union_all(
            [
                known_df,
                _flag_holdout_rows(
                    at_risk_df,
                    second_sample,
                    KnownIds(_get_training_ids(at_risk_df, second_sample)),
                ),
            ]
        )
    else:
        dev_df = _flag_holdout_rows(
            dev_df, second_sample, KnownIds(dev_df.where(~second_sample.drawn))
        )

    combined_df = union_with_label(
        "_part",
        {
            "dev": dev_df,
            "validation": validation_df.withColumn("drawn_second", F.lit(False)),
        },
    )
    dev_split = F.when(F.col("drawn_second") & F.col("known"), "test").otherwise(
        "train"
    )
    split = F.when(F.col("_part") == "dev", dev_split).otherwise("validation")
    return combined_df.select(
        *ratings.columns, "drawn_first", "drawn_second", split.alias("split")
    )


def _get_rating_counts_and_rare_ids(
    sampler: StratifiedSampler,
) -> tuple[DataFrame, DataFrame]:
    """Compute ``(rating, copies)`` and rare ``(side, id, standing)`` in one pass, as if all candidates were sampled."""
    # Explode each row into three: one for its user, one for its movie and one with a null ID to count its rating.
    id_cols = F.posexplode(F.array(*_ID_COLUMNS, F.lit(None))).alias("side", "id")
    exploded_df = sampler.rows.select(
        id_cols, "rating", _standing(sampler, ~sampler.is_far(0))
    )
    grouped = exploded_df.groupBy(
        "side", "id", F.when(F.isnull("id"), F.col("rating")).alias("rating")
    )
    totals_df = grouped.agg(
        F.count_if(F.isnull("id")).alias("copies"), F.max("standing").alias("standing")
    )
    filtered_df = checkpoint(
        totals_df.where(F.isnull("id") | (F.col("standing") < _SAFE))
    )
    counts_df, rare_ids_df = split_by_condition(filtered_df, F.isnull("id"))
    return counts_df.select("rating", "copies"), rare_ids_df.select(
        "side", "id", "standing"
    )


def _find_at_risk_ids(
    sampler: StratifiedSampler, first_sample: StratifiedSample, rare_ids_df: DataFrame
) -> DataFrame:
    """Return ``(side, id, standing)`` for the IDs that the first sample removes entirely or leaves at risk."""
    columns = F.posexplode(F.array(*_ID_COLUMNS)).alias("side", "id"), _standing(
        sampler, first_sample.drawn
    )
    if first_sample.stays_near:
        # Only rare IDs need rechecking, and only candidate rows that were not sampled can raise their status.
        unsampled_df = sampler.rows.where(
            ~sampler.is_far(0) & ~first_sample.drawn
        ).select(*columns)
        ids_df = union_all(
            [rare_ids_df.withColumn("in_doubt", F.lit(True)), unsampled_df]
        )
    else:
        ids_df = sampler.rows.select(*columns).withColumn("in_doubt", F.lit(True))
    status_df = ids_df.groupBy("side", "id").agg(
        F.max("standing").alias("standing"), F.bool_or("in_doubt").alias("in_doubt")
    )
    return checkpoint(
        status_df.where(F.col("in_doubt") & (F.col("standing") < _SAFE)).drop(
            "in_doubt"
        )
    )


def _standing(sampler: StratifiedSampler, in_first_sample: Column) -> Column:
    """Return the status that a row contributes to both its IDs. An ID's status is the maximum over its rows."""
    return (
        F.when(in_first_sample, _GONE)
        .when(sampler.is_far(1), _SAFE)
        .otherwise(_AT_RISK)
        .alias("standing")
    )


def _stage_split_candidates(
    sampler: StratifiedSampler, df: DataFrame, at_risk_ids_df: DataFrame
) -> list[DataFrame]:
    """Stage rows with their ID statuses and return the validation rows, other rows with two safe IDs, and the rest."""
    for key in ("movie_id", "user_id"):
        ids_df = at_risk_ids_df.where(F.col("side") == _ID_COLUMNS.index(key))
        lookup = Lookup.of_stored(
            ids_df.select(
                F.col("id").alias(key), F.col("standing").alias(f"_{key}_standing")
            ),
            key,
        )
        df = lookup.join_to(
            df, hot_keys=None if lookup.is_small else sampler.hot_keys(key)
        )
    # Safe IDs have no match in the lookup, so their status is null, which ``least`` ignores.
    min_status = F.least("_user_id_standing", "_movie_id_standing", F.lit(_SAFE))
    category = (
        F.when(F.col("drawn_first") & (min_status > _GONE), 0)
        .when(min_status == _SAFE, 1)
        .otherwise(2)
    )
    staged_df = stage(df.withColumn("_kind", category), partition_by=["_kind"])
    return [staged_df.where(F.col("_kind") == i) for i in range(3)]


def _get_training_ids(df: DataFrame, sample: StratifiedSample) -> DataFrame:
    """Return the IDs of unsampled rows and the safe IDs of sampled rows."""
    in_training = {
        key: ~sample.drawn | F.isnull(f"_{key}_standing") for key in _ID_COLUMNS
    }
    return df.select(
        *(F.when(in_training[key], F.col(key)).alias(key) for key in _ID_COLUMNS)
    )


def _flag_holdout_rows(
    df: DataFrame, second_sample: StratifiedSample, training_ids: KnownIds
) -> DataFrame:
    """Add ``drawn_second``, and flag sampled rows as ``known`` if both their IDs are in ``training_ids``."""
    sampled_df, unsampled_df = split_by_condition(df, second_sample.drawn)
    flagged_df = stage(training_ids.flag(sampled_df)).withColumn(
        "drawn_second", F.lit(True)
    )
    return union_all(
        [unsampled_df.withColumn("drawn_second", F.lit(False)), flagged_df]
    )
