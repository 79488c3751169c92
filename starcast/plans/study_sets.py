"""Split a ratings archive into persisted train, test and validation sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.operators.frames import create_small_df, union_with_label
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import with_row_number
from starcast.operators.sampling import HOLDOUT_SHARE
from starcast.operators.skew import HotKeys
from starcast.operators.splitting import KnownIds, three_way_split
from starcast.session import run_concurrently
from starcast.sources.archive import read_movies, read_ratings
from starcast.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from starcast.storage import Folder, stage

_SET_SCHEMA = f"{RATING_SCHEMA}, title string, genres string, drawn_first boolean, drawn_second boolean"

_SPLITS = ("train", "test", "validation")


@dataclass(frozen=True)
class StudySets:
    """Dataset splits: about 81% ``train``, 9% ``test`` and 10% ``validation``. ``dev`` is train plus test."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame

    @classmethod
    def open(cls, store: Folder) -> StudySets:
        """Load the splits written by :func:`prepare_study_sets`."""
        ratings = store.read("ratings", f"{_SET_SCHEMA}, part string, split string")
        return cls(
            *(
                ratings.where(F.col("split") == name).drop("part", "split")
                for name in _SPLITS
            )
        )

    @property
    def dev(self) -> DataFrame:
        """The union of train and test, used to fit final models."""
        return self.train.unionByName(self.test)

    def labelled(self) -> DataFrame:
        """Return the union of all splits, with the split name in the ``split`` column."""
        return union_with_label("split", vars(self)).select(
            *self.train.columns, "split"
        )


def prepare_study_sets(
    ratings_path: str,
    movies_path: str,
    output: Folder,
    share: Fraction | float = HOLDOUT_SHARE,
    seed: int = 1,
) -> StudySets:
    """Split the ratings and write them in a single pass as disjoint partitions of the ``ratings`` table.

    ``part=dev`` contains ``split=train`` and ``split=test``; ``part=validation`` contains the rest. Each partition
    can be read independently. Lines that lack four fields, a user ID, a movie ID or a finite rating are written to
    ``unusable``. The splits are then read back and verified: results go to ``checks``, and a failed check raises.
    """
    parsed_ratings, movie_lookup = run_concurrently(
        output.spark,
        lambda: stage(read_ratings(output.spark, ratings_path)),
        lambda: _build_movie_lookup(read_movies(output.spark, movies_path)),
    )
    # Carry only the movie's surrogate key through the split, and join title and genres afterwards.
    ratings = movie_lookup.select("listing_no").join_to(
        parsed_ratings.where(is_usable()).select(*RATING_COLUMNS)
    )
    split_df = _join_movie_metadata(
        three_way_split(ratings, share, seed), movie_lookup, share
    )
    split_df = split_df.select(
        *RATING_COLUMNS, "title", "genres", "drawn_first", "drawn_second", "split"
    )

    part_col = F.when(F.col("split") == "validation", "validation").otherwise("dev")
    writer = split_df.withColumn("part", part_col).write.partitionBy("part", "split")
    output.publish(
        {
            "ratings": writer.parquet,
            "unusable": parsed_ratings.where(~is_usable()).write.parquet,
        }
    )
    splits = StudySets.open(output)
    verify_sets(ratings, splits, output)
    return splits


def verify_sets(source_df: DataFrame, splits: StudySets, output: Folder) -> None:
    """Check that the splits contain exactly the source ratings and that held-out rows have no unseen user or movie."""

    def compute_checksum(df: DataFrame):
        return df.agg(
            F.count("*"), F.sum(F.xxhash64(*RATING_COLUMNS).cast("decimal(38, 0)"))
        ).first()

    checksums_match, splits_with_unseen_ids = run_concurrently(
        output.spark,
        lambda: compute_checksum(source_df) == compute_checksum(splits.labelled()),
        lambda: _find_sets_with_unseen_ids(splits),
    )
    check_results = [
        ("no_row_lost", checksums_match),
        ("test_known_from_train", "test" not in splits_with_unseen_ids),
        ("validation_known_from_dev", "validation" not in splits_with_unseen_ids),
    ]
    output.write(
        "checks",
        create_small_df(output.spark, check_results, "check string, passed boolean"),
    )
    failed = [check for check, passed in check_results if not passed]
    if failed:
        raise RuntimeError(
            f"the study sets in {output.path} fail these checks: {', '.join(failed)}"
        )


def _find_sets_with_unseen_ids(splits: StudySets) -> set[str]:
    """Return the names of the held-out splits that contain a user or movie missing from their training data."""
    holdout_df = union_with_label(
        "split", {"test": splits.test, "validation": splits.validation}
    )
    split_names = {
        row.split
        for row in KnownIds(splits.train)
        .unseen_rows(holdout_df)
        .select("split")
        .distinct()
        .collect()
    }
    # Dev has the same IDs as train unless test has unseen IDs, so only then recheck validation against dev.
    if (
        split_names == {"test", "validation"}
        and KnownIds(splits.dev).unseen_rows(splits.validation).count() == 0
    ):
        return {"test"}
    return split_names


def _join_movie_metadata(
    split_df: DataFrame, movie_lookup: Lookup, share: Fraction | float
) -> DataFrame:
    """Join title and genres. A shuffle join estimates hot keys from the ``drawn_first`` rows, a random sample."""
    metadata_lookup = movie_lookup.by("listing_no").select("title", "genres")
    if metadata_lookup.is_small:
        return metadata_lookup.join_to(split_df)
    hot_keys = HotKeys.of_counts(
        split_df.where("drawn_first"), "listing_no", F.lit(1 / float(share))
    )
    return metadata_lookup.join_to(split_df, hot_keys=hot_keys)


def _build_movie_lookup(movies: DataFrame) -> Lookup:
    valid_movies = movies.dropna(subset="movie_id")
    return Lookup.of(
        with_row_number(valid_movies, valid_movies.columns, "listing_no"), "movie_id"
    )
