"""Incremental movie effect updates that match a full refit without rereading historical ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.models.effects import DEFAULT_PENALTY
from starcast.storage import Folder
from starcast.streaming.runner import deduplicate_events

_TOTALS_SCHEMA = "movie_id bigint, n_i bigint, total double"
_EFFECTS_SCHEMA = "movie_id bigint, n_i bigint, b_i double, mu double"


@dataclass(frozen=True)
class MovieEffectStore:
    """Movie effects in ``version-<n>`` directories, each with the counts and sums needed to compute the next version.

    Each version also records the events it applied, which makes updates idempotent. A version only becomes visible
    once it is marked finished, so a failed update leaves the store unchanged.
    """

    folder: Folder
    lam: float = DEFAULT_PENALTY

    def create(self, ratings: DataFrame) -> None:
        """Fit version 0 unless it already exists."""
        self._version(0).fill_once(
            lambda version_dir: self._write(
                version_dir, _to_movie_totals(ratings.where(is_usable()))
            )
        )

    def update(self, events: DataFrame) -> int:
        """Apply new events as additional ratings, skipping those already applied, and return the current version."""
        latest_version = self.latest_version()
        new_events = self._not_yet_added(
            deduplicate_events(
                events.where(is_usable()).select("event_id", "movie_id", "rating")
            ),
            latest_version,
        )
        version_dir = self._version(latest_version + 1)
        new_events = version_dir.write("events", new_events)
        if new_events.isEmpty():
            return latest_version
        self._write(
            version_dir,
            self._version(latest_version)
            .read("totals", _TOTALS_SCHEMA)
            .unionByName(_to_movie_totals(new_events)),
        )
        version_dir.mark_finished()
        return latest_version + 1

    def latest_version(self) -> int:
        """Return the latest finished version number."""
        version = next(self.folder.finished_numbers("version-"), None)
        if version is None:
            raise FileNotFoundError(
                f"no movie effects are stored in {self.folder.path}"
            )
        return version

    def effects(self, version: int | None = None) -> DataFrame:
        """Return ``(movie_id, n_i, b_i, mu)`` for a version, defaulting to the latest."""
        return self._version(
            self.latest_version() if version is None else version
        ).read("effects", _EFFECTS_SCHEMA)

    def _not_yet_added(self, events: DataFrame, latest_version: int) -> DataFrame:
        if latest_version == 0:
            return events
        paths = [
            (self._version(version) / "events").path
            for version in range(1, latest_version + 1)
        ]
        applied_ids = self.folder.spark.read.schema("event_id bigint").parquet(*paths)
        # Event ids tend to increase over time, so filtering on the batch's id range lets Parquet skip most old files.
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        return events.join(
            applied_ids.where(F.col("event_id").between(min_id, max_id)),
            "event_id",
            "left_anti",
        )

    def _write(self, version_dir: Folder, partial_totals: DataFrame) -> None:
        merged_totals = partial_totals.groupBy("movie_id").agg(
            F.sum("n_i").alias("n_i"), F.sum("total").alias("total")
        )
        totals = version_dir.write("totals", merged_totals)
        mu = totals.agg(F.sum("total") / F.sum("n_i")).scalar()
        b_i = (F.col("total") - F.col("n_i") * mu) / (F.col("n_i") + self.lam)
        version_dir.write(
            "effects",
            totals.select("movie_id", "n_i", b_i.alias("b_i"), mu.alias("mu")),
        )

    def _version(self, version: int) -> Folder:
        return self.folder / f"version-{version}"


def _to_movie_totals(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        "movie_id", F.lit(1).alias("n_i"), F.col("rating").alias("total")
    )
