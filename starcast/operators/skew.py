"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import get_shuffle_partitions

TASK_ROWS = 2_000_000

_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 500
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with enough rows to fill at least half a task. ``table`` lists them, or is None if there are none.

    Every hot key is listed. By definition there are at most two per task, so the table is safe to broadcast.
    Hot keys only affect how rows are partitioned, so an inaccurate estimate affects performance but not results.
    """

    n_rows: float
    table: DataFrame | None

    @classmethod
    def of_counts(cls, counts_df: DataFrame, key: str, count: Column | str) -> HotKeys:
        """Detect hot keys from a table in which each row represents ``count`` rows of its key."""
        sums_df = counts_df.rollup(key).agg(
            F.sum(count).alias("_n"), F.grouping(key).alias("_is_total")
        )
        task_rows = F.least(
            sums_df.agg(F.max("_n")).scalar()
            / get_shuffle_partitions(counts_df.sparkSession),
            F.lit(TASK_ROWS),
        )
        hot_df = sums_df.where(
            F.col("_n") >= F.greatest(task_rows / 2, F.lit(_MIN_HOT_ROWS))
        ).select(
            F.col(key).alias("_hot_key"),
            F.ceil(_SALTS_PER_TASK * F.col("_n") / task_rows)
            .cast("int")
            .alias("_n_salts"),
            "_is_total",
            "_n",
        )
        hot_table = hot_df.toArrow().sort_by([("_is_total", "descending")])
        n_rows = hot_table["_n"][0].as_py() if len(hot_table) else 0
        if len(hot_table) < 2:
            return cls(n_rows, None)
        return cls(
            n_rows,
            counts_df.sparkSession.createDataFrame(
                hot_table.slice(1).select(["_hot_key", "_n_salts"])
            ),
        )

    @classmethod
    def probe(cls, df: DataFrame, key: str) -> HotKeys:
        """Estimate hot keys from a 1% sample."""
        sample_df = df.select(key).sample(fraction=_SAMPLE_FRACTION, seed=0)
        return cls.of_counts(sample_df, key, F.lit(1 / _SAMPLE_FRACTION))

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into rows with regular keys and rows with hot keys. The latter is None if no key is hot."""
        if self.table is None:
            return df, None
        return self._join(df, key, "left_anti"), self._join(df, key, "left_semi")

    def salted(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Add a salt column that is derived from the partition ID for hot keys and is 0 for other keys.

        Unlike a row hash, this also spreads duplicate rows, and unlike a random number, it is stable across task
        retries.
        """
        salt = F.coalesce(F.spark_partition_id() % F.col("_n_salts"), F.lit(0))
        return (
            self._join(df, key, "left")
            .withColumn(salt_col, salt)
            .drop("_hot_key", "_n_salts")
        )

    def replicated(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row once for every salt that :meth:`salted` can assign to its key."""
        salts = F.sequence(F.lit(0), F.coalesce(F.col("_n_salts") - 1, F.lit(0)))
        return (
            self._join(df, key, "left")
            .withColumn(salt_col, F.explode(salts))
            .drop("_hot_key", "_n_salts")
        )

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.table), F.col(key).eqNullSafe(F.col("_hot_key")), how
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Inner join with every key salted by ``salt``, a function of the row, without detecting hot keys.

    Each lookup row is replicated once per distinct salt that occurs with its key. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", salt)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
