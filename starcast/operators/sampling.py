"""Seeded stratified sampling of an exact fraction of each rating stratum (``band``).

Each row is hashed together with the seed, and the rows with the lowest hashes in each stratum are selected. The
sample is therefore independent of row order and partitioning, and a retried task selects the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import bigint_lit
from starcast.functions.ratings import has_finite_rating
from starcast.operators.ordering import OrderStatistics
from starcast.operators.skew import HotKeys
from starcast.session import get_shuffle_partitions
from starcast.storage import checkpoint, stage

# The default fraction of rows to hold out.
HOLDOUT_SHARE = Fraction(1, 10)

COPY_NO = "copy_no"

# The quantiles whose distinct values form the boundaries of the rating strata.
_BAND_QUANTILES = (
    Fraction(0),
    Fraction(1, 4),
    Fraction(1, 2),
    Fraction(3, 4),
    Fraction(1),
)

_MAX_COPIES_IN_PLACE = 1_000
_LOWEST_TICKET = -(2**63)
_HIGHEST_TICKET = 2**63 - 1
_SEARCH_DEVIATIONS = 6

# Rows with hashes up to this multiple of the sampling fraction are stored in a separate candidate partition.
_NEAR = Fraction(11, 10)


@dataclass(frozen=True)
class StratifiedSample:
    """Expressions for a row's stratum and sample membership, valid only for the rows that were sampled from.

    ``stays_near`` is true if the sample lies within the candidate partition (see :meth:`StratifiedSampler.is_far`).
    Only a small stratum causes it to extend beyond that partition.
    """

    band: Column
    drawn: Column
    stays_near: bool


class StratifiedSampler:
    """Stages rows with finite ratings once, then draws one stratified sample per seed.

    The staged files are partitioned by whether a row's hash is low enough to make it a candidate for each sample.
    With partition pruning, finding a sample's cutoff and reading its rows scan little more than the sampled fraction.
    """

    def __init__(
        self, ratings: DataFrame, share: Fraction | float, seeds: Sequence[int]
    ):
        self._share = Fraction(str(share))
        if not 0 < self._share < 1:
            raise ValueError(f"the share to draw must lie between 0 and 1, not {share}")
        self._last_near = _hash_at_fraction(self._share * _NEAR)
        columns = [*ratings.columns, COPY_NO]
        # xxhash64 ignores nulls and the sign of zero, so hash explicit flags for both.
        hash_inputs = [
            *columns,
            *map(F.isnull, columns),
            *_negative_zero_flags(ratings).values(),
        ]
        self._tickets = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in seeds]
        flags = {
            f"_far_{i}": (row_hash > self._last_near).cast("int")
            for i, row_hash in enumerate(self._tickets)
        }
        self.rows = number_duplicates(
            ratings, lambda df: stage(df.withColumns(flags), partition_by=list(flags))
        )

    def is_far(self, seed_index: int) -> Column:
        """Return whether a row is outside the seed's candidate partition, with a hash above the expected cutoff."""
        return F.col(f"_far_{seed_index}") == 1

    def hot_keys(self, key: str) -> HotKeys:
        """Estimate hot keys from rows that are candidates for every seed, a random sample with its own partition."""
        sample_df, weight = self.rows, Fraction(1)
        for seed_index in range(len(self._tickets)):
            sample_df = sample_df.where(~self.is_far(seed_index))
            weight = weight / min(self._share * _NEAR, 1)
        return HotKeys.of_counts(sample_df, key, F.lit(float(weight)))

    def draw(
        self, seed_index: int, rows: DataFrame, counts_df: DataFrame
    ) -> StratifiedSample:
        """Sample ``ceil(share * n)`` rows from each stratum of size ``n``, using the seed at ``seed_index``.

        ``rows`` must be a subset of the staged rows, and ``counts_df`` its :func:`rating_counts`.
        """
        edges, sizes = _compute_rating_strata(counts_df)
        stratum = sum(
            ((F.col("rating") > edge).cast("int") for edge in edges), F.lit(0)
        )
        row_hash = self._tickets[seed_index]
        if not sizes:
            return StratifiedSample(stratum, F.lit(False), stays_near=True)

        def is_within_cutoff(limits: Mapping[int, int]) -> Column:
            partition_filter = F.col(f"_far_{seed_index}") <= int(
                max(limits.values()) > self._last_near
            )
            return partition_filter & (row_hash <= _cutoff_for_stratum(limits, stratum))

        def get_hashes_up_to(limits: Mapping[int, int]) -> DataFrame:
            return rows.where(is_within_cutoff(limits)).select(
                stratum.alias("band"), row_hash.alias("ticket")
            )

        cutoffs = _find_hash_cutoffs(get_hashes_up_to, sizes, self._share)
        return StratifiedSample(
            stratum,
            is_within_cutoff(cutoffs),
            stays_near=max(cutoffs.values()) <= self._last_near,
        )


def stratified_holdout(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Return the rows with a finite rating, with their stratum in ``band`` and a ``held_out`` flag."""
    sampler = StratifiedSampler(ratings.where(has_finite_rating()), share, [seed])
    sample = sampler.draw(0, sampler.rows, rating_counts(sampler.rows))
    return sampler.rows.select(
        *ratings.columns, sample.band.alias("band"), sample.drawn.alias("held_out")
    )


def rating_counts(rows: DataFrame, taken_from: DataFrame | None = None) -> DataFrame:
    """Count rows per rating as ``(rating, copies)``, or subtract those counts from ``taken_from`` if it is given."""
    deltas_df = rows.select(
        "rating", F.lit(1 if taken_from is None else -1).alias("copies")
    )
    deltas_df = deltas_df if taken_from is None else deltas_df.union(taken_from)
    return checkpoint(
        deltas_df.groupBy("rating")
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
    )


def number_duplicates(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Number duplicate rows in ``copy_no`` so that each gets its own hash, and ``materialize`` the result.

    Duplicates are counted and regenerated instead of sorted. For a large group, the first pass emits only the last
    copy. File statistics locate those rows without a second aggregation, and the remaining copies are generated from
    them in chunks distributed across the cluster.
    """
    n_copies = F.col("_copies")
    start = F.col("_start")
    sign_flags = _negative_zero_flags(rows)
    group_keys = [
        *rows.columns,
        *(flag.alias(f"_minus_{name}") for name, flag in sign_flags.items()),
    ]
    signed_cols = {
        name: F.when(F.col(f"_minus_{name}"), -F.abs(name)).otherwise(F.col(name))
        for name in sign_flags
    }
    counts_df = (
        rows.groupBy(*group_keys)
        .agg(F.count("*").alias("_copies"))
        .withColumns(signed_cols)
    )

    def explode_copies(df: DataFrame, first: Column, end: Column) -> DataFrame:
        return materialize(
            df.select(
                *rows.columns, F.explode(F.sequence(first, end - 1)).alias(COPY_NO)
            )
        )

    base_df = explode_copies(
        counts_df,
        F.when(n_copies <= _MAX_COPIES_IN_PLACE, 0).otherwise(n_copies - 1),
        n_copies,
    )
    last_copies_df = base_df.where(F.col(COPY_NO) >= _MAX_COPIES_IN_PLACE)
    if last_copies_df.count() == 0:
        return base_df
    chunk_size = F.ceil(F.sqrt(COPY_NO))
    chunks_df = last_copies_df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), F.col(COPY_NO) - 1, chunk_size))
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns, "_start"
    )
    return base_df.unionByName(
        explode_copies(chunks_df, start, F.least(start + chunk_size, COPY_NO))
    )


def _negative_zero_flags(rows: DataFrame) -> dict[str, Column]:
    """Return a flag per floating-point column for the value -0.0, which grouping normalizes to 0.0."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return {
        name: F.col(name).eqNullSafe(0) & F.col(name).cast("string").startswith("-")
        for name in float_cols
    }


def _compute_rating_strata(
    counts_df: DataFrame,
) -> tuple[Sequence[float], dict[int, int]]:
    """Return the inner edges of the right-closed strata and the row count of each non-empty stratum."""
    order_stats = OrderStatistics(counts_df, are_counted=True)
    if order_stats.n_rows == 0:
        return [], {}
    positions = [
        1 + quantile * (order_stats.n_rows - 1) for quantile in _BAND_QUANTILES
    ]
    neighbours = order_stats.at(
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(position: Fraction) -> float:
        lower = neighbours[math.floor(position)].rating
        upper = neighbours[math.ceil(position)].rating
        return lower + float(position % 1) * (upper - lower)

    edges = sorted({interpolate(position) for position in positions})[1:-1]
    ends = [
        max(row.last_position for row in neighbours.values() if row.rating <= edge)
        for edge in edges
    ]
    bounds = zip([0, *ends], [*ends, order_stats.n_rows])
    return edges, {
        stratum: end - start
        for stratum, (start, end) in enumerate(bounds)
        if end > start
    }


def _find_hash_cutoffs(
    get_hashes_up_to: Callable[[Mapping[int, int]], DataFrame],
    sizes: Mapping[int, int],
    share: Fraction,
) -> dict[int, int]:
    """Return the highest hash included in the sample for each stratum.

    Hashes are uniformly distributed, so the cutoff lies near the ``share`` quantile of the hash range. Only hashes in
    an interval around that point, roughly ``sqrt(n)`` of them, are sorted; lower ones are clamped to its lower bound.
    If the cutoff falls outside the interval, the search is retried with a wider one.
    """
    sample_sizes = {stratum: math.ceil(share * n) for stratum, n in sizes.items()}
    n_stddevs = _SEARCH_DEVIATIONS
    while True:
        margins = {
            stratum: n_stddevs * (math.sqrt(share * (1 - share) / n) + 1 / n)
            for stratum, n in sizes.items()
        }
        lower = {
            stratum: _hash_at_fraction(share - margins[stratum]) for stratum in sizes
        }
        upper = {
            stratum: _hash_at_fraction(share + margins[stratum]) for stratum in sizes
        }
        clamped = F.greatest("ticket", _cutoff_for_stratum(lower, F.col("band"))).alias(
            "ticket"
        )
        counts_df = checkpoint(
            get_hashes_up_to(upper)
            .groupBy("band", clamped)
            .agg(F.count("*").alias("copies"))
        )
        n_read = dict(counts_df.groupBy("band").agg(F.sum("copies")).collect())
        if all(
            n_read.get(stratum, 0) >= size for stratum, size in sample_sizes.items()
        ):
            offsets = accumulate(
                (n_read[stratum] for stratum in sample_sizes), initial=0
            )
            positions = {
                stratum: offset + size
                for (stratum, size), offset in zip(sample_sizes.items(), offsets)
            }
            cutoff_rows = OrderStatistics(counts_df, are_counted=True).at(
                positions.values()
            )
            cutoffs = {
                stratum: cutoff_rows[position].ticket
                for stratum, position in positions.items()
            }
            if all(
                cutoffs[stratum] > lower[stratum] or margins[stratum] >= 1
                for stratum in sizes
            ):
                return cutoffs
        n_stddevs *= 4


def _hash_at_fraction(share: float) -> int:
    return min(
        max(_LOWEST_TICKET + int(share * 2**64), _LOWEST_TICKET), _HIGHEST_TICKET
    )


def _cutoff_for_stratum(cutoffs: Mapping[int, int], stratum: Column) -> Column:
    return F.get(
        F.array(*(bigint_lit(cutoffs.get(i)) for i in range(max(cutoffs) + 1))), stratum
    )
