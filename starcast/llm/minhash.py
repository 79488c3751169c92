"""Near-duplicate detection using MinHash LSH with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Documents whose signatures match on a band share a bucket and become candidates. Their signatures are compared a few
values at a time, and a pair is pruned as soon as it is too unlikely to reach the similarity threshold. The remaining
pairs are verified against their full shingle sets.

Only the connected components are needed, so a duplicate cluster does not have to incur quadratic cost:

1. Documents with identical shingle sets are represented by the first of them.
2. Every bucket member is compared with the bucket's most central member, which connects nearly all of a cluster.
3. In buckets that still contain multiple components, all cross-component pairs are compared, tile by tile.
   These pairs are only materialized within tasks, which emit just the documents that must be verified together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, flat_map_batches
from starcast.llm.components import ConnectedComponents
from starcast.llm.rows import join_by_id, deduplicate_by_id, with_canonical_id
from starcast.llm.tasks.shingles import SequentialTest, MinHasher, verify_edges
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import with_running_total
from starcast.operators.skew import HotKeys
from starcast.storage import checkpoint, stage

_SKETCH = "struct<n_shingles:bigint,fingerprint:binary,buckets:array<bigint>,signature:binary>"

_CHANCE_MATCH = 1 / 256
_SHELF_SHINGLES = 500_000
_SHINGLES_PER_DOCUMENT = 500


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    With the defaults, a pair exactly at the threshold has a 3 in a million chance of sharing no band. A pair is pruned
    once its posterior probability of being linked is below ``miss_probability``. ``tile_size`` only affects task size.
    """

    width: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 5
    miss_probability: float = 1e-6
    tile_size: int = 256

    def sketcher(self) -> MinHasher:
        """Return the hasher that computes LSH buckets and signatures from texts."""
        return MinHasher(self.width, self.n_bands, self.band_rows)

    def sequential_test(self) -> SequentialTest:
        """Build the pruning test from the minimum number of matches a pair needs after each batch of values.

        Two signature bytes match either because their MinHash values are equal or by chance. Under a uniform prior,
        m matches in n bytes give the match rate a Beta(m + 1, n - m + 1) posterior, whose mass above p equals the
        Binomial(n + 1, p) CDF at m.
        """
        rate = self.threshold + (1 - self.threshold) * _CHANCE_MATCH

        def min_matches(n: int) -> int:
            cdf = accumulate(
                math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(probability < self.miss_probability for probability in cdf)

        return SequentialTest(
            self.n_bands,
            tuple(min_matches(self.n_bands * (i + 1)) for i in range(self.band_rows)),
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` document.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A null or
    blank text has no shingles and no edges. Rows with the same id are deduplicated, keeping the greatest text. A row
    with a null id has no edges and no component, and is kept. Other columns are not read.
    """
    return _compute_groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document kept by :func:`find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return join_by_id(
        docs,
        _compute_groups(docs, config).where("NOT kept").select("doc_id"),
        "doc_id",
        "left_anti",
    )


def _compute_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketch = batch_column(texts, config.sketcher(), _SKETCH, "text")
    sketches = texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    is_eligible = F.isnotnull("id") & (F.col("n_shingles") > 0)
    sketches = stage(
        sketches.withColumn("fingerprint", F.when(is_eligible, F.col("fingerprint")))
    )
    canonical_ids = checkpoint(
        with_canonical_id(sketches.select("id", "n_shingles", "fingerprint")).drop(
            "fingerprint"
        )
    )
    unique_sketches = join_by_id(
        sketches.where(is_eligible),
        canonical_ids.where("id != original").select("id"),
        "id",
        "left_anti",
    )

    bucket_entries = unique_sketches.select("id", F.explode("buckets").alias("bucket"))
    hot_buckets = HotKeys.probe(bucket_entries, "bucket")
    members = _bucket_members(bucket_entries, hot_buckets)
    star_pairs = checkpoint(members.select("leader", "id").distinct())
    candidates = _assign_candidate_blocks(star_pairs, sketches)
    star_components = ConnectedComponents(
        _verify_candidates(
            _filter_star_pairs(star_pairs, candidates, config),
            candidates,
            texts,
            config,
        )
    )
    candidates = checkpoint(star_components.relabel(candidates))
    ids_to_verify = _filter_tile_pairs(
        _assign_tiles(
            members.where("id != leader AND size > 2"), candidates, hot_buckets, config
        ),
        config,
    )
    tile_components = ConnectedComponents(
        _verify_candidates(ids_to_verify, candidates, texts, config)
    )

    labelled = tile_components.relabel(
        star_components.relabel(
            canonical_ids.withColumnRenamed("original", "component")
        )
    )
    is_kept = F.col("id").eqNullSafe(F.col("component"))
    return labelled.select("id", "n_shingles", "component", is_kept).toDF(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def _bucket_members(bucket_entries: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Return ``(bucket, id, size, leader)`` for the members of buckets with more than one document.

    The leader is the member with the largest total bucket size across all bands, which is typically the document that
    the rest of the cluster was copied from.
    """
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    members = Lookup.of(shared_buckets, "bucket").join_to(
        bucket_entries, "inner", hot_keys=hot_buckets
    )
    members = checkpoint(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("id")))
    )
    leaders = members.groupBy("bucket").agg(
        F.min_by("id", F.struct(-F.col("company"), "id")).alias("leader")
    )
    return checkpoint(
        Lookup.of(leaders, "bucket").join_to(
            members.drop("company"), "inner", hot_keys=hot_buckets
        )
    )


def _assign_candidate_blocks(star_pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``(id, component, shelf, signature)`` for every candidate, each starting in its own component.

    ``shelf`` identifies a block of documents sized for one task to compare. Candidates are ordered by leader so that
    most pairs fall within a single block.
    """
    min_leaders = star_pairs.groupBy("id").agg(F.min("leader").alias("home"))
    weight = F.col("n_shingles") + _SHINGLES_PER_DOCUMENT
    candidates = min_leaders.join(
        sketches.select("id", "n_shingles", "signature"), "id"
    )
    with_totals, _ = with_running_total(candidates, ["home", "id"], weight, "filled")
    block_id = F.floor((F.col("filled") - weight) / _SHELF_SHINGLES)
    return with_totals.select(
        "id", F.col("id").alias("component"), block_id.alias("shelf"), "signature"
    )


def _filter_star_pairs(
    star_pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``(low, high, id)`` for both documents of each leader-member pair that passes the sequential test.

    ``low`` and ``high`` are the pair's block ids.
    """
    leaders = candidates.select("id", "shelf", "signature").toDF(
        "leader", "leader_shelf", "leader_signature"
    )
    pairs = (
        Lookup.of_stored(leaders, "leader")
        .join_to(star_pairs.where("id != leader"), "inner")
        .join(candidates, "id")
    )
    passing_pairs = pairs.where(
        batch_column(
            pairs, config.sequential_test(), "boolean", "signature", "leader_signature"
        )
    )
    block_ids = F.least("shelf", "leader_shelf"), F.greatest("shelf", "leader_shelf")
    return (
        passing_pairs.select(*block_ids, F.explode(F.array("id", "leader")))
        .toDF("low", "high", "id")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame,
    candidates: DataFrame,
    hot_buckets: HotKeys,
    config: MinHashConfig,
) -> DataFrame:
    """Group the ``members`` of multi-component buckets by block and assign each group a ``tile``.

    A bucket's largest component occupies its last ``n_inner`` tiles, and all other members the first ``n_outer``.
    """
    members = checkpoint(
        members.select("bucket", "id").join(candidates.select("id", "component"), "id")
    )
    counts = members.groupBy("bucket", "component").count()
    largest = counts.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"), F.count("*").alias("n")
    )
    mixed_members = Lookup.of(largest.where("n > 1").drop("n"), "bucket").join_to(
        members, "inner", hot_keys=hot_buckets
    )
    group_keys = ["bucket", "is_inner", "shelf"]
    groups = checkpoint(
        mixed_members.selectExpr("bucket", "id", "component = largest AS is_inner")
        .join(candidates, "id")
        .groupBy(*group_keys)
        .agg(
            F.collect_list(F.struct(*candidates.columns)).alias("members"),
            F.count("*").alias("n"),
        )
    )

    def count_tiles(is_inner: bool) -> Column:
        n_members = F.sum(F.when(F.col("is_inner") == is_inner, F.col("n"))).over(
            Window.partitionBy("bucket")
        )
        return F.ceil(n_members / config.tile_size)

    offset = F.sum("n").over(
        Window.partitionBy("bucket", "is_inner").orderBy("shelf")
    ) - F.col("n")
    tile = F.floor(offset / config.tile_size) + F.when(
        F.col("is_inner"), F.col("n_outer")
    ).otherwise(0)
    tile_counts = groups.select(
        *group_keys,
        "n",
        count_tiles(True).alias("n_inner"),
        count_tiles(False).alias("n_outer"),
    )
    return groups.drop("n").join(tile_counts.withColumn("tile", tile), group_keys)


def _filter_tile_pairs(tiles: DataFrame, config: MinHashConfig) -> DataFrame:
    """Like :func:`_filter_star_pairs`, but for all cross-component pairs within a bucket.

    Each pair of tiles becomes one row. Inner tiles are not paired with each other.
    """
    tile = F.col("tile")
    low = F.least("tile", "partner")
    high = F.greatest("tile", "partner")
    n_partners = F.col("n_outer") + F.when(
        tile < F.col("n_outer"), F.col("n_inner")
    ).otherwise(0)
    left, right = (
        F.flatten(F.collect_list(F.when(tile == side, F.col("members"))))
        for side in (low, high)
    )
    tile_pairs = (
        tiles.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .groupBy("bucket", low.alias("low"), high.alias("high"))
        .agg(left.alias("left"), right.alias("right"))
        .where("size(left) > 0 AND size(right) > 0")
        .selectExpr("left", "right", "low = high AS is_same")
    )
    test = config.sequential_test()
    matches = flat_map_batches(
        tile_pairs, test.across_tiles, "low bigint, high bigint, ids array<bigint>"
    )
    return matches.groupBy("low", "high").agg(
        F.explode(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("id")
    )


def _verify_candidates(
    ids_to_verify: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return edges between components, verified on the full texts of ``ids_to_verify`` for each pair of blocks."""
    hasher = config.sketcher()
    test = config.sequential_test()
    threshold = Fraction(config.threshold).limit_denominator()
    grouped_texts = join_by_id(
        texts, ids_to_verify.join(candidates.drop("signature"), "id"), "id"
    ).groupBy("low", "high")
    return grouped_texts.applyInArrow(
        lambda docs: verify_edges(docs, hasher, test, threshold), "a bigint, b bigint"
    )
