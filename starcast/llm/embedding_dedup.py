"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and projecting them onto
the leading principal axes cannot increase that distance. Vectors are sorted by their cell in an epsilon-wide grid on
those axes. The sorted sequence is self-joined by recursively splitting it into intervals and pruning interval pairs
whose bounding boxes are more than epsilon apart: with Spark joins down to block level, then locally per block pair.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions cannot be pruned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, flat_map_batches, sum_batches
from starcast.llm.components import ConnectedComponents
from starcast.llm.rows import with_canonical_id
from starcast.llm.tasks.arrays import to_list_array, to_matrix, l2_normalize
from starcast.llm.tasks.grid_order import BlockJoin
from starcast.llm.vectors import join_blocks, validate_vectors, pack_blocks
from starcast.operators.lookup import Lookup
from starcast.storage import checkpoint

_FAN_OUT = 16
_ROUNDING = 1e-6


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    n_axes: int = 8,
    block_size: int = 8192,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, returning ``(vec_id, n_links, component_id, kept)`` for each vector.

    Two vectors are linked if and only if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts direct neighbours, ``component_id`` is the smallest id in the connected component, and ``kept``
    marks the vector with that id. Identical vectors are deduplicated before the join, and tasks return counts and
    spanning forests, so a cluster is never expanded into all its pairs.

    Vectors rejected by :func:`validate_vectors` have no links. Rows with the same id produce one output row. A row with
    a null id has no component and is kept. Other columns are not read.
    """
    vectors_df, dimension = validate_vectors(embeddings_df)
    fingerprint = F.concat_ws(
        " ", *(F.xxhash64(F.lit(seed), "vector") for seed in range(2))
    )
    canonical_df = with_canonical_id(
        vectors_df.withColumn("fingerprint", F.when(F.isnotnull("vector"), fingerprint))
    )
    distinct_df = canonical_df.where("vector IS NOT NULL AND id = original").select(
        "id", "n_copies", "vector"
    )
    block_join = BlockJoin(threshold, math.sqrt(2 - 2 * threshold) + _ROUNDING)
    matches_df = checkpoint(
        _self_join(
            checkpoint(distinct_df),
            dimension,
            block_join,
            max(min(n_axes, dimension), 1),
            block_size,
        )
    )

    link_counts_df = matches_df.groupBy(F.col("id").alias("original")).agg(
        F.sum("n_links").alias("n_links")
    )
    counted_df = Lookup.of(link_counts_df, "original").join_to(
        canonical_df.select("id", "original", "n_copies")
    )
    components = ConnectedComponents(matches_df.select("id", "root").toDF("a", "b"))
    labelled_df = components.relabel(
        counted_df.withColumnRenamed("original", "component")
    )
    return labelled_df.select(
        F.col("id").alias("vec_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def principal_axes(vectors_df: DataFrame, dimension: int, n_axes: int) -> np.ndarray:
    """Return the top ``n_axes`` principal components of the L2-normalized vectors, as matrix columns."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [l2_normalize(to_matrix(batch["vector"])), np.ones(len(batch))]
        )
        return augmented.T @ augmented

    moments = sum_batches(
        vectors_df.select("vector"), compute_moments, (dimension + 1, dimension + 1)
    )
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]


def find_candidate_block_pairs(
    blocks_df: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``i <= j`` whose bounding boxes are within ``epsilon`` of each other.

    Starting from the whole sequence paired with itself, each level splits the remaining pairs and prunes distant ones.
    """
    axes = range(n_axes)
    points_df = blocks_df.select("block", F.explode("members.leading").alias("point"))
    bounds = [
        agg(F.col("point")[axis]).alias(f"{agg.__name__}_{axis}")
        for agg in (F.min, F.max)
        for axis in axes
    ]
    boxes_df = checkpoint(points_df.groupBy("block").agg(*bounds))
    gaps = [
        F.expr(f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)")
        for axis in axes
    ]
    merged_box = F.struct(
        *(
            (F.min if name.startswith("min") else F.max)(name).alias(name)
            for name in boxes_df.columns[1:]
        )
    )

    pairs_df = blocks_df.sparkSession.range(1).selectExpr("id AS i", "id AS j")
    for level in range(int(math.log(max(n_blocks, 1), _FAN_OUT)), -1, -1):
        intervals_df = boxes_df.groupBy(F.expr(f"block div {_FAN_OUT**level}")).agg(
            merged_box
        )
        for side in "ij":
            child_ids = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            pairs_df = pairs_df.withColumn(side, F.explode(child_ids))
        pairs_df = (
            pairs_df.where("i <= j")
            .join(intervals_df.toDF("i", "a"), "i")
            .join(intervals_df.toDF("j", "b"), "j")
        )
        pairs_df = (
            pairs_df.where(sum(gap * gap for gap in gaps) <= epsilon**2)
            .select("i", "j")
            .repartition("i", "j")
        )
    return checkpoint(pairs_df)


def _self_join(
    vectors_df: DataFrame,
    dimension: int,
    block_join: BlockJoin,
    n_axes: int,
    block_size: int,
) -> DataFrame:
    axes = principal_axes(vectors_df, dimension, n_axes)

    def project(batch: pa.ListArray) -> pa.ListArray:
        return to_list_array(
            (l2_normalize(to_matrix(batch)) @ axes).ravel(),
            np.arange(len(batch) + 1) * n_axes,
        )

    projected_df = checkpoint(
        vectors_df.withColumn(
            "leading", batch_column(vectors_df, project, "array<double>", "vector")
        )
    )
    grid_cells = [
        F.floor(F.col("leading")[axis] / block_join.epsilon) for axis in range(n_axes)
    ]
    blocks_df, n_blocks = pack_blocks(
        projected_df, [*grid_cells, F.col("leading")[0], "id"], block_size, dimension
    )
    pairs_df = join_blocks(
        find_candidate_block_pairs(blocks_df, n_blocks, n_axes, block_join.epsilon),
        blocks_df,
        blocks_df,
        n_blocks,
    )
    return flat_map_batches(
        pairs_df, block_join, "id bigint, n_links bigint, root bigint"
    )
