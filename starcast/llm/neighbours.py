"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard of vectors.

Greedy search finds candidate neighbours for each inserted vector, and a relaxed distance rule prunes them to a
directionally diverse set. Queries are batched into blocks. Each block is beam-searched against every shard, and Spark
merges the per-shard results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import batch_column, flat_map_batches
from starcast.llm.tasks.graph import GraphParams, search_shards
from starcast.llm.vectors import join_blocks, validate_vectors, pack_blocks
from starcast.storage import checkpoint


@dataclass(frozen=True)
class GraphIndex:
    """An index of all valid vectors, held as ``n_shards`` rows ``(block, shard)`` that can be stored like any table."""

    shards: DataFrame
    n_shards: int
    dimension: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_size: int = 4096,
        params: GraphParams = GraphParams(),
    ) -> GraphIndex:
        """Index the ``(vec_id, embedding)`` rows that pass :func:`validate_vectors`. Other columns are not read.

        Vectors are range-partitioned by norm, so that within a shard the largest inner products correspond to the most
        similar directions. Identical vectors in a shard share a node.
        """
        vectors, dimension = validate_vectors(embeddings)
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        valid_vectors = vectors.where(F.isnotnull("vector"))
        blocks, n_shards = pack_blocks(
            valid_vectors, [squared_norm, "id"], shard_size, dimension
        )
        # Use one task per shard: building a graph takes far longer than the shard's size in bytes suggests.
        blocks = blocks.repartitionById(max(n_shards, 1), F.col("block").cast("int"))
        graph = batch_column(
            blocks, params, "struct<edges:array<int>,entries:array<int>>", "members"
        )
        shards = blocks.select(
            "block", graph.withField("members", F.col("members")).alias("shard")
        )
        return cls(checkpoint(shards), n_shards, dimension)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 96,
        exclude_self: bool = True,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return the top ``k`` matches ``(query_id, rank, vec_id, score)`` for each valid ``(vec_id, embedding)`` row.

        ``score`` is the exact inner product in double precision, with ties broken by the smaller id. A query returns
        all candidates if there are fewer than ``k``, and no rows if there are none. A larger ``beam_width`` improves
        recall. A query whose dimension differs from that of the index is invalid.
        """
        vectors, dimension = validate_vectors(queries, self.dimension)
        blocks, n_blocks = pack_blocks(
            vectors.where(F.isnotnull("vector")), ["id"], block_size, dimension
        )
        pairs = blocks.sparkSession.range(n_blocks * self.n_shards)
        pairs = pairs.selectExpr(
            f"id % {max(n_blocks, 1)} AS i", f"id div {max(n_blocks, 1)} AS j"
        )
        candidates = flat_map_batches(
            join_blocks(pairs, blocks, self.shards, max(n_blocks, self.n_shards)),
            lambda batch: search_shards(batch, k, beam_width, exclude_self),
            "query_id bigint, vec_id bigint, score double",
        )
        # Spark limits each task's output to the top k per query before this window's shuffle.
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)
