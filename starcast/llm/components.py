"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.tasks.forest import contract_links
from starcast.operators.lookup import Lookup
from starcast.session import get_shuffle_partitions
from starcast.storage import checkpoint


class ConnectedComponents:
    """Connected components of a graph with edges ``(a, b)``, each identified by its smallest node id.

    Each task first contracts the edges in its own partition. Large-star and small-star steps then merge components
    that span partitions. They preserve connectivity, never increase the edge count, and after a logarithmic number of
    iterations leave every node connected directly to the smallest node of its component.
    """

    def __init__(self, edges_df: DataFrame, edges_per_task: int = 500_000):
        edges_df = checkpoint(edges_df.select("a", "b").where("a != b"))
        coalesced_df = edges_df.coalesce(
            max(math.ceil(edges_df.count() / edges_per_task), 1)
        )
        edges_df = coalesced_df.mapInArrow(
            partial(contract_links, limit=edges_per_task), "node bigint, other bigint"
        )
        while not _is_star_forest(edges_df := checkpoint(edges_df)):
            large_star_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
                F.col("other") > F.col("node")
            )
            small_star_df = _with_min_neighbour(
                _orient_edges(large_star_df, F.col("other"), F.col("smallest"))
            )
            endpoints_df = small_star_df.select(
                F.explode(F.array("node", "other")).alias("end"), "smallest"
            )
            edges_df = _orient_edges(endpoints_df, F.col("end"), F.col("smallest"))
        self._roots = Lookup.of_stored(edges_df.toDF("component", "_root"), "component")

    def relabel(self, df: DataFrame) -> DataFrame:
        """Replace each node id in the ``component`` column with its component id."""
        joined_df = self._roots.join_to(df)
        return joined_df.withColumn("component", F.coalesce("_root", "component")).drop(
            "_root"
        )


def _orient_edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``other``, without self-loops."""
    return (
        df.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees_df.where("degree > 1 AND smallest < node").count() == 0


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum id of each node and its neighbours. Salting avoids skew on high-degree nodes."""
    salted_df = edges_df.withColumn(
        "salt",
        F.pmod(F.xxhash64("other"), get_shuffle_partitions(edges_df.sparkSession)),
    )
    partial_min_df = salted_df.groupBy("node", "salt").agg(
        F.min("other").alias("smallest")
    )
    min_df = partial_min_df.withColumn(
        "smallest", F.least("node", F.min("smallest").over(Window.partitionBy("node")))
    )
    return salted_df.join(min_df, ["node", "salt"])
