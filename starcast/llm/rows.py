"""Id join and deduplication helpers that run before and after the operators that compare rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import Lookup
from starcast.operators.skew import HotKeys

WIDE_JOIN_BYTES = 32 << 20


def build_lookup(lookup_df: DataFrame, id_col: str) -> Lookup:
    """Materialize and size a lookup table for joining to wide rows. It may be broadcast up to ``WIDE_JOIN_BYTES``."""
    return Lookup.of(lookup_df, id_col).broadcast_up_to(WIDE_JOIN_BYTES)


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, id_col: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows with unique ids, such as documents, to a lookup table (see :func:`build_lookup`).

    Both sides are shuffled if the lookup table is too large to broadcast.
    """
    return build_lookup(lookup_df, id_col).join_to(df, how, hot_keys=HotKeys(0, None))


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id. All rows with a null id are kept.

    The duplicate check reads only the id column. If there are no duplicates, the input is returned unchanged.
    """
    with_id = df.where(F.isnotnull(id_col))
    if (
        with_id.groupBy(id_col).agg(F.count("*").alias("_n")).where("_n > 1").first()
        is None
    ):
        return df
    row = F.struct("*")
    deduplicated = with_id.groupBy(id_col).agg(
        F.max_by(row, F.struct(order_col, row.cast("string"))).alias("_row")
    )
    return deduplicated.select("_row.*").union(df.where(F.isnull(id_col)))


def with_canonical_id(df: DataFrame) -> DataFrame:
    """Add the smallest ``id`` of each ``fingerprint`` group as ``original`` and the group size as ``n_copies``.

    Each row with a null fingerprint forms its own group.
    """
    groups = df.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("n_copies")
    )
    joined = Lookup.of(groups.where("n_copies > 1"), "fingerprint").join_to(df)
    return joined.withColumns(
        {
            "original": F.coalesce("original", "id"),
            "n_copies": F.coalesce("n_copies", F.lit(1)),
        }
    )
