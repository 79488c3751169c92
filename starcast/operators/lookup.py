"""Skew-aware joins between a large table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from starcast.operators.skew import HotKeys
from starcast.session import get_broadcast_threshold
from starcast.storage import checkpoint

_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one or a few rows per key, along with its size statistics.

    The table is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a
    single shuffle join, in which input rows with hot keys are salted and the matching lookup rows are replicated.
    """

    table: DataFrame
    key: str
    measures: Row
    payload_bytes: Mapping[str, int]
    allowance: int = 0

    @classmethod
    def of(cls, table: DataFrame, key: str, **measures: Column) -> Lookup:
        """Checkpoint a table and compute its statistics. Extra aggregates share that pass and go in ``measures``."""
        return cls.of_stored(checkpoint(table), key, **measures)

    @classmethod
    def of_stored(cls, table: DataFrame, key: str, **measures: Column) -> Lookup:
        """Like :meth:`of`, for a table that is already materialized and therefore cheap to rescan."""
        payload_sizes = F.array(
            *(
                F.coalesce(F.sum(_payload_bytes(field)), F.lit(0))
                for field in table.schema
            )
        )
        measures = {**measures, "n_rows": F.count("*"), "payloads": payload_sizes}
        stats = table.agg(
            *(value.alias(name) for name, value in measures.items())
        ).first()
        return cls(table, key, stats, dict(zip(table.columns, stats.payloads)))

    @property
    def n_rows(self) -> int:
        """The row count at the time the statistics were computed."""
        return self.measures.n_rows

    @property
    def n_bytes(self) -> int:
        """The size of the table in Spark's row format."""
        return self.n_rows * _WORD_BYTES * (len(self.table.columns) + 1) + sum(
            self.payload_bytes.values()
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = get_broadcast_threshold(self.table.sparkSession)
        return threshold >= 0 and self.n_bytes <= max(threshold, self.allowance)

    def broadcast_up_to(self, n_bytes: int) -> Lookup:
        """Raise the broadcast limit for inputs that are expensive to shuffle, unless broadcasting is disabled."""
        return replace(self, allowance=n_bytes)

    def select(self, *columns: Column | str) -> Lookup:
        """Select the key and ``columns``, reusing the statistics. An expression must be no larger than its inputs."""
        payload_sizes = self.payload_bytes
        if all(
            isinstance(column, str) and column in payload_sizes for column in columns
        ):
            payload_sizes = {
                name: payload_sizes.get(name, 0) for name in (self.key, *columns)
            }
        return replace(
            self,
            table=self.table.select(self.key, *columns),
            payload_bytes=payload_sizes,
        )

    def where(self, condition: Column) -> Lookup:
        """Filter the table, keeping the existing statistics as upper bounds."""
        return replace(self, table=self.table.where(condition))

    def by(self, key: str) -> Lookup:
        """Return the same table with a different join key."""
        return replace(self, key=key)

    def join_to(
        self,
        df: DataFrame,
        how: str = "left",
        condition: Column | None = None,
        null_matches: bool = False,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on the key and an optional extra condition.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The column order of ``df`` is preserved.
        ``df`` is read once. A shuffle join first samples its key column for skew, unless ``hot_keys`` is given.
        """
        # Prefix temporary columns so that they cannot collide with any input column.
        prefix = "_" * max(map(len, df.columns))
        table_key, row_salt, table_salt = (
            prefix + name for name in ("key", "row_salt", "table_salt")
        )
        table = self.table.withColumnRenamed(self.key, table_key)
        on = (
            F.col(self.key).eqNullSafe(F.col(table_key))
            if null_matches
            else F.col(self.key) == F.col(table_key)
        )
        on = on if condition is None else on & condition
        if self.is_small:
            table = F.broadcast(table)
        elif (hot_keys := hot_keys or HotKeys.probe(df, self.key)).table is not None:
            df = hot_keys.salted(df, self.key, row_salt)
            table = hot_keys.replicated(table, table_key, table_salt)
            on &= F.col(row_salt) == F.col(table_salt)
        return df.join(table, on, how).drop(table_key, row_salt, table_salt)


def _payload_bytes(field: StructField) -> Column:
    """Return the bytes that a string, binary or array value (of numbers or strings) uses beyond its fixed slot."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if not isinstance(field.dataType, ArrayType):
        return F.lit(0)
    size = F.array_size(field.name) * _WORD_BYTES
    if isinstance(field.dataType.elementType, StringType):
        size += F.octet_length(F.concat_ws("", field.name))
    return size
