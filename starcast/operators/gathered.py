"""Skew-aware partitioning that co-locates rows by key without sending all of a hot key's rows to a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.lookup import Lookup
from starcast.operators.skew import TASK_ROWS, HotKeys
from starcast.session import compute_task_count
from starcast.storage import cached

Transform = Callable[[DataFrame], DataFrame]


class SkewPartitionedRows:
    """Rows split into ``ordinary`` rows, repartitioned once by key, and any ``hot`` rows, which stay distributed.

    Per-key operations then need no further shuffle for ordinary keys. Hot keys use partial aggregation, and the
    results are joined back through a :class:`Lookup`. The methods that do this require non-null keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        merge: Transform = lambda df: df,
        n_tasks: int | None = None,
        hot_keys: HotKeys | None = None,
    ):
        """``merge`` optionally combines rows with the same key, which needs no extra shuffle for ordinary keys."""
        self._key = key
        self.hot_keys = hot_keys or HotKeys.probe(rows, key)
        ordinary, hot = self.hot_keys.split(rows, key)
        n_tasks = n_tasks or compute_task_count(
            rows.sparkSession, self.hot_keys.n_rows, TASK_ROWS
        )
        self.ordinary = merge(ordinary.repartition(n_tasks, key)).sortWithinPartitions(
            key
        )
        self.hot = None if hot is None else merge(hot)

    @contextmanager
    def kept(self) -> Iterator[SkewPartitionedRows]:
        """Cache the partitioned rows for the duration of a ``with`` block, for reuse across passes."""
        with ExitStack() as stack:
            for df in (self.ordinary, self.hot):
                if df is not None:
                    stack.enter_context(cached(df))
            yield self

    def with_totals(
        self, prepare: Transform = lambda df: df, **aggs: Column
    ) -> DataFrame:
        """Apply the row-wise transform ``prepare``, then add each per-key aggregate as a column on every row."""
        key_window = Window.partitionBy(self._key)
        ordinary = prepare(self.ordinary).withColumns(
            {name: agg.over(key_window) for name, agg in aggs.items()}
        )
        if self.hot is None:
            return ordinary
        hot = prepare(self.hot)
        hot_totals = hot.groupBy(self._key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return ordinary.unionByName(
            Lookup.of(hot_totals, self._key).join_to(
                hot, "inner", hot_keys=self.hot_keys
            )
        )

    def join_to_summary(
        self,
        select: Transform,
        summarize: Transform,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join the output of the row-wise ``select`` on the key to that of ``summarize``, which has a few rows per key.

        This is faster than ``groupBy`` and ``join`` when a key's summary is much wider than its rows, because only the
        narrow rows are shuffled.
        """
        summary = (
            summarize(self.ordinary).hint("merge").withColumnRenamed(self._key, "_key")
        )
        on = F.col(self._key) == F.col("_key")
        joined = (
            select(self.ordinary)
            .join(summary, on if condition is None else on & condition, how)
            .drop("_key")
        )
        if self.hot is None:
            return joined
        hot_summary = Lookup.of(summarize(self.hot), self._key)
        return joined.unionByName(
            hot_summary.join_to(
                select(self.hot), how, condition, hot_keys=self.hot_keys
            )
        )
