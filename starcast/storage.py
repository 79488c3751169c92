"""Storage for intermediate results in the checkpoint directory and for tables in output directories."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_concurrently

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FINISHED_MARKER = "_FINISHED"
_WRITTEN_TABLES = "_written"
_UNFINISHED_TABLES = "_unfinished"
_SUPERSEDED_TABLES = "_superseded"
_setup_lock = threading.Lock()
_this_run = uuid.uuid4().hex

# Writes a table's files to a path that doesn't exist yet.
Writer = Callable[[str], object]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir``, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="starcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str = "snappy"
) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, for DataFrames as large as the rating log that need column pruning.

    The data is written to a new staging directory, which is deleted when the application exits.
    """
    staging_dir = Folder.fresh(frame.sparkSession, "staged")
    frame.write.partitionBy(*partition_by).parquet(
        staging_dir.path, compression=compression
    )
    fs, path = staging_dir._locate()
    fs.deleteOnExit(path)
    return staging_dir.spark.read.schema(frame.schema).parquet(staging_dir.path)


def cleanup_shuffle_files(frame: DataFrame) -> None:
    """Remove the shuffle files of a DataFrame that has just been collected or checkpointed.

    They would otherwise remain until garbage collection. Shuffle files upstream of cached DataFrames are kept.
    """
    # Spark only traverses lineage that is already resolved; requesting the partitions forces that resolution.
    frame.rdd.getNumPartitions()
    frame.rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class Folder:
    """A directory of named Parquet tables on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Folder:
        """Return a store at a new, unique path under the checkpoint directory."""
        return cls(spark, get_checkpoint_dir(spark)) / f"{label}-{uuid.uuid4().hex}"

    @classmethod
    def given_or_fresh(
        cls, spark: SparkSession, path: str | None, label: str
    ) -> Folder:
        """Return the store at ``path``, or a :meth:`fresh` one if no path is given."""
        return cls(spark, path) if path else cls.fresh(spark, label)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """:meth:`publish` a DataFrame as the table ``name`` and return the stored table."""
        return self.write_all({name: frame})[name]

    def write_once(self, name: str, frame: DataFrame) -> DataFrame:
        """:meth:`write` a table unless a previous run completed the write, and return the stored table."""
        (self / name).fill_once(lambda _: self.write(name, frame))
        return self.read(name, frame.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """:meth:`publish` several DataFrames together and return the stored tables by name."""
        self.publish({name: df.write.parquet for name, df in tables.items()})
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def publish(self, writers: Mapping[str, Writer]) -> None:
        """Write tables concurrently to a staging directory and move them into place once all writes succeed.

        A failed write leaves existing tables intact. A table published by a previous run is replaced, but its files
        are kept under ``_superseded``. Any other data at a table's path is left untouched and raises an error.
        """
        for name in writers:
            if (self / name).exists() and not (self / _WRITTEN_TABLES / name).exists():
                raise FileExistsError(
                    f"{(self / name).path} is no table of an earlier run; choose another output"
                )
        staging_dir = self / _UNFINISHED_TABLES / uuid.uuid4().hex
        try:
            run_concurrently(
                self.spark,
                *(
                    partial(write, (staging_dir / name).path)
                    for name, write in writers.items()
                ),
            )
            for name in writers:
                self._switch(name, staging_dir / name)
        finally:
            staging_dir._remove()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table ``name``. Passing a schema skips schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet((self / name).path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path, including subdirectories."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def mark_finished(self) -> None:
        """Create the marker file indicating that every table in this directory is fully written."""
        (self / _FINISHED_MARKER)._touch()

    def is_finished(self) -> bool:
        """Return whether :meth:`mark_finished` was called in this run or a previous one."""
        return (self / _FINISHED_MARKER).exists()

    def finished_numbers(self, prefix: str, start: int = 0) -> Iterator[int]:
        """Iterate over the numbers of finished ``<prefix><number>`` subdirectories, descending to ``start``."""
        fs, path = self._locate()
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if self.exists()
            else []
        )
        numbers = sorted(
            (
                int(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            ),
            reverse=True,
        )
        return (
            number
            for number in numbers
            if number >= start and (self / f"{prefix}{number}").is_finished()
        )

    def fill_once(self, work: Callable[[Folder], object]) -> None:
        """Call ``work`` to populate this directory and mark it finished, unless it is already finished."""
        if self.is_finished():
            log.info("%s is already finished", self.path)
            return
        log.info("working on %s", self.path)
        work(self)
        self.mark_finished()

    def _switch(self, name: str, staged: Folder) -> None:
        table = self / name
        backup = self / _SUPERSEDED_TABLES / f"{name}-{uuid.uuid4().hex}"
        run_marker = f"_run-{_this_run}"
        (staged / run_marker)._touch()
        (self / _WRITTEN_TABLES / name)._touch()
        if not table.exists():
            staged._move_to(table)
            return
        table._move_to(backup)
        try:
            staged._move_to(table)
        except BaseException:
            backup._move_to(table)
            raise
        self.spark.catalog.refreshByPath(table.path)
        if (backup / run_marker).exists():
            backup._remove()

    def _move_to(self, target: Folder) -> None:
        (fs, path), (_, target_path) = self._locate(), target._locate()
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def _remove(self) -> None:
        """Delete this directory recursively. Only call this on directories created by the current run."""
        fs, path = self._locate()
        fs.delete(path, True)

    def _touch(self) -> None:
        fs, path = self._locate()
        fs.create(path).close()

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
