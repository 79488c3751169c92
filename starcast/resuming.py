"""Checks that a resumed job uses the same input files and settings as its original run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starcast.operators.frames import create_small_df
from starcast.storage import Folder


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a path by file count, total size, and a digest of file names, sizes and modification times."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    files = spark.read.format("binaryFile").load(path)
    n_files, n_bytes, digest = files.agg(F.count("*"), F.sum("length"), digest).first()
    return f"{path}: {n_files} files, {n_bytes} bytes, digest {digest}"


def register_job_inputs(output: Folder, inputs: Mapping[str, str]) -> None:
    """Record a job's inputs in its output directory, raising ``ValueError`` if they differ from a previous run's."""
    inputs_df = create_small_df(
        output.spark, inputs.items(), "input string, value string"
    )
    stored_inputs = dict(output.write_once("inputs", inputs_df).collect())
    changed_inputs = [
        name for name, value in inputs.items() if stored_inputs.get(name) != value
    ]
    if changed_inputs:
        raise ValueError(
            f"{output.path} holds a run that differs in {changed_inputs}; choose another output folder"
        )
