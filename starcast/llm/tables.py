"""Table schemas, tokenizer files and the held-out split of a training corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, widening narrower numeric types to match the schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of ids held out for model evaluation. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for one column of the labels table, excluding null labels and held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~is_held_out() & F.isnotnull(label_col)).select(
        "doc_id", F.col(label_col).alias("label")
    )
