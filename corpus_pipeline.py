"""Build training sequences from raw documents: filter by toxicity and quality, deduplicate, mask PII, and pack.

Each stage takes ``(spark, docs, sf_dir)``. ``sf_dir`` is the input table directory, which holds the labelled documents
used to train the two filters. Every stage but the last preserves the schema of ``docs``, including any extra columns.
See each operator's docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.filters import quality_model, toxicity_model
from starcast.llm.minhash import drop_near_duplicates
from starcast.llm.packing import build_sequences, pack_documents
from starcast.llm.pii import mask_pii
from starcast.llm.tables import PACKING_TOKENIZER, read_table, tokenizer_path
from starcast.operators.frames import create_small_df
from starcast.resuming import register_job_inputs, fingerprint
from starcast.session import build_session
from starcast.storage import Folder, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7."""
    return toxicity_model(spark, sf_dir).reject(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of being high quality is at least 0.5."""
    return quality_model(spark, sf_dir).reject(docs)


def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and their positions in 2,048-token sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_repeated),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def build_corpus(sf_dir: str, output: Folder) -> DataFrame:
    """Like :func:`run`, but write each stage's result to ``<stage>/rows`` and also write the padded ``sequences``.

    A rerun with the same output skips completed stages, and raises an error if the input tables have changed.
    Writes and returns the ``report`` table: ``(step, stage, rows_in, rows_out)``.
    """
    spark = output.spark
    fingerprints = {
        name: fingerprint(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    register_job_inputs(
        output, {**fingerprints, "stages": " ".join(name for name, _ in STAGES)}
    )
    docs, report = read_table(spark, sf_dir, "documents"), []
    n_rows = docs.count()
    for step, (name, stage_fn) in enumerate(STAGES, 1):
        (output / name).fill_once(
            lambda store: store.write("rows", stage_fn(spark, docs, sf_dir))
        )
        docs, n_rows_in = (output / name).read("rows"), n_rows
        n_rows = docs.count()
        report.append((step, name, n_rows_in, n_rows))
    output.write_once("sequences", build_sequences(docs))
    return output.write(
        "report",
        create_small_df(
            spark, report, "step int, stage string, rows_in bigint, rows_out bigint"
        ),
    )


def main() -> None:
    """Run or resume :func:`build_corpus` from the command line, and show its report."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences, or resume doing so."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results, the sequences and the report",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't give one"
    )
    options = parser.parse_args()
    build_corpus(
        options.data_dir, Folder(build_session(options.master), options.output)
    ).orderBy("step").show()


if __name__ == "__main__":
    main()
