"""Synthetic documents and embeddings for tests."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOC_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "12 34", "😀 ▁ ́", "a\x00b\r\nc\x0bd\xa0e"]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 4,
    *([1.0, invalid, 0.0, 0.0] for invalid in (None, math.nan, -math.inf)),
]


def words(
    seed: int, count: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int, *syllables: str) -> str:
    """Generate a text of ``n_words`` random words, grouped into sentences."""
    random_words = words(seed, n_words, *syllables)
    return " ".join(
        " ".join(random_words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def write_corpus(
    data_dir: Path, docs: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write ``(doc_id, text)`` and ``(doc_id, quality, toxic)`` rows as Parquet tables. Other columns read as null."""
    tables = {
        "documents": (docs, pa.schema({"doc_id": pa.int64(), "text": pa.string()})),
        "labels": (
            labels,
            pa.schema(
                {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
