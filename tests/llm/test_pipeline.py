"""End-to-end tests of the corpus pipeline, checking each stage against the previous stage's output."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starcast.llm.tables import PACKING_TOKENIZER, SCHEMAS, read_table, tokenizer_path
from starcast.storage import stage
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, write_corpus
from tests.support import get_data_dir, collect_rows


def test_stages_handle_edge_case_rows_and_extra_columns(spark, table):
    data_dir = get_data_dir("sf0.01")
    docs, labels = (
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").collect(),
    )
    edge_case_docs = table(
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 5000)
        ],
        SCHEMAS["documents"],
    )
    docs = docs.union(edge_case_docs).union(docs.where("doc_id < 10"))
    docs = docs.withColumns({"score": F.lit("x"), "id": F.lit(None).cast("int")})
    results = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, high_quality, deduplicated, masked = (
        dict(collect_rows(result.select("doc_id", "text"))) for result in results[1:-1]
    )

    assert np.mean([(row.doc_id in non_toxic) != row.toxic for row in labels]) > 0.97
    assert (
        np.mean(
            [
                (row.doc_id in high_quality) == row.quality
                for row in labels
                if row.doc_id in non_toxic
            ]
        )
        > 0.97
    )
    assert set(high_quality) <= set(non_toxic) and results[3].count() == len(
        deduplicated
    ) < len(high_quality)
    assert set(deduplicated) == {
        row[0]
        for row in brute_force.find_duplicate_groups(list(high_quality.items()), 5)
        if row[3]
    }
    changed_ids = {
        doc_id for doc_id in deduplicated if masked[doc_id] != deduplicated[doc_id]
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id in deduplicated
            if re.search("<[A-Z_]+>", masked[doc_id] or "")
        }
        != set()
    )
    assert not any("@" in text for text in masked.values() if text)

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    token_ids = {doc_id: [] for doc_id in masked}
    for doc_id, _, chunk in sorted(
        collect_rows(results[-1].select("doc_id", "start", "ids"))
    ):
        token_ids[doc_id] += np.frombuffer(chunk, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in token_ids
    } == {doc_id: text or "" for doc_id, text in masked.items()}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []


def test_interrupted_build_resumes_unless_input_tables_changed(
    output, tmp_path, monkeypatch
):
    def drop_second_doc(spark, docs, data_dir):
        return docs.where("doc_id != 2")

    def interrupt(spark, docs, data_dir):
        raise InterruptedError

    data_dir = write_corpus(
        tmp_path, [(1, " a a a"), (2, "gone"), (3, None)], [(1, 1, 0)]
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("filter", drop_second_doc), ("packing", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(data_dir, output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filter", interrupt), ("packing", corpus_pipeline.pack)],
    )
    assert sorted(collect_rows(corpus_pipeline.build_corpus(data_dir, output))) == [
        (1, "filter", 3, 2),
        (2, "packing", 2, 2),
    ]
    assert collect_rows(output.read("sequences").select("sequence_id", "n_tokens")) == [
        (0, 5)
    ]

    write_corpus(tmp_path, [(1, "another text")], [(1, 1, 0)])
    with pytest.raises(ValueError, match="documents"):
        corpus_pipeline.build_corpus(data_dir, output)
