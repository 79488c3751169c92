"""Test the quality and toxicity classifiers against closed-form results and held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.quality import (
    fit_quality_model,
    fit_isotonic,
    build_labelled_examples,
    compute_text_statistics,
)
from starcast.llm.sampling import balanced_sample
from starcast.llm.tables import read_table
from starcast.llm.tasks.statistics import STATISTICS, FourierFeatures, text_statistics
from starcast.llm.toxicity import fit_toxicity_model, non_negative_risk
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import assert_same_rows, get_data_dir, collect_rows

# Nonsense placeholders for abusive language.
TOXIC_WORDS = " grolb grolbish zvik"


@pytest.mark.parametrize(
    "query, label, recall",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_held_out_accuracy_without_label_leakage(spark, tmp_path, query, label, recall):
    data_dir = get_data_dir("sf0.01")
    scores = collect_rows(query(spark, data_dir))
    labels = dict(
        collect_rows(read_table(spark, data_dir, "labels").select("doc_id", label))
    )
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    assert set(held_out) == {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    positive_rates = [
        np.mean(
            [held_out[doc_id] for doc_id in held_out if labels.get(doc_id) == value]
        )
        for value in (0, 1)
    ]
    assert positive_rates[0] < 0.1 and positive_rates[1] > recall

    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    flipped_labels = [
        (doc_id, *[value ^ (doc_id in held_out)] * 2)
        for doc_id, value in labels.items()
    ]
    assert_same_rows(
        query(spark, write_corpus(tmp_path, docs[::-1], flipped_labels)), scores, 1e-6
    )


def test_toxicity_model_learns_from_few_positive_examples(frame):
    texts = [
        generate_text(doc_id, 50) + TOXIC_WORDS * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    docs = frame(
        [
            *enumerate([*texts, *EDGE_CASE_TEXTS]),
            (0, texts[0]),
            (1, texts[1]),
            (None, texts[1]),
        ]
    )
    model = fit_toxicity_model(docs, docs.where("doc_id % 20 = 0"), prior=0.2)
    assert_same_rows(
        model.reject(docs),
        docs.where("doc_id % 5 > 0 OR doc_id >= 400 OR doc_id IS NULL"),
    )
    long_text = generate_text(0, 50_000)
    unseen_docs = frame([(1, long_text), (2, long_text + TOXIC_WORDS * 200), (3, None)])
    scored_df = model.transform(unseen_docs.withColumn("toxicity", F.lit("old")))
    assert [round(row.toxicity) for row in sorted(scored_df.collect())] == [0, 1, 0]


def test_toxicity_is_zero_without_positive_examples(frame):
    model = fit_toxicity_model(frame([]), frame([]), prior=0.1)
    assert collect_rows(
        model.transform(frame([(1, TOXIC_WORDS), (2, None)])).select("toxicity")
    ) == [(0.0,), (0.0,)]
    assert collect_rows(model.reject(frame([]))) == []


def test_risk_is_prior_corrected_and_non_negative():
    is_positive = np.array([True, True, False, False, False, False])
    risk, _ = non_negative_risk(
        np.array([0.9, 0.7, 0.8, 0.2, 0.1, 0.1]), is_positive, 0.25
    )
    assert risk == pytest.approx(0.25 * 0.2 + (0.3 - 0.25 * 0.8))
    risk, gradients = non_negative_risk(
        np.array([0.9, 0.7, 0.1, 0.1, 0.1, 0.1]), is_positive, 0.25
    )
    assert risk == pytest.approx(0.25 * 0.2) and not gradients[~is_positive].any()


def test_sample_is_bounded_balanced_and_deterministic(spark):
    label_expr = "(id < 20)::int + (id < 600)::int AS label"
    docs = spark.range(5000).selectExpr(
        "least(id, 3000) AS doc_id", "'text' AS text", label_expr
    )
    sample = collect_rows(balanced_sample(docs, docs, 300))
    assert (
        np.bincount([row[1] for row in sample]) == pytest.approx([140, 140, 20], abs=25)
        and len(set(sample)) == 300
    )
    assert_same_rows(balanced_sample(docs, docs.repartition(5), 300), sample)


def test_text_statistics_for_short_and_null_texts():
    stats, null_stats = text_statistics(
        pa.array(["Go 4 it.\nGo 4 it.\n#yes,", None])
    ).to_pylist()
    char_ratios = np.array([9, 2, 2, 6, 2, 1, 1]) / 23
    word_stats = [np.log1p(17 / 7), 6 / 7, 3 / 7, 2 / 7]
    line_stats = [np.log1p(7 / 3), 1 / 3, 2 / 3]
    assert stats == pytest.approx([np.log(24), *char_ratios, *word_stats, *line_stats])
    assert null_stats == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)))(
        pa.array(points.tolist())
    )
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    x, y = fit_isotonic(
        np.arange(5.0), np.array([0.1, 0.6, 0.7, 0.0, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert x == pytest.approx([0, 2.25, 4]) and y == pytest.approx([0.1, 0.325, 0.9])


def test_examples_contain_only_labelled_docs_for_each_join_strategy(
    frame, each_join_route
):
    docs = [
        (1, "One. Two"),
        (1, "One. Two"),
        (2, None),
        (3, "no label"),
        (None, "no id"),
    ]
    labels = frame(
        [(1, 1), (2, 0), (4, 1), (None, 0)], "doc_id bigint, good int"
    ).withColumn("label", F.col("good"))
    stats, null_stats = text_statistics(pa.array(["One. Two", None])).to_pylist()
    assert_same_rows(
        build_labelled_examples(frame(docs), labels),
        [(stats, 1), (stats, 1), (null_stats, 0)],
    )


def test_quality_model_solves_ridge_regression_and_scores_edge_case_texts(frame):
    # Every fourth text is deliberately corrupted.
    texts = [
        generate_text(doc_id, 20 + doc_id).replace(" ", " " if doc_id % 4 else "### ")
        for doc_id in range(80)
    ]
    docs = frame(enumerate([*texts, None]))
    labels = np.arange(80) % 4 > 0
    label_col = F.expr("if(doc_id < 80, doc_id % 4 > 0, NULL)")
    examples = docs.withColumns(
        {"statistics": compute_text_statistics(docs), "label": label_col}
    )
    model = fit_quality_model(examples, n_frequencies=32, ridge=0.5)
    features = model.features(text_statistics(pa.array(texts)))
    assert features.T @ (
        labels - labels.mean() - features @ model.weights
    ) == pytest.approx(0.5 * model.weights)
    assert_same_rows(model.reject(docs.dropna()), docs.where("doc_id % 4 > 0"))
    scored_df = model.transform(
        frame(
            [
                *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 90_000)]),
                (None, "x"),
                (None, "x"),
            ]
        )
    )
    scores = collect_rows(scored_df.select("text", "quality"))
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])
    assert collect_rows(model.reject(frame([]))) == []


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([(1, "the same"), (1, "the same")], 1.0)]
)
def test_quality_is_constant_with_fewer_than_two_classes(frame, rows, score):
    model = fit_quality_model(
        frame(rows).withColumns(
            {"statistics": compute_text_statistics(frame(rows)), "label": F.lit(1)}
        )
    )
    assert model.transform(frame([(1, "any text")])).first().quality == score
