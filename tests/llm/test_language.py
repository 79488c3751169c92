"""Test forward-backward inference against brute force, and language identification of documents and segments."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.language import fit_language_model
from starcast.llm.tables import read_table
from starcast.llm.tasks.chain import Posterior
from tests.llm.made_up import DOC_SCHEMA, generate_text
from tests.support import get_data_dir, collect_rows

LABELLED_DOC_SCHEMA = f"{DOC_SCHEMA}, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung keit ver ä st",
    "cc": "ни ко ва ст ой да",
}


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 7])
    emissions = rng.uniform(0.1, 1, (3, 7))
    transitions = rng.uniform(0.1, 2, (3, 3))
    non_initial = np.setdiff1d(np.arange(7), offsets)
    marginals = np.zeros((3, 7))
    counts = np.zeros((3, 3))
    for path in map(np.array, product(range(3), repeat=7)):
        weight = (
            emissions[path, range(7)].prod()
            * transitions[path[non_initial - 1], path[non_initial]].prod()
        )
        marginals[path, range(7)] += weight
        np.add.at(counts, (path[non_initial - 1], path[non_initial]), weight)
    posterior = Posterior.of(emissions, transitions, offsets)
    total = marginals[:, 0].sum()
    assert posterior.marginals() == pytest.approx(marginals / total)
    assert posterior.transition_counts() == pytest.approx(counts / total)


def test_evidence_propagates_through_long_uninformative_sequence():
    emissions, switch_prob = np.ones((2, 1000)), 1e-4
    emissions[1, 500] = 1e-12
    posterior = Posterior.of(
        emissions,
        np.array([[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]),
        np.array([0, 1000]),
    )
    assert posterior.marginals()[0] == pytest.approx(
        0.5 + 0.5 * (1 - 2 * switch_prob) ** abs(np.arange(1000) - 500)
    )


def test_handles_code_switched_edge_case_long_and_duplicate_texts(frame):
    training_rows = [
        (doc_id, generate_text(doc_id, 60, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        training_rows[0],
        (90, None, "aa"),
        (91, "sch", None),
        (None, "ka", "aa"),
    ]
    model = fit_language_model(
        frame(training_rows + edge_case_rows, LABELLED_DOC_SCHEMA)
    )
    aa_text = generate_text(100, 18, SYLLABLES["aa"])
    bb_text = generate_text(101, 36, SYLLABLES["bb"])
    texts = [
        f"😀 {aa_text} {bb_text}",
        f"{aa_text} {generate_text(102, 90_000, SYLLABLES['cc'])}",
        None,
        "",
        "12 + ́ 😀",
    ]
    rows = (
        model.transform(frame([*enumerate(texts), (0, texts[0])]))
        .orderBy("doc_id")
        .collect()
    )
    mixed, duplicate, long, *blank = (row.language for row in rows)
    assert mixed == duplicate and (mixed.lang, mixed.score) == (
        "bb",
        pytest.approx(2 / 3, abs=0.01),
    )
    assert mixed.segments == [("aa", 2, 18), ("bb", len(aa_text) + 3, 36)]
    assert (
        long.lang == "cc"
        and sum(segment.n_words for segment in long.segments) == 90_018
    )
    assert blank == [("und", 0.0, [])] * 3
    assert collect_rows(model.transform(frame([]))) == []


def test_language_is_undetermined_without_training_data(frame):
    predictions = fit_language_model(frame([], LABELLED_DOC_SCHEMA)).transform(
        frame([(1, "some words"), (2, None)])
    )
    assert collect_rows(predictions.select("language.lang")) == [("und",)] * 2


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        queries.language_predictions(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
