"""Tests that SentencePiece encoding finds the highest-scoring segmentation and round-trips through decoding."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starcast.llm import queries
from starcast.llm.sentence_pieces import BYTE_PIECES, SPACE_MARKER, SentencePieceModel
from starcast.llm.tables import PIECE_MODEL, tokenizer_path
from starcast.llm.tasks.trie import DoubleArrayTrie
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    "Hello world",
    "  two  spaces ",
    "tab\tand\nline",
    "naïve 語言 🦩",
    "a" * 70,
    generate_text(0, 40),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(tokenizer_path(PIECE_MODEL))


def best_segmentation_score(model: SentencePieceModel, text: str) -> float:
    """Compute the highest segmentation score by dynamic programming over all byte offsets."""
    scores = {bytes([byte]): model.scores.min() for byte in range(256)}
    scores |= {
        piece.replace(SPACE_MARKER, " ").encode(): score
        for piece, score in zip(model.pieces, model.scores)
    }
    data, best_scores = f" {text}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(data[start:end], -math.inf)
                for start in range(end)
            )
        )
    return best_scores[-1]


def test_encoding_is_optimal_and_decodable_by_sentencepiece(frame, model):
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    for text, ids in collect_rows(
        model.encode(frame(enumerate(TEXTS))).select("text", "piece_ids")
    ):
        assert model.scores[ids].sum() == pytest.approx(
            best_segmentation_score(model, text)
        )
        assert processor.decode(ids) == text
        assert text != "Hello world" or processor.id_to_piece(ids) == [
            "▁Hello",
            "▁world",
        ]


def test_edge_case_long_and_duplicate_rows_round_trip(frame, model):
    texts = [
        *TEXTS,
        *EDGE_CASE_TEXTS,
        "<s><0x41>",
        "語" * 50_000,
        generate_text(1, 50_000),
    ]
    docs = frame([*enumerate(texts), (None, "a"), (None, "a")])
    encoded = model.encode(docs)
    assert_same_rows(model.decode(encoded).drop("piece_ids"), docs)
    assert_same_rows(
        encoded.where("text IS NULL OR text = ''").select("text", "piece_ids"),
        [(None, None), ("", [])],
    )
    assert_same_rows(
        model.encode_checked(docs).select("encoded.*"),
        encoded.selectExpr("piece_ids", "true"),
    )
    assert collect_rows(model.decode(model.encode(frame([])))) == []


def test_best_segmentation_is_not_greedy_and_can_span_words(frame):
    piece_scores = {"▁": -1, "▁ab": -1, "▁a": -2, "bc": -2, "c": -9, "c▁d": -1}
    model = SentencePieceModel(
        [*piece_scores, *BYTE_PIECES], [*piece_scores.values(), *[0] * 256]
    )
    actual = collect_rows(
        model.encode(frame(enumerate(["abc", "abc d", "é"])))
        .orderBy("doc_id")
        .select("piece_ids")
    )
    assert [
        " ".join(model.pieces[piece_id] for piece_id in ids) for (ids,) in actual
    ] == ["▁a bc", "▁ab c▁d", "▁ <0xC3> <0xA9>"]


def test_decoding_replaces_unknown_ids_and_invalid_utf8(table, model):
    word_id = model.pieces.index("▁a")
    invalid_byte_id = model.pieces.index("<0xC3>")
    decoded = model.decode(
        table(
            [([1, word_id, invalid_byte_id, word_id, None, -1, 10**6, 2],)],
            "piece_ids array<int>",
        )
    )
    assert decoded.first().text == "a� a" + " ⁇ " * 3


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        SentencePieceModel(["a"], [0.0])


def test_trie_matches_brute_force_search():
    rng = random.Random(0)
    alphabet = [0, 1, 97, 98, 255]
    keys = {
        bytes(rng.choices(alphabet, k=rng.randint(1, 5))): value for value in range(300)
    }
    data = bytes(rng.choices([*alphabet, 7], k=400))
    matches = DoubleArrayTrie.of(keys).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    assert actual == {
        (offset, len(key), keys[key])
        for key in keys
        for offset in range(len(data))
        if data.startswith(key, offset)
    }


def test_query_round_trips_every_document(spark, generated_dir):
    rows = queries.sentence_piece_ids(spark, generated_dir).collect()
    assert len(rows) == 200 and all(
        row.round_trips and row.n_pieces == len(row.piece_ids) for row in rows
    )
