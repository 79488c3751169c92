"""Test that sequence packing preserves every document's token IDs and leaves no gaps and little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from starcast.llm import queries
from starcast.llm.cutting_stock import (
    solve_knapsack,
    choose_patterns,
    solve_lp_relaxation,
)
from starcast.llm.packing import build_sequences, pack_documents
from starcast.llm.tables import PACKING_TOKENIZER, read_table, tokenizer_path
from starcast.llm.tasks.tokens import TOKEN_DTYPE, BatchTokenizer
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "'s",
    "'",
    ".",
    ",",
    "!?",
    "the",
    "É",
    "ж",
    "語",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def memory(request):
    return {"definition": Tokenizer.from_file(tokenizer_path(request.param)).to_str()}


def validate_and_get_sequence_lengths(pieces: list) -> list[int]:
    """Return the sequence lengths, asserting that sequence IDs are consecutive and pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_query_packs_every_token_once_with_little_padding_and_few_splits(
    spark, generated_dir, ids_of
):
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, generated_dir, "documents").collect()
    }
    pieces = sorted(queries.packed_pieces(spark, generated_dir).collect())
    packed_counts = defaultdict(int)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = validate_and_get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * (len(lengths) - 1)
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.1 * len(tokens_by_doc)


def test_edge_case_long_and_duplicate_documents_round_trip(frame, ids_of):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        frame(docs), tokenizer_path(PACKING_TOKENIZER), max_length=96
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 96, pad_id=7).collect()
    }
    actual = []
    for piece in packed_df.collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_DTYPE)[
            piece.offset : piece.offset + piece.length
        ]
        actual += [
            (str(piece.doc_id), position, token_id)
            for position, token_id in enumerate(token_ids.tolist(), piece.start)
        ]
    assert sorted(actual) == sorted(
        (str(doc_id), *token)
        for doc_id, text in docs
        for token in enumerate(ids_of(text))
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, TOKEN_DTYPE)[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (96 - row.n_tokens)
        )


def test_documents_that_fit_no_pattern_are_split_instead_of_padded(frame):
    pieces = pack_documents(
        frame([(doc_id, " a" * 1099) for doc_id in range(40)]),
        tokenizer_path(PACKING_TOKENIZER),
    )
    assert sorted(validate_and_get_sequence_lengths(pieces.collect())) == [
        44_000 % 2048,
        *[2048] * 21,
    ]


def test_empty_input_returns_no_pieces(frame):
    assert (
        collect_rows(pack_documents(frame([]), tokenizer_path(PACKING_TOKENIZER))) == []
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_tokenizer_matches_reference_tokenizer(memory, texts):
    token_ids, offsets = BatchTokenizer(memory)(pa.array(texts))
    expected = [
        memory["tokenizer"].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


def assert_matches_reference_tokenizer(
    tokenizer: Tokenizer, texts: list[bytes | None]
) -> None:
    token_ids, offsets = BatchTokenizer({"definition": tokenizer.to_str()})(
        pa.array(texts, pa.binary())
    )
    for text, actual in zip(texts, np.split(token_ids, offsets[1:-1]), strict=True):
        assert (
            actual.tolist()
            == tokenizer.encode((text or b"").decode(errors="replace")).ids
        ), text


def test_only_words_that_may_need_splitting_fall_back_to_full_tokenizer(monkeypatch):
    fallback_words = set()
    original_tokenize = BatchTokenizer._tokenize

    def spy_tokenize(self, words):
        fallback_words.update(words.to_pylist())
        return original_tokenize(self, words)

    monkeypatch.setattr(BatchTokenizer, "_tokenize", spy_tokenize)
    texts = ["Plain words) in cafés, über слова\nNext to 42".encode()]
    assert_matches_reference_tokenizer(
        Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)), texts
    )
    assert fallback_words == {b")", b",", b"\n", b" 42"}


def test_all_one_and_two_byte_characters_match_reference_tokenizer():
    texts = [f" a{c}b {c}{c}).\n\n{c}s{c}'s".encode() for c in map(chr, range(0x800))]
    assert_matches_reference_tokenizer(
        Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)), texts
    )


@pytest.mark.parametrize(
    "added",
    [
        [],
        ["he"],
        ["s)"],
        [AddedToken("-s", single_word=True)],
        [AddedToken("-s)", lstrip=True)],
    ],
    ids=str,
)
def test_edge_case_texts_and_added_tokens_match_reference_tokenizer(added):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.add_tokens(added)
    fragments = [
        fragment.encode()
        for fragment in (
            " ",
            "\n",
            "the",
            "s",
            "é",
            "×",
            "'",
            ")",
            "-",
            "_",
            "<|endoftext|>",
        )
    ]
    # Include deliberately invalid UTF-8: the lead and continuation bytes of a two-byte character, each on its own.
    texts = [
        b"".join(combination)
        for combination in product([*fragments, b"\xa9"], repeat=4)
    ] + [b"\xc3))", b"s\xc3"]
    assert_matches_reference_tokenizer(tokenizer, [None, b"", *texts])


def test_knapsack_matches_brute_force():
    sizes = np.array([2, 3, 7, 11])
    prices = np.array([0.3, 0.55, -0.1, 2.1])
    feasible_patterns = [
        pattern
        for pattern in map(np.array, product(range(11), repeat=4))
        if pattern @ sizes <= 20
    ]
    for index, solution in enumerate(solve_knapsack(sizes, prices, 20)):
        assert solution @ sizes <= 20 and solution[index] > 0
        assert solution @ prices == pytest.approx(
            max(pattern @ prices for pattern in feasible_patterns if pattern[index])
        )


def test_choose_patterns_finds_perfect_packing_missed_by_first_fit_decreasing():
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101)[1:]
        * 10**6
    )
    assert solve_lp_relaxation(demand, 0.01)[1].sum() == pytest.approx(9e6)
    pattern_counts = choose_patterns(demand, 0.01)
    assert sum(pattern_counts.values()) == 9 * 10**6
    assert (
        sum(np.array(pattern) * n for pattern, n in pattern_counts.items()) == demand
    ).all()
