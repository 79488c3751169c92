"""Test PII detection and masking, using Python regexes as the reference. All addresses and numbers here are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from starcast.llm import queries
from starcast.llm.pii import find_pii, mask_pii
from tests.llm.made_up import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, get_query_plan, collect_rows

FRAGMENTS = [
    *"ab_%@@..--  ++()\n😀é0179",
    *"255|256|007|1.2.3|x@y.z|4111 1111 |1111-1111|+1 (555) 01".split("|"),
]
TEST_CARD_NUMBER = "4111 1111 1111 1111"


def is_card(match: str) -> bool:
    digits = re.findall("[0-9]", match)[::-1]
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def report(text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    ]
    return *map(len, spans_by_kind), ",".join(sum(spans_by_kind, []))


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.choice([5, 60, 400])))
            for _ in range(1500)
        ),
    ]
    texts += [
        "a@b.c_d@e.f",
        "order " + TEST_CARD_NUMBER,
        "version 1.2.3.4",
        "😀 x@y.z " * 700,
    ]
    result = queries.personal_data_report(
        spark, write_corpus(tmp_path, enumerate(texts))
    )
    rows = sorted(collect_rows(result))
    assert len(rows) == len(texts) and all(
        sum(row[column] for row in rows) > 10 for column in range(1, 5)
    )
    for (_, *counts, digest, spans), (*expected_counts, expected_spans) in zip(
        rows, map(report, texts)
    ):
        assert (
            counts == expected_counts
            and spans.startswith(expected_spans)
            and digest == sha256(expected_spans.encode()).hexdigest()
        )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))


def test_checksums_validate_matches_and_context_adjusts_scores(frame):
    expected = {
        TEST_CARD_NUMBER: [("card", 0.7)],
        f"my Credit card: {TEST_CARD_NUMBER}": [("card", 1.0)],
        f"{TEST_CARD_NUMBER} is the tracking number": [("card", 0.55)],
        f"card{'.' * 50}{TEST_CARD_NUMBER}": [("card", 0.7)],
        "4111 1111 1111 1112": [],
        "BE68 5390 0754 7034 BIC": [("iban", 0.7)],
        "iban BE68 5390 0754 7035": [],
        "123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 666-45-6789": [],
        "call 212-555-0142": [("local_phone", 0.6)],
        "+1 (212) 555-0142 4111111111111111": [
            ("strict_card", 0.5),
            ("strict_phone", 0.5),
        ],
    }
    actual = find_pii(frame(enumerate(expected))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in actual
    } == expected


def test_masking_changes_only_pii_in_edge_case_long_and_duplicate_rows(frame):
    run_length = 300_000
    masked_by_text = {
        f"😀 ann@example.org paid with {TEST_CARD_NUMBER}.\n": "😀 <EMAIL> paid with <CARD>.\n",
        "root@10.0.0.1 and 10.0.0.2": "<EMAIL> and <IP>",
        "x@y.z, " * 20_000: "<EMAIL>, " * 20_000,
        f"{'a' * run_length} x@{'b.' * run_length}c": f"{'a' * run_length} <EMAIL>",
    }
    texts = [
        *masked_by_text,
        *EDGE_CASE_TEXTS,
        "1" * run_length,
        "+" + "1 " * run_length,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    assert_same_rows(
        mask_pii(frame(rows)),
        frame([(doc_id, masked_by_text.get(text, text)) for doc_id, text in rows]),
    )
    assert collect_rows(mask_pii(frame([]))) == []
