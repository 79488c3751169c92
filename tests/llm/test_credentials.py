"""Test credential detection and linking against brute force. All keys, names and passwords here are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from starcast.llm import queries
from starcast.llm.credentials import scan_credentials
from tests.llm.made_up import EDGE_CASE_TEXTS, write_corpus
from tests.support import get_query_plan, collect_rows

FRAGMENTS = [
    *"\"'  ::==\n😀ſ.z",
    *"token PassWord api_key APIKEY ecret abc AKIA Z2Z2Z2Z2 0123456789ab".split(),
]
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp0Secret" * 3
CREDENTIAL_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(CREDENTIAL_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_report_matches_brute_force_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        *("".join(rng.choices(FRAGMENTS, k=300)) for _ in range(1000)),
    ]
    result = queries.credential_report(spark, write_corpus(tmp_path, enumerate(texts)))
    rows = sorted(collect_rows(result))
    assert len(rows) == len(texts) and all(
        sum(row[column] for row in rows) > 10 for column in range(1, 4)
    )
    for (_, *counts, digest, spans), expected_spans in zip(
        rows, map(base_spans, texts)
    ):
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in CREDENTIAL_RULES
        ]
        assert [
            span for span in spans.split(",") if span.split(":")[0] in CREDENTIAL_RULES
        ] == expected_spans
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(result))


def test_weak_matches_require_nearby_complementary_match_in_same_scope(frame):
    expected = {
        OPAQUE: [],
        f"{OPAQUE} pwd=made-up": [],
        "user=ann host=db.example.org https://example.org": [],
        f"{ACCESS_KEY}\n{OPAQUE}": ["access", "opaque"],
        f"{ACCESS_KEY}\n \n{OPAQUE}": ["access"],
        f"{ACCESS_KEY}\n[other]\n{OPAQUE}": ["access"],
        f"{ACCESS_KEY}{' ' * 300}{OPAQUE}": ["access", "opaque"],
        f"{ACCESS_KEY}{' ' * 301}{OPAQUE}": ["access"],
        "Server=db.example.org;UID=ann;PWD=made-up": ["host", "account", "passphrase"],
        f"https://example.org token={OPAQUE}": ["url", "assign"],
        f"https://example.org/?v={OPAQUE}": [],
    }
    actual = sorted(scan_credentials(frame(enumerate(expected))).collect())
    assert [[finding.kind for finding in row.findings] for row in actual] == list(
        expected.values()
    )


def test_interval_join_matches_brute_force(frame):
    rng = random.Random(0)
    text = ""
    spans = []
    scope = 0
    for _ in range(600):
        fragment = rng.choice(["user=ann", "host=db.example", "pwd=made-up"])
        separator = rng.choice([" ", " " * 30, " " * 41, "\n\n"])
        spans.append(
            (len(text), len(text) + len(fragment), scope, fragment.startswith("pwd"))
        )
        text = text + fragment + separator
        scope = scope + (separator == "\n\n")
    partners_by_start = {
        a[0]: [
            b[0]
            for b in spans
            if a[2] == b[2] and a[3] != b[3] and max(a[0] - b[1], b[0] - a[1]) <= 40
        ]
        for a in spans
    }
    findings = scan_credentials(frame([(1, text)]), reach=40).first().findings
    assert {finding.start: finding.partners for finding in findings} == {
        start: partners for start, partners in partners_by_start.items() if partners
    }


def test_edge_case_long_and_duplicate_rows_are_scanned_independently(frame):
    rows = [(1, ACCESS_KEY), (1, ACCESS_KEY), (1, " " * 30 + OPAQUE)]
    rows += [(None, "f" * 500_000), (2, "user=ann pwd=made-up " * 10_000)]
    counts_df = scan_credentials(frame([*rows, (3, None)])).selectExpr(
        "coalesce(doc_id, 0)", "size(findings)"
    )
    assert sorted(collect_rows(counts_df)) == [
        (0, 1),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 20_000),
        (3, 0),
    ]
    assert collect_rows(scan_credentials(frame([]))) == []
