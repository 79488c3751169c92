"""Scanning for leaked credentials by linking their parts: who signs in, with which secret, and where.

A *strong* part is reported wherever it stands. A *weak* one, such as a user name, a URL or a random-looking string,
is ordinary text by itself. It is reported only if an interval join finds a complementary part close by and in the same
scope: a secret for an identifier or an endpoint, and either of those for a secret. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.spans import (
    Pattern,
    bind,
    drop_nested_spans,
    find_spans,
    exclusive_scan,
)
from starcast.storage import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 300

_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_REGEX = r"""["']? *+[:=] *+["']?"""

# A scope ends at a blank line, at a [section] heading or at a --- line.
_SCOPE_END = Pattern(kind="scope_end", regex=r"\n(?=[ \t\r]*+\n|\[[^\]\n]{1,80}\]|---)")


@dataclass(frozen=True, kw_only=True)
class CredentialPattern(Pattern):
    """A pattern for one part of a credential, with the role that it plays there."""

    role: str
    is_strong: bool = False


def _assignment_pattern(
    kind: str, role: str, names: str, value: str
) -> CredentialPattern:
    """A weak part that is a value assigned to one of some names."""
    return CredentialPattern(
        kind=kind,
        role=role,
        regex=f"(?i)(?<![a-z])(?:{names}){_ASSIGNMENT_REGEX}{value}",
        needles=_ASSIGNMENT_OPERATORS,
    )


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        kind="assign",
        role=SECRET,
        is_strong=True,
        regex=f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}[A-Za-z0-9+/_.=-]++",
        needles=_ASSIGNMENT_OPERATORS,
        is_valid=lambda match: match.rlike("""^[^:=]++[:=] *+["']?+.{6}"""),
    ),
    CredentialPattern(
        kind="access",
        role=IDENTIFIER,
        is_strong=True,
        regex="AKIA[A-Z0-9]{16,}+",
        needles=("AKIA",),
    ),
    CredentialPattern(
        kind="hex", role=SECRET, is_strong=True, regex="[0-9a-f][0-9a-f]{23,}+"
    ),
    _assignment_pattern(
        "account",
        IDENTIFIER,
        "user(?:name)?|uid|login|(?:client|app|account|key)_?id",
        r"[\w.@-]{2,}+",
    ),
    _assignment_pattern(
        "passphrase", SECRET, "pass(?:phrase)?|pwd?|pin|key|auth", r"""[^\s"',;]{4,}+"""
    ),
    _assignment_pattern(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        r"[\w.-]{4,}+(?!://)(?::[0-9]{1,5})?",
    ),
    CredentialPattern(
        kind="opaque",
        role=SECRET,
        regex="(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        is_valid=lambda match: match.rlike("[0-9]")
        & match.rlike("[a-z]")
        & match.rlike("[A-Z]"),
    ),
    CredentialPattern(
        kind="url",
        role=ENDPOINT,
        regex=r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>,;]++""",
        needles=("://",),
    ),
)


def scan_credentials(
    docs: DataFrame,
    reach: int = MAX_PAIR_DISTANCE,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """One row ``(doc_id, findings)`` for each row of ``(doc_id, text)``.

    A finding is ``(kind, role, start, end, is_strong, partners)``, and ``partners`` are the starts of the parts linked
    to it: those of a complementary role, in its scope, not overlapping it and at most ``reach`` characters away.
    Findings are ordered by start, and on ties as in ``parts``. A weak part within another part is ignored.

    Rows are scanned on their own, also if their id is null or repeated. A null or empty text has no findings, and other
    columns are not read. Texts are read once and never shuffled.
    """
    candidates = _find_candidates(F.coalesce("text", F.lit("")), parts)
    scanned = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            candidates.alias("parts"),
        )
    )
    found = scanned.select("row", F.explode("parts").alias("part"))

    def about(name: str) -> Column:
        return F.lit([getattr(each, name) for each in parts])[F.col("part.rank")]

    links = _links(
        found.where(about("role") == SECRET),
        found.where(about("role") != SECRET),
        reach,
    )
    reported = (
        links.unionByName(found.where(about("is_strong")), allowMissingColumns=True)
        .repartition("row")
        .groupBy("row", "part")
        .agg(F.sort_array(F.collect_set("partner")).alias("partners"))
    )
    finding = F.struct(
        about("kind").alias("kind"),
        about("role").alias("role"),
        "part.start",
        "part.end",
        about("is_strong").alias("is_strong"),
        "partners",
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("part.start", "part.rank", finding.alias("finding")))
    )
    findings = reported.groupBy("row").agg(ordered["finding"].alias("findings"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_candidates(text: Column, parts: Sequence[CredentialPattern]) -> Column:
    """A text's parts as ``(rank, start, end, scope)``, or null if it has none."""
    is_strong = F.lit([each.is_strong for each in parts])

    def number_scopes(marks: Column) -> Column:
        scopes = exclusive_scan(
            F.transform(marks, lambda mark: (mark["rank"] < 0).cast("int"))
        )
        numbered = F.zip_with(
            marks, scopes, lambda mark, scope: mark.withField("scope", scope)
        )
        return F.filter(numbered, lambda mark: mark["rank"] >= 0)

    def in_scopes(found: Column) -> Column:
        ends = F.transform(
            find_spans(text, [_SCOPE_END]), lambda end: end.withField("rank", F.lit(-1))
        )
        marks = drop_nested_spans(
            F.concat(found, ends),
            lambda mark: F.get(is_strong, mark["rank"]).eqNullSafe(False),
        )
        return F.when(F.size(found) > 0, bind(marks, number_scopes))

    return bind(find_spans(text, parts), in_scopes)


def _links(secrets: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """``(row, part, partner)`` in both directions for every secret and other part that belong together.

    The interval join is an equi-join on stretches of text. A stretch has room for few parts, so a long list of
    credentials in one scope costs in proportion to its length. A link may come from two stretches.
    """
    width = 2 * reach + 1

    def by_stretch(parts: DataFrame, name: str, margin: int) -> DataFrame:
        first = F.floor((F.col("part.start") - margin) / width)
        last = F.floor((F.col("part.end") + margin) / width)
        stretch = F.explode(F.sequence(first, last))
        return parts.select(
            "row", "part.scope", stretch.alias("stretch"), F.col("part").alias(name)
        )

    def link(part: str, partner: str) -> Column:
        return F.struct(
            F.col(part).alias("part"), F.col(f"{partner}.start").alias("partner")
        )

    gap = F.greatest(
        F.col("secret.start") - F.col("other.end"),
        F.col("other.start") - F.col("secret.end"),
    )
    pairs = by_stretch(secrets, "secret", reach).join(
        by_stretch(others, "other", 0), ["row", "scope", "stretch"]
    )
    both_ways = F.array(link("secret", "other"), link("other", "secret"))
    return pairs.where(gap.between(0, reach)).select("row", F.inline(both_ways))
