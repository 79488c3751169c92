"""PII detection and masking: regexes find candidate spans, validators confirm them, and context words adjust scores.

Everything runs as a single column expression, so it needs neither a shuffle nor Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.spans import (
    Pattern,
    bind,
    select_by_index,
    drop_nested_spans,
    find_spans,
    replace_spans,
    with_substrings,
)

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.15

# European IBAN lengths by country, from the ISO 13616 registry. Other countries may use any valid length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN_FORMS = [
    *(
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
]

# Context words that indicate a card or phone number, and words that suggest a number is not PII.
_CARD_CONTEXT_WORDS = "cards?|credit|debit|visa|mastercard|amex|cvv|expiry|karte|kreditkarte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)
_NEGATIVE_CONTEXT_WORDS = "order|invoice|tracking|serial|isbn|sku|part"


@dataclass(frozen=True, kw_only=True)
class Recognizer(Pattern):
    """A pattern with a base ``score`` for valid matches.

    ``cues`` and ``doubts`` are regex alternations of context words that raise and lower the score, respectively.
    """

    score: float
    cues: str
    doubts: str = _NEGATIVE_CONTEXT_WORDS


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN is 1 modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_letter = remainder * 100 + code - (ord("A") - 10)
        as_digit = remainder * 10 + code - ord("0")
        return F.when(code >= ord("A"), as_letter).otherwise(as_digit) % 97

    rotated = F.regexp_replace(F.translate(account, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# The email and IP lookbehinds do not change what matches. They avoid retrying at every position in a long character run.
MAIN_RECOGNIZERS = (
    Recognizer(
        kind="email",
        regex=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needles=("@",),
        score=0.7,
        cues="e-?mail|mailto|contact|write|courriel|correo",
        doubts="git|ssh|npm",
    ),
    Recognizer(
        kind="ip",
        regex=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_is_ipv4_address,
        score=0.6,
        cues="ip|address|host|client|server|login",
        doubts="version|release|build|section",
    ),
    Recognizer(
        kind="card",
        regex="[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card_number,
        score=0.7,
        cues=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        regex=r"\+[0-9][ ().0-9-]+[0-9]",
        needles=("+",),
        is_valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        cues=_PHONE_CONTEXT_WORDS,
    ),
)

# The two strict recognizers catch card and phone numbers that the loose patterns merge with an adjacent number.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        regex=rf"(?=[A-Z][A-Z][0-9][0-9])\b(?:{'|'.join(_IBAN_FORMS)})\b",
        is_valid=passes_mod_97,
        score=0.7,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        kind="ssn",
        regex="[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needles=("-",),
        is_valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.3,
        cues="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="strict_card",
        regex=r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        is_valid=_is_card_number,
        score=0.5,
        cues=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="strict_phone",
        regex=r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        needles=("(",),
        score=0.5,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        regex="[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{3}-[0-9]{4}(?![0-9-])",
        needles=("-",),
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
    ),
)


def personal_data(
    text: Column,
    min_score: float = MIN_SCORE,
    main: Sequence[Recognizer] = MAIN_RECOGNIZERS,
    additional: Sequence[Recognizer] = ADDITIONAL_RECOGNIZERS,
) -> Column:
    """Return the PII spans ``(kind, start, end, score)`` scoring at least ``min_score``, by recognizer and then start.

    Spans of different kinds may overlap, but a span from an ``additional`` recognizer is dropped if it is nested in
    another span. Valid matches of the default ``main`` recognizers reach the default threshold in any context. A null
    text has no spans.
    """
    recognizers = (*main, *additional)
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    text = F.coalesce(text, F.lit(""))

    def add_score(
        span: Column, substring: Callable[[Column, Column], Column]
    ) -> Column:
        left_context = substring(
            F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]
        )
        context = F.concat_ws(
            " ", left_context, substring(span["end"], span["end"] + CONTEXT_CHARS)
        )
        score = bind(
            context,
            lambda words: select_by_index(
                span["rank"],
                (_score_match(recognizer, words) for recognizer in recognizers),
            ),
        )
        return span.withField("score", F.round(F.least(score, F.lit(1.0)), 2))

    def format_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "score"))
        return F.struct(kinds[span["rank"]].alias("kind"), *fields)

    def score_and_filter(matches: Column) -> Column:
        spans = with_substrings(
            text,
            lambda substring: F.transform(
                matches, lambda span: add_score(span, substring)
            ),
        )
        spans = F.filter(spans, lambda span: span["score"] >= min_score)
        spans = F.sort_array(
            drop_nested_spans(spans, lambda span: span["rank"] >= len(main))
        )
        return F.when(F.size(matches) > 0, F.transform(spans, format_span)).otherwise(
            F.array()
        )

    return bind(find_spans(text, recognizers), score_and_filter)


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``personal_data`` column with the spans that :func:`personal_data` finds in the full ``text``.

    All rows are preserved, including duplicates, and null or empty texts get no spans. An existing ``personal_data``
    column is replaced.
    """
    return docs.withColumn("personal_data", personal_data(F.col("text"), min_score))


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``.

    All rows and other columns are preserved. Texts that are null or contain no PII are unchanged.
    """
    text = F.col("text")
    spans = personal_data(text, min_score)
    return docs.withColumn(
        "text",
        replace_spans(text, spans, lambda span: F.format_string("<%S>", span["kind"])),
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    return (
        recognizer.score
        + POSITIVE_CONTEXT_BONUS * contains_any(recognizer.cues)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(recognizer.doubts)
    )
