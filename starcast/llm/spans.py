"""Locate regex matches using only built-in Spark functions.

Spark returns the matched text but not its position, so offsets are computed as prefix sums of the match and gap
lengths. A *span* is a struct with ``start`` and ``end``: zero-based code point offsets, with ``end`` exclusive.
All functions operate on a single row, in time roughly linear in the text length regardless of the number of matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256
_PAGE_CHARS = 512


@dataclass(frozen=True, kw_only=True)
class Pattern:
    """A span type, defined by a Java ``regex`` that never matches the empty string and an optional match validator.

    ``needles`` is an optional prefilter: every match must contain one of these substrings, and texts with none are
    skipped. Repeated groups must use possessive quantifiers, as Java otherwise uses a stack frame per repetition.
    """

    kind: str
    regex: str
    needles: tuple[str, ...] = ()
    is_valid: Callable[[Column], Column] | None = None


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_by_index(index: Column, options: Iterable[Column]) -> Column:
    """Return the option at ``index`` without evaluating the others."""
    return F.coalesce(*(F.when(index == i, option) for i, option in enumerate(options)))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending copies the array, so the scan runs within small blocks and once more over the block totals.
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK_SIZE)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def find_spans(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Find each pattern's leftmost non-overlapping matches in a non-null text and keep those that pass validation.

    Returns ``(rank, start, end)`` structs sorted by those fields, where ``rank`` is the pattern's index.
    """

    def extract_matches(pattern: Pattern) -> Column:
        parts = bind(
            F.regexp_extract_all(text, F.lit(pattern.regex), 0),
            lambda matches: F.when(
                F.size(matches) > 0,
                F.struct(
                    matches.alias("matches"), F.split(text, pattern.regex).alias("gaps")
                ),
            ),
        )
        return (
            F.when(reduce(operator.or_, map(text.contains, pattern.needles)), parts)
            if pattern.needles
            else parts
        )

    def locate_matches(parts: Column, rank: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(gap_start: Column, index: Column) -> Column:
            match = matches[index]
            start = gap_start + F.length(gaps[index])
            is_valid = select_by_index(
                rank,
                (p.is_valid(match) if p.is_valid else F.lit(True) for p in patterns),
            )
            fields = (
                rank.alias("rank"),
                start.alias("start"),
                (start + F.length(match)).alias("end"),
            )
            return F.when(is_valid, F.struct(*fields))

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.when(
            parts.isNotNull(),
            _drop_nulls(F.transform(exclusive_scan(lengths), build_span)),
        )

    return F.flatten(
        _drop_nulls(
            F.transform(F.array(*map(extract_matches, patterns)), locate_matches)
        )
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, with longer spans first on ties."""
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], (-span["end"]).alias("back"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def drop_nested_spans(spans: Column, can_drop: Callable[[Column], Column]) -> Column:
    """Sort spans and drop those that are contained in an earlier span and satisfy ``can_drop``."""

    def keep_or_null(span: Column, max_prev_end: Column) -> Column:
        return F.when((span["end"] > max_prev_end) | ~can_drop(span), span)

    return bind(
        sort_spans(spans),
        lambda ordered: _drop_nulls(
            F.zip_with(
                ordered, exclusive_scan(ordered["end"], F.greatest), keep_or_null
            )
        ),
    )


def with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` extracts that range of the text.

    Spark's built-in ``substring`` scans from the start of the text on every call, so the text is first split into
    short pages.
    """

    def substring(pages: Column, start: Column, end: Column) -> Column:
        first = (start / _PAGE_CHARS).cast("int")
        last = (end / _PAGE_CHARS).cast("int")
        return F.array_join(F.slice(pages, first + 1, last - first + 1), "").substr(
            start % _PAGE_CHARS + 1, end - start
        )

    paged_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return bind(
        paged_text, lambda pages: body(lambda start, end: substring(pages, start, end))
    )


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with a placeholder. Overlapping spans are merged and use the first placeholder."""

    def rewrite(
        ordered: Column, substring: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(span: Column, max_prev_end: Column) -> Column:
            return F.when(
                span["start"] >= max_prev_end,
                F.concat(substring(max_prev_end, span["start"]), placeholder(span)),
            )

        segments = F.zip_with(
            ordered, exclusive_scan(ordered["end"], F.greatest), build_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            substring(F.array_max(ordered["end"]), F.length(text)),
        )

    return bind(
        sort_spans(spans),
        lambda ordered: F.when(
            F.size(ordered) > 0,
            with_substrings(text, lambda substring: rewrite(ordered, substring)),
        ).otherwise(text),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. The spans must have a ``kind`` field."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())
