"""Column expressions for text, word arrays and spans.

A text may contain a span every few characters, so these expressions never append to an array, search linearly or rescan
the text once per span. Any of those would be quadratic in the text length.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets are zero-based and measured in code points. The end offset is exclusive.
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_POWERS_OF_TWO = [1 << power for power in range(30, -1, -1)]
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the prefix sums of an array of non-negative integers, or its running maxima when given ``greatest``."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    return let(
        values,
        lambda bound: F.aggregate(_binary_search_strides(bound), bound, apply_stride),
    )


def count_below(sorted_values: Column, key: Column) -> Column:
    """Count the elements less than ``key`` in an ascending array, using binary search.

    Both arguments are evaluated at every step.
    """

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) < key, count + stride
        ).otherwise(count)

    return F.aggregate(_binary_search_strides(sorted_values), F.lit(0), advance)


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    return let(
        value,
        lambda key: F.get(sorted_values, count_below(sorted_values, key)).eqNullSafe(
            key
        ),
    )


def _binary_search_strides(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    n_bits = F.length(F.bin(F.size(values)))
    return F.slice(F.lit(_POWERS_OF_TWO), -n_bits, n_bits)


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def find_match_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of ``pattern``.

    ``classify`` returns the kind of a match, or null to drop it. End offsets are prefix sums of the lengths of the
    matches and the gaps before them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_span)
        ).otherwise(empty_spans())

    def to_span(match: Column, end: Column) -> Column:
        return F.struct(
            classify(match).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    return F.filter(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans),
        lambda span: span["kind"].isNotNull(),
    )


def exclude_overlapping_spans(spans: Column, other_spans: Column) -> Column:
    """Return the spans that do not overlap any of ``other_spans``."""

    def filter_disjoint(span_index: Column) -> Column:
        def is_disjoint(span: Column) -> Column:
            return (
                _max_end_before(
                    span_index, count_below(span_index["starts"], span["end"])
                )
                <= span["start"]
            )

        return F.filter(spans, is_disjoint)

    return let(_build_span_index(other_spans), filter_disjoint)


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated 'kind:start:end' entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def span_placeholder(span: Column) -> Column:
    """Return a placeholder for the span's kind, such as '<EMAIL>'."""
    return F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column, Column], Column] = lambda span, _: span_placeholder(
        span
    ),
) -> Column:
    """Replace each span with ``replacement(span, span_text)``.

    Overlapping spans are merged and take the replacement of the first one.
    """

    def rebuild_text(utf32_text: Column, span_index: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = _max_end_before(span_index, i)
            start = span["start"]
            replaced = replacement(
                span, _utf32_substring(utf32_text, start, span["end"])
            )
            return F.when(
                start >= prev_end,
                F.concat_ws(
                    "", _utf32_substring(utf32_text, prev_end, start), replaced
                ),
            )

        suffix = _utf32_substring(
            utf32_text,
            _max_end_before(span_index, F.size(span_index["spans"])),
            F.shiftright(F.length(utf32_text), 2),
        )
        return F.concat(
            F.array_join(F.transform(span_index["spans"], build_segment), ""), suffix
        )

    def apply_replacements(span_index: Column) -> Column:
        new_text = let(
            F.encode(text, "UTF-32"),
            lambda utf32_text: rebuild_text(utf32_text, span_index),
        )
        return F.when(F.size(span_index["spans"]) > 0, new_text).otherwise(text)

    return let(_build_span_index(spans), apply_replacements)


def _build_span_index(spans: Column) -> Column:
    """Build a struct of the sorted ``spans``, their ``starts`` and the running maximum end offset (``reaches``).

    Spans are sorted by start offset, longest first on ties.
    """

    def to_index(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return F.struct(
            sorted_spans.alias("spans"),
            sorted_spans["start"].alias("starts"),
            max_ends.alias("reaches"),
        )

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(F.sort_array(keyed_spans)["span"], to_index)


def _max_end_before(span_index: Column, count: Column) -> Column:
    """Return the maximum end offset of the first ``count`` spans, or 0 if there are none."""
    return F.zeroifnull(F.get(span_index["reaches"], count - 1))


def _utf32_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which unlike UTF-8 allow random access.

    The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
    """
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM), utf32_text.substr(4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
