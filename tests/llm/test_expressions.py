"""Test array and span expressions against pure-Python reference implementations."""

import random
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import functions as F

from gradecast.llm.expressions import (
    SPANS_TYPE,
    count_below,
    replace_spans,
    prefix_scan,
    sorted_contains,
    exclude_overlapping_spans,
)


def test_prefix_scan_and_binary_search_match_reference_across_array_sizes(spark):
    rng = random.Random(0)
    cases = [
        (rng.choices(range(40), k=size), rng.randrange(-1, 42))
        for size in range(70)
        for _ in range(3)
    ]
    values, key = F.col("values"), F.col("key")
    result_df = spark.createDataFrame(cases, "values array<int>, key int").select(
        prefix_scan(values),
        prefix_scan(values, F.greatest),
        count_below(F.sort_array(values), key),
        sorted_contains(F.sort_array(values), key),
    )
    assert result_df.collect() == [
        (
            list(accumulate(array)),
            list(accumulate(array, max)),
            bisect_left(sorted(array), target),
            target in array,
        )
        for array, target in cases
    ]


def reference_replace_spans(text: str, spans: list[tuple]) -> str:
    result, offset = "", 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= offset:
            result += f"{text[offset:start]}{kind}={text[start:end]};"
        offset = max(offset, end)
    return result + text[offset:]


def test_handles_nested_adjacent_and_overlapping_spans_in_unicode_text(spark):
    rng = random.Random(0)

    def make_random_spans() -> list[tuple]:
        starts = rng.choices(range(30), k=rng.randrange(7))
        return [
            (rng.choice("xy"), start, min(start + rng.randint(1, 6), 30))
            for start in starts
        ]

    cases = [
        (
            "".join(rng.choices("a é😀\0\ufeff\ufffe", k=30)),
            make_random_spans(),
            make_random_spans(),
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [*cases, ("", [], [])], f"text string, spans {SPANS_TYPE}, others {SPANS_TYPE}"
    )
    replaced = replace_spans(
        df.text,
        df.spans,
        lambda span, span_text: F.format_string("%s=%s;", span["kind"], span_text),
    )
    actual = df.select(
        "*", replaced, exclude_overlapping_spans(df.spans, df.others)
    ).collect()
    for text, spans, other_spans, result, non_overlapping in actual:
        assert result == reference_replace_spans(text, spans)
        assert non_overlapping == [
            a
            for a in spans
            if not any(a.start < b.end and b.start < a.end for b in other_spans)
        ]
