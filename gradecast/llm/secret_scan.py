"""Find passwords, keys and tokens in documents, with all rules compiled into one automaton."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.automaton import SEPARATOR, Scanner
from gradecast.llm.batches import map_text_slices, to_byte_buffer
from gradecast.llm.corpus import valid_utf8_text
from gradecast.llm.expressions import SPANS_TYPE, replace_spans

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretRule(NamedTuple):
    """A detection rule. A match is dropped if its ``secret`` part (all of it by default) is under ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 1
    secret: Callable[[bytes], bytes] = bytes


def _extract_assigned_value(match: bytes) -> bytes:
    return match.replace(b":", b"=").partition(b"=")[2].lstrip(b" \"'")


# Provider-agnostic secrets, and cloud access key ids.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        6,
        _extract_assigned_value,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+!$*~-]+@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``, an array of spans ordered by start and rule, and ``redacted_text`` with those spans replaced.

    Each rule yields its leftmost-longest, non-overlapping matches; different rules may overlap. An empty text has no
    matches. Rows are scanned independently without a shuffle, so null ids and duplicate rows need no special handling.
    """
    find_spans = partial(
        _find_secret_spans, Scanner([rule.pattern for rule in rules]), rules
    )

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return map_text_slices(find_spans, texts)

    scanned = docs.withColumn("secrets", scan(valid_utf8_text()))
    return scanned.withColumn(
        "redacted_text", replace_spans(valid_utf8_text(), F.col("secrets"))
    )


def _find_secret_spans(
    scanner: Scanner, rules: Sequence[SecretRule], texts: pa.Array
) -> pa.Array:
    buffer, offsets = to_byte_buffer(texts)
    data = np.insert(buffer, offsets[1:], SEPARATOR)
    text_starts = offsets[:-1] + np.arange(len(texts))
    matches = sorted(
        (start, rule_index, end)
        for start, end, rule_index in scanner.matches(data)
        if len(rules[rule_index].secret(data[start:end].tobytes()))
        >= rules[rule_index].min_length
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for start, rule_index, end in matches:
        row = text_starts.searchsorted(start, "right") - 1
        byte_offsets = np.array([text_starts[row], start, end])
        row_start, char_start, char_end = (
            byte_offsets - continuation_bytes.searchsorted(byte_offsets)
        ).tolist()
        spans[row].append(
            (rules[rule_index].kind, char_start - row_start, char_end - row_start)
        )
    return pa.array(spans, _ARROW_SPANS_TYPE)
