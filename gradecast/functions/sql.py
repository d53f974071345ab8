"""Safely render identifiers and literals as SQL.

Every Column operation is a round trip to the JVM, so the few expressions with one term per feature are built as SQL
strings and parsed in a single call.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ ,./()-]*")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cast(name: str, data_type: str = "double") -> str:
    """Return SQL that casts the named column to the given type."""
    return f"CAST({quote_identifier(name)} AS {data_type})"


def text(value: str) -> str:
    """Render a string literal. Anything but safe ASCII is hex-encoded as UTF-8 to bypass escapes and ${variables}."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float) -> str:
    """Render a full-precision double literal. NaN, which NumPy uses for undefined statistics, becomes null."""
    if math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    if math.isinf(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{float(value)!r}D"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
