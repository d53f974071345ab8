"""Column reference helpers, and array literals for looking up fitted values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradecast.functions import sql


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(sql.quote_identifier(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def columns_to_array(names: Iterable[str], data_type: str) -> Column:
    """Combine the named columns into an array of the given element type."""
    return _array_literal((sql.cast(name, data_type) for name in names), data_type)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array<double> literal, replacing NaN with null."""
    return _array_literal(map(sql.double, values), "double")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array<string> literal."""
    return _array_literal(map(sql.text, values), "string")


def _array_literal(items: Iterable[str], data_type: str) -> Column:
    return F.expr(f"CAST({sql.array(items)} AS ARRAY<{data_type}>)")
