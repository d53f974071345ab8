"""Row-wise arithmetic and validity checks for numeric columns."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gradecast.functions import sql
from gradecast.functions.columns import column


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(value.cast("double")) < math.inf


def all_finite(df: DataFrame, names: Sequence[str]) -> Column:
    """Return true where all the named columns of ``df`` are finite, otherwise false or null."""
    return F.expr(" AND ".join(_is_finite_sql(df, name) for name in names) or "true")


def first_non_finite(df: DataFrame, names: Sequence[str]) -> Column:
    """Return the name of the first listed column that is null, NaN or infinite, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN ({_is_finite_sql(df, name)}) IS NOT TRUE THEN {sql.text(name)}"
        for name in names
    )
    return F.expr(f"CASE {when_clauses} END")


def _is_finite_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, IntegralType):
        return f"{sql.quote_identifier(name)} IS NOT NULL"
    return f"abs({sql.cast(name)}) < {sql.double(math.inf)}"


def _as_column(col: str | Column) -> Column:
    return column(col) if isinstance(col, str) else col


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Return the row-wise mean of the columns, summed in the given order, or null if any value is null."""
    return reduce(operator.add, (_as_column(col).cast("double") for col in cols)) / len(
        cols
    )


def mean_to_column_ratio(cols: Sequence[str | Column], divisor: str | Column) -> Column:
    """Divide the row-wise mean of the columns by ``divisor``. Return null where the divisor is zero."""
    return F.try_divide(row_mean(cols), _as_column(divisor))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
