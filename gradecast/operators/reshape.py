"""Helpers for unpivoting DataFrames from wide to long format.

In long format, one short expression handles all columns. Repeating it per column would make Spark generate a method
too large for the JIT compiler. Rows are exploded within the scan task, so a downstream aggregation shuffles only its
partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import columns_to_array, string_array_literal
from gradecast.functions.numeric import is_finite


def melt(
    df: DataFrame,
    columns: Iterable[str],
    data_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into (``keep``..., position, value) rows, where ``position`` indexes ``columns`` from 0."""
    return df.select(
        *keep,
        F.posexplode(columns_to_array(columns, data_type)).alias("position", "value"),
    )


def melt_numeric_columns(
    df: DataFrame, columns: Iterable[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``columns`` as doubles with ``melt``, replacing non-finite values with null."""
    value = F.col("value")
    return melt(df, columns, "double", keep).withColumn(
        "value", F.when(is_finite(value), value)
    )


def lookup_by_column_position(lookup_array: Column) -> Column:
    """Return the element at each melted row's ``position`` from an array with one entry per source column."""
    return lookup_array[F.col("position")]


def column_name(columns: Iterable[str]) -> Column:
    """Map each melted row's ``position`` to its source column name, aliased as ``column_name``."""
    return lookup_by_column_position(string_array_literal(columns)).alias("column_name")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so every melted column has a group even for empty input. Aggregates ignore the nulls."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
