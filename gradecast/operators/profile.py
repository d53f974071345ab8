"""Column profiling. Each profile scans the table once and returns per-column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import column, alias_columns, string_array_literal
from gradecast.operators.reshape import (
    lookup_by_column_position,
    column_name,
    melt_numeric_columns,
    append_null_row,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _count_non_nulls(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each column's non-null count as (position, n_filled), along with the table-level ``extra_aggs``."""
    counts = F.array(*(F.count(column(name)) for name in df.columns))
    totals_df = df.agg(counts.alias("counts"), *alias_columns(extra_aggs))
    return totals_df.select(
        F.posexplode_outer("counts").alias("position", "n_filled"), *extra_aggs
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, along with the total row count."""
    return _count_non_nulls(df, total_rows=F.count("*")).select(
        column_name(df.columns),
        lookup_by_column_position(
            string_array_literal(data_type for _, data_type in df.dtypes)
        ).alias("data_type"),
        (F.col("total_rows") - F.col("n_filled")).alias("null_count"),
        "total_rows",
    )


def estimate_cardinality(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact below that size and has a standard error
    of 0.8% above it with the default setting. Row order and duplicates do not affect the estimate.
    """

    def estimate_distinct(value: Column) -> Column:
        # Hash first to support all data types, as well as empty strings, which the sketch would skip.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, sketch_bits))

    counts_df = _count_non_nulls(
        df, estimates=F.array(*(estimate_distinct(column(name)) for name in df.columns))
    )
    return counts_df.select(
        column_name(df.columns),
        "n_filled",
        lookup_by_column_position(F.col("estimates")).alias("n_distinct"),
    )


def _aggregate_numeric_columns(
    df: DataFrame, columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return (column_name, ``aggs``...), where each expression aggregates ``value`` over the column's finite values."""
    melted_df = melt_numeric_columns(append_null_row(df), columns)
    return (
        melted_df.groupBy("position")
        .agg(*alias_columns(aggs))
        .select(column_name(columns), *aggs)
    )


def compute_summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max, skewness and kurtosis of each column's finite values."""
    has_variance = F.min("value") < F.max("value")
    return _aggregate_numeric_columns(
        df,
        columns,
        n_values=F.count("value"),
        mean_value=F.avg("value"),
        std_dev=F.stddev_samp("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
        skew=F.when(has_variance, F.skewness("value")),
        excess_kurtosis=F.when(has_variance, F.kurtosis("value")),
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Return approximate quantiles, with one row per column and percentile.

    Each estimate is one of the column's n finite values and has a rank error of at most n / ``accuracy``.
    """
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _aggregate_numeric_columns(
            df, columns, n_values=F.count("value"), estimates=estimates
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("pct_no", "pct"))
        .select(
            "column_name",
            "pct",
            "n_values",
            F.col("estimates")[F.col("pct_no")].alias("estimate"),
        )
    )
