"""Equal-width histograms, binned means, and distribution drift between two tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.bins import N_BINS, bin_index
from gradecast.functions.columns import column, double_array_literal, alias_columns
from gradecast.operators.reshape import (
    lookup_by_column_position,
    column_name,
    melt,
    melt_numeric_columns,
)
from gradecast.sources.frames import create_local_dataframe


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins spanning each column's (low, high) bounds in ``ranges``."""

    ranges: Mapping[str, tuple[float, float]]
    count: int = N_BINS

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], n_bins: int = N_BINS) -> Bins:
        """Fit bins between each column's minimum and maximum finite values.

        Columns with no finite values are skipped. A constant column gets a range of width 1 centred on its value.
        """
        bounds_df = (
            melt_numeric_columns(df, columns)
            .groupBy("position")
            .agg(F.min("value"), F.max("value"))
        )
        ranges = {
            columns[position]: (low, high) if low < high else (low - 0.5, high + 0.5)
            for position, low, high in sorted(bounds_df.collect())
            if low is not None
        }
        return cls(ranges, n_bins)

    def assign(
        self, df: DataFrame, keep: Sequence[Column | str] = (), outer_bins: bool = False
    ) -> DataFrame:
        """Return (``keep``..., position, value, bin) per finite value; ``position`` indexes the columns in ``ranges``.

        Out-of-range values are clamped to the nearest bin, or assigned to bins -1 and ``count`` with ``outer_bins``.
        """
        value = F.col("value")
        low = lookup_by_column_position(
            double_array_literal(low for low, _ in self.ranges.values())
        )
        high = lookup_by_column_position(
            double_array_literal(high for _, high in self.ranges.values())
        )
        index = bin_index(value, low, high, self.count)
        if outer_bins:
            index = (
                F.when(value < low, -1).when(value > high, self.count).otherwise(index)
            )
        return (
            melt_numeric_columns(df, self.ranges, keep)
            .filter(value.isNotNull())
            .withColumn("bin", index)
        )

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return (position, bin, bin_low, bin_high) for every bin."""
        records = [
            (
                position,
                index,
                *(
                    low + edge * (high - low) / self.count
                    for edge in (index, index + 1)
                ),
            )
            for position, (low, high) in enumerate(self.ranges.values())
            for index in range(self.count)
        ]
        return create_local_dataframe(
            spark, records, "position int, bin int, bin_low double, bin_high double"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the bins to a DataFrame that ``from_frame`` can read back."""
        records = [
            (position, name, *bounds, self.count)
            for position, (name, bounds) in enumerate(self.ranges.items())
        ]
        return create_local_dataframe(
            spark,
            records,
            "position int, column_name string, low double, high double, n_bins int",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Bins:
        records = sorted(df.collect())
        ranges = {record.column_name: (record.low, record.high) for record in records}
        return cls(ranges, records[0].n_bins if records else N_BINS)


def compute_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Return (column_name, bin, bin_low, bin_high, n_rows) for each column's finite values, including empty bins."""
    bins = Bins.fit(df, columns, n_bins)
    counts_df = bins.assign(df).groupBy("position", "bin").count()
    # Safe to broadcast: at most one row per column and bin.
    histogram_df = bins.edges(df.sparkSession).join(
        F.broadcast(counts_df), ["position", "bin"], "left"
    )
    return histogram_df.select(
        column_name(bins.ranges),
        "bin",
        "bin_low",
        "bin_high",
        F.zeroifnull("count").alias("n_rows"),
    )


def compute_binned_response(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute the label's mean and standard deviation in every non-empty bin of each feature."""
    bins = Bins.fit(df, feature_cols, n_bins)
    statistics = {
        "n_rows": F.count("*"),
        "mean_value": F.avg("value"),
        f"mean_{label_col}": F.avg("label"),
        f"std_{label_col}": F.stddev_samp("label"),
    }
    bin_stats_df = (
        bins.assign(df, keep=[column(label_col).alias("label")])
        .groupBy("position", "bin")
        .agg(*alias_columns(statistics))
    )
    return bin_stats_df.select(
        column_name(bins.ranges).alias("feature_name"), "bin", *map(column, statistics)
    )


def compute_drift(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute the total variation distance between two tables for each column.

    Returns (column_name, n_baseline, n_recent, distance). Categorical columns are compared by value, including null.
    Numeric columns are compared by assigning their finite values to the baseline's bins. The distance is 0 for
    identical distributions, 1 for disjoint ones, and null if either side has no values.
    """
    counts_df = _count_by_group(baseline_df, recent_df, categorical_cols, numeric_cols)
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("in_baseline").alias("n_baseline"), F.sum("in_recent").alias("n_recent")
    )
    abs_diff = F.abs(
        F.try_divide("in_baseline", "n_baseline")
        - F.try_divide("in_recent", "n_recent")
    )
    # Safe to broadcast: one row per column.
    joined_df = counts_df.join(F.broadcast(totals_df), "column_name")
    return joined_df.groupBy("column_name", "n_baseline", "n_recent").agg(
        (F.sum(abs_diff) / 2).alias("distance")
    )


def _count_by_group(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return (column_name, in_baseline, in_recent) per category value and per bin, plus a zero-count row per column."""
    # A column with no finite baseline values has no range; use a placeholder so its recent values are still counted.
    bins = Bins(
        {
            **dict.fromkeys(numeric_cols, (0.0, 1.0)),
            **Bins.fit(baseline_df, numeric_cols).ranges,
        }
    )
    columns = [column(name) for name in (*categorical_cols, *numeric_cols)]
    combined_df = baseline_df.select(*columns, F.lit(False).alias("is_recent")).union(
        recent_df.select(*columns, F.lit(True))
    )
    counts = {
        "in_baseline": F.count_if(~F.col("is_recent")),
        "in_recent": F.count_if("is_recent"),
    }
    value_counts_df = (
        melt(combined_df, categorical_cols, "string", keep=["is_recent"])
        .groupBy("position", "value")
        .agg(*alias_columns(counts))
    )
    bin_counts_df = (
        bins.assign(combined_df, keep=["is_recent"])
        .groupBy("position", "bin")
        .agg(*alias_columns(counts))
    )
    zero_counts = [(name, 0, 0) for name in (*categorical_cols, *numeric_cols)]
    return (
        create_local_dataframe(
            baseline_df.sparkSession,
            zero_counts,
            "column_name string, in_baseline bigint, in_recent bigint",
        )
        .union(value_counts_df.select(column_name(categorical_cols), *counts))
        .union(bin_counts_df.select(column_name(numeric_cols), *counts))
    )
