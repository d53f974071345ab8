"""Gaussian kernel density estimation (KDE) on a regular grid, using Scott's rule for the bandwidth.

Evaluating every row's kernel at every grid point would cost rows x points. Instead, rows are first binned into cells
much narrower than the kernel. Each cell is represented by its centroid and contributes only to the grid points within
the kernel's cutoff radius. Only cells are shuffled, and the error is a fraction of a percent of the exact peak density.
Offsets are measured in bandwidths (kernel standard deviations) from the first grid point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import column, alias_columns
from gradecast.functions.numeric import all_finite
from gradecast.operators.reshape import column_name, melt_numeric_columns
from gradecast.sources.frames import create_local_dataframe

N_POINTS = 200
UNSHADED_FRACTION = 0.05

_SURFACE_MARGIN = 3.0
_SINGULARITY_TOLERANCE = 1e-12


class _Axis(NamedTuple):
    """An evenly spaced grid axis and the kernel bandwidth along it."""

    start: float
    spacing: float
    bandwidth: float

    @classmethod
    def covering(
        cls, stats: Row, dimensions: int, margin: float, n_points: int
    ) -> _Axis:
        bandwidth = stats.deviation * stats.n ** (-1 / (dimensions + 4))
        start = stats.low - margin * bandwidth
        end = stats.high + margin * bandwidth
        return cls(start, (end - start) / (n_points - 1), bandwidth)

    @property
    def step(self) -> float:
        """The grid spacing in bandwidths."""
        return self.spacing / self.bandwidth

    def offset(self, value: Column) -> Column:
        return (value - self.start) / self.bandwidth

    def value_at(self, index: Column) -> Column:
        return index * self.spacing + self.start


def _cell_width_and_radius(step: float) -> tuple[float, float]:
    """Return the cell width and kernel cutoff radius for a grid step.

    A row can lie half a step from the nearest grid point. The further into the kernel's tail that is, the narrower the
    cells and the larger the radius must be. Both vary smoothly with the step, capped where the tail is negligible.
    """
    tail = min(step / 2, 8.0)
    return 1 / (8 * max(tail, 1.0)), math.hypot(5.0, tail)


def _summary_stats(col_name: str) -> Column:
    statistics = {
        "n": F.count(col_name),
        "low": F.min(col_name),
        "high": F.max(col_name),
        "deviation": F.stddev_samp(col_name),
    }
    return F.struct(*alias_columns(statistics))


def _apply_kernel(
    cells_df: DataFrame,
    step: Column | float,
    radius: Column | float,
    n_points: int,
    index_col: str,
) -> DataFrame:
    """Explode each cell to the grid points within ``radius`` of its ``centre``, scaling ``weight`` by the kernel."""
    centre = F.col("centre")
    first = F.greatest(F.lit(0), F.ceil((centre - radius) / step))
    last = F.least(F.lit(n_points - 1), F.floor((centre + radius) / step))
    grid_index = F.explode(
        F.when(first <= last, F.sequence(first, last).cast("array<int>"))
    )
    kernel = F.exp(-0.5 * (F.col(index_col) * step - centre) ** 2)
    return cells_df.withColumn(index_col, grid_index).withColumn(
        "weight", F.col("weight") * kernel
    )


def estimate_density_curves(
    df: DataFrame, columns: Sequence[str], n_points: int = N_POINTS
) -> DataFrame:
    """Estimate each column's density between its minimum and maximum finite values.

    Returns (column_name, point_no, x, bandwidth, density). Columns with fewer than two distinct values are skipped.
    All columns are processed together in two passes over the data.
    """
    values_df = melt_numeric_columns(df, columns).filter(F.isnotnull("value"))
    # Safe to broadcast: the axes have one row per column, and the weights one per column and grid point.
    axes_df = _build_curve_axes(values_df, n_points)
    offset = (F.col("value") - F.col("start")) / F.col("bandwidth")
    cells_df = (
        values_df.join(F.broadcast(axes_df), "position")
        .groupBy("position", F.floor(offset / F.col("width")))
        .agg(F.count("*").alias("weight"), F.avg(offset).alias("centre"))
    )
    contributions_df = _apply_kernel(
        cells_df.join(F.broadcast(axes_df), "position"),
        F.col("step"),
        F.col("reach"),
        n_points,
        "point_no",
    )
    weights_df = contributions_df.groupBy("position", "point_no").agg(
        F.sum("weight").alias("weight")
    )
    grid_df = axes_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    return grid_df.join(
        F.broadcast(weights_df), ["position", "point_no"], "left"
    ).select(
        column_name(columns),
        "point_no",
        (F.col("start") + F.col("point_no") * F.col("spacing")).alias("x"),
        "bandwidth",
        (
            F.zeroifnull("weight")
            / (F.col("n") * F.col("bandwidth") * math.sqrt(math.tau))
        ).alias("density"),
    )


def _build_curve_axes(values_df: DataFrame, n_points: int) -> DataFrame:
    """Compute the grid, kernel and cell parameters for each melted column with at least two distinct values."""
    records = []
    for position, stats in (
        values_df.groupBy("position").agg(_summary_stats("value")).collect()
    ):
        if stats.low < stats.high:
            axis = _Axis.covering(stats, dimensions=1, margin=0.0, n_points=n_points)
            records.append(
                (
                    position,
                    stats.n,
                    *axis,
                    axis.step,
                    *_cell_width_and_radius(axis.step),
                )
            )
    return create_local_dataframe(
        values_df.sparkSession,
        sorted(records),
        "position int, n bigint, start double, spacing double, bandwidth double, step double, "
        "width double, reach double",
    )


def estimate_density_surface(
    df: DataFrame, x_col: str, y_col: str, n_points: int = N_POINTS
) -> DataFrame:
    """Estimate the joint density of two columns on a grid extending three bandwidths beyond their ranges.

    Returns (ix, iy, x, y, density, shaded, y_low, y_high). ``shaded`` is false for the lowest-density points that make
    up 5% of the total mass; y_low and y_high are the min and max of y. The result is empty if the points are collinear.
    """
    spark = df.sparkSession
    points_df = df.filter(all_finite(df, [x_col, y_col])).select(
        column(x_col).cast("double"), column(y_col).cast("double")
    )
    points_df = points_df.toDF("x", "y")
    [(x_stats, y_stats, covariance)] = points_df.agg(
        _summary_stats("x"), _summary_stats("y"), F.covar_samp("x", "y")
    ).collect()
    both_vary = (
        x_stats.n > 2 and x_stats.low < x_stats.high and y_stats.low < y_stats.high
    )
    correlation = (
        covariance / (x_stats.deviation * y_stats.deviation) if both_vary else 1.0
    )
    if 1 - correlation**2 < _SINGULARITY_TOLERANCE:
        schema = "ix int, iy int, x double, y double, density double, shaded boolean, y_low double, y_high double"
        return create_local_dataframe(spark, [], schema)

    x_axis, y_axis = (
        _Axis.covering(stats, 2, _SURFACE_MARGIN, n_points)
        for stats in (x_stats, y_stats)
    )
    weights_df = _compute_surface_weights(
        points_df, x_axis, y_axis, correlation, n_points
    )
    norm_factor = (
        x_stats.n
        * math.tau
        * x_axis.bandwidth
        * y_axis.bandwidth
        * math.sqrt(1 - correlation**2)
    )
    flat_index = F.col("id").cast("int")
    grid_df = (
        spark.range(n_points**2)
        .select((flat_index / n_points).cast("int"), flat_index % n_points)
        .toDF("ix", "iy")
    )
    # The grid has a fixed size, so the broadcast and the unpartitioned windows are safe.
    surface_df = grid_df.join(F.broadcast(weights_df), ["ix", "iy"], "left").select(
        "ix",
        "iy",
        x_axis.value_at(F.col("ix")).alias("x"),
        y_axis.value_at(F.col("iy")).alias("y"),
        (F.zeroifnull("weight") / norm_factor).alias("density"),
    )
    cumulative_density = F.sum("density").over(Window.orderBy("density"))
    is_shaded = cumulative_density > UNSHADED_FRACTION * F.sum("density").over(
        Window.partitionBy()
    )
    return surface_df.withColumns(
        {
            "shaded": is_shaded,
            "y_low": F.lit(y_stats.low),
            "y_high": F.lit(y_stats.high),
        }
    )


def _compute_surface_weights(
    points_df: DataFrame,
    x_axis: _Axis,
    y_axis: _Axis,
    correlation: float,
    n_points: int,
) -> DataFrame:
    """Sum the kernel weights at each grid point within the cutoff radius of any cell.

    With u along x and v the residual of y given x, the correlated kernel separates into two 1D kernels. Applying one
    along u, re-aggregating, then applying the other along v avoids evaluating a 2D neighbourhood for every cell.
    """
    residual_std = math.sqrt(1 - correlation**2)
    u_step = x_axis.step
    v_step = y_axis.step / residual_std
    shear = correlation / residual_std
    (u_width, u_radius), (v_width, v_radius) = map(
        _cell_width_and_radius, (u_step, v_step)
    )
    u = x_axis.offset(F.col("x"))
    v = y_axis.offset(F.col("y")) / residual_std - u * shear
    cells_df = points_df.groupBy(
        F.floor(u / u_width), F.floor(v / v_width).alias("v_cell")
    ).agg(F.count("*").alias("weight"), F.avg(u).alias("centre"), F.avg(v).alias("v"))
    mean_v = F.sum(F.col("weight") * F.col("v")) / F.sum("weight")
    u_smoothed_df = (
        _apply_kernel(cells_df, u_step, u_radius, n_points, "ix")
        .groupBy("ix", "v_cell")
        .agg(
            (mean_v + F.col("ix") * (shear * u_step)).alias("centre"),
            F.sum("weight").alias("weight"),
        )
    )
    return (
        _apply_kernel(u_smoothed_df, v_step, v_radius, n_points, "iy")
        .groupBy("ix", "iy")
        .agg(F.sum("weight").alias("weight"))
    )
