"""Equal-width binning and calendar-week truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BINS = 30


def bin_index(value: Column, low: Column, high: Column, n_bins: int = N_BINS) -> Column:
    """Return a finite value's 0-based bin index. The last bin includes ``high``; out-of-range values are clamped."""
    position = F.try_divide(value - low, high - low) * n_bins
    return F.greatest(F.lit(0.0), F.least(F.lit(n_bins - 1.0), position)).cast("int")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")
