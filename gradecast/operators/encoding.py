"""Indexing and one-hot encoding of categorical columns. Strings match exactly, and the empty string is a valid value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions import sql
from gradecast.functions.columns import column, string_array_literal
from gradecast.operators.ordering import with_row_number
from gradecast.operators.reshape import column_name, melt, append_null_row
from gradecast.spec import Slot


class Vocabulary(NamedTuple):
    """The indicator slots learned from ``n_rows`` rows."""

    slots: tuple[Slot, ...]
    n_rows: int


def count_category_values(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return value counts (column_name, category_value, n_rows) in one pass, always with a null row per column."""
    padded_df = append_null_row(
        df.select(*map(column, categorical_cols), F.lit(True).alias("_counted"))
    )
    return (
        melt(padded_df, categorical_cols, "string", keep=["_counted"])
        .groupBy("position", F.col("value").alias("category_value"))
        .agg(F.count("_counted").alias("n_rows"))
        .select(column_name(categorical_cols), "category_value", "n_rows")
    )


def index_categories(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending frequency, then by code point, with no cardinality limit.

    The last index has a null value and is reserved for nulls and unseen values.
    """
    order_by = [F.isnull("category_value"), F.desc("n_rows"), F.col("category_value")]
    ranked_df = with_row_number(
        count_category_values(df, categorical_cols),
        order_by,
        "place",
        within=["column_name"],
    )
    index = (F.col("place") - 1).cast("int")
    return ranked_df.select(
        "column_name", index.alias("value_index"), "category_value", "n_rows"
    )


def order_slots_by_frequency(
    counts: Mapping[Slot, float], categorical_cols: Sequence[str]
) -> tuple[Slot, ...]:
    """Return the observed indicator slots, sorted by column and then in ``index_categories`` order."""
    observed = (
        slot for slot, count in counts.items() if slot.is_indicator and count > 0
    )
    return tuple(
        sorted(
            observed,
            key=lambda slot: (
                categorical_cols.index(slot.column),
                -counts[slot],
                slot.value,
            ),
        )
    )


def fit_vocabulary(df: DataFrame, categorical_cols: Sequence[str]) -> Vocabulary:
    """Learn the indicator slots from ``df``, for jobs that need no other statistics."""
    if not categorical_cols:
        return Vocabulary((), df.count())
    counts = {
        Slot(name, value): n_rows
        for name, value, n_rows in count_category_values(df, categorical_cols).collect()
    }
    return Vocabulary(
        order_slots_by_frequency(counts, categorical_cols),
        sum(counts.values()) // len(categorical_cols),
    )


def get_category_values(slots: Sequence[Slot], col_name: str) -> list[str]:
    """Return the column's values that have an indicator slot, in slot order."""
    return [
        slot.value for slot in slots if slot.column == col_name and slot.is_indicator
    ]


def value_index(slots: Sequence[Slot], col_name: str) -> Column:
    """Return the zero-based index of a row's category value. Null and unseen values map to one past the last index."""
    values = get_category_values(slots, col_name)
    position = F.array_position(string_array_literal(values), column(col_name))
    return F.when(position > 0, position - 1).otherwise(len(values)).cast("int")


def slot_positions(slots: Sequence[Slot], categorical_cols: Sequence[str]) -> Column:
    """Return the position in ``slots`` of each column's active indicator, or null for null and unseen values."""

    def slot_position(col_name: str) -> Column:
        positions = (
            str(index)
            for index, slot in enumerate(slots)
            if slot.column == col_name and slot.is_indicator
        )
        return F.get(
            F.expr(sql.array(positions)).cast("array<int>"),
            value_index(slots, col_name),
        )

    return F.array(*map(slot_position, categorical_cols)).cast("array<int>")


def one_hot(slots: Sequence[Slot], col_name: str) -> Column:
    """Return an array with 1.0 at the row's ``value_index``, or all zeros for null and unseen values."""
    known_values = string_array_literal(get_category_values(slots, col_name))
    return F.transform(
        known_values, lambda value: value.eqNullSafe(column(col_name)).cast("double")
    )


def count_unseen(slots: Sequence[Slot], categorical_cols: Sequence[str]) -> Column:
    """Count a row's non-null categorical values that are not in ``slots``."""
    known_flags = (
        F.array_contains(
            string_array_literal(get_category_values(slots, col_name)), column(col_name)
        )
        for col_name in categorical_cols
    )
    return sum(
        (F.when(~is_known, 1).otherwise(0) for is_known in known_flags), F.lit(0)
    )
