"""Ranking, as-of lookups and top-k queries that avoid moving a whole table, or all rows of a key, to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradecast.operators.reshape import melt
from gradecast.sources.storage import checkpoint, materialize_as_parquet

_CANDIDATES_PER_RANK = 10


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], path: str | None = None
) -> DataFrame:
    """Range-partition into roughly equal partitions and add the partition ID as ``_slice``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same boundaries.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    return (
        materialize_as_parquet(partitioned_df, path)
        if path
        else checkpoint(partitioned_df)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based row number per ``within`` group. Requires a total ordering and non-null group keys.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    """
    partitioned_df = _assign_range_partitions(df, [*within, *order_by])
    keys = [*within, "_slice"]
    preceding = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(preceding).alias("_offset"))
    )
    row_number = F.zeroifnull("_offset") + F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, keys)
        .withColumn(output_col, row_number)
        .drop("_slice", "_offset")
    )


def compute_exact_deciles(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[int, float]]:
    """Return the distinct (column position, decile value) pairs. The columns must contain only finite values.

    Decile k, from 1 to 9, is the ceil(n * k / 10)-th smallest value. Rows are first counted by value, then ranked by a
    cumulative count within each range partition, offset by the totals of the preceding partitions.
    """
    counts_df = melt(df, columns, "double").groupBy("position", "value").count()
    partitioned_df = _assign_range_partitions(counts_df, ["position", "value"])
    keys = ["position", "_slice"]
    column_window = Window.partitionBy("position")
    offset = F.sum("count").over(column_window.orderBy("_slice")) - F.col("count")
    sizes_df = partitioned_df.groupBy(*keys).agg(F.sum("count").alias("count"))
    offsets_df = sizes_df.select(
        *keys, offset.alias("offset"), F.sum("count").over(column_window).alias("n")
    )
    last_rank = F.col("offset") + F.sum("count").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    is_decile = "exists(sequence(1, 9), k -> 10 * (last_rank - count) < n * k AND n * k <= 10 * last_rank)"
    deciles_df = (
        partitioned_df.join(offsets_df, keys)
        .withColumn("last_rank", last_rank)
        .filter(is_decile)
    )
    return sorted(map(tuple, deciles_df.select("position", "value").collect()))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    path: str | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value per key. ``keys`` must be non-null.

    On a union of two tables, this acts as an as-of join without generating row pairs. A skewed key spans several
    range partitions, each carrying only its last value forward to the next. The sorted rows are materialized at
    ``path``, or checkpointed if no path is given.
    """
    sort_cols = [*keys, *order_by]
    partitioned_df = _assign_range_partitions(df, sort_cols, path)
    non_null_record = F.when(
        F.col(column).isNotNull(),
        F.struct(F.struct(*keys).alias("key"), *order_by, column),
    )
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.max(non_null_record).alias("_last"))
        .select("_slice", F.max("_last").over(preceding).alias("_handed"))
    )
    fill_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = F.coalesce(
        F.last(column, ignorenulls=True).over(fill_window),
        F.when(F.col("_handed.key") == F.struct(*keys), F.col("_handed")[column]),
    )
    # The broadcast side has one row per shuffle partition.
    return (
        partitioned_df.join(F.broadcast(carry_df), "_slice")
        .withColumn(column, filled)
        .drop("_slice", "_handed")
    )


def get_top_k_distinct(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` distinct rows under a total ordering, with their one-based rank in ``place``.

    A small candidate set, collected without a shuffle, is almost always enough. The full input is deduplicated only
    if the candidates contain too many duplicates.
    """
    max_candidates = k * _CANDIDATES_PER_RANK
    candidates = df.orderBy(*order_by).limit(max_candidates).toArrow()
    if (
        len(candidates) < max_candidates
        or len(candidates.group_by(candidates.column_names).aggregate([])) >= k
    ):
        df = df.sparkSession.createDataFrame(candidates, df.schema)
    top_k_df = df.distinct().orderBy(*order_by).limit(k)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
