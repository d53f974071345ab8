"""Per-group ridge models for a large number of groups with heavily skewed sizes.

Ordinary groups are shuffled as raw rows, which are smaller than their moments would be. Large groups are salted so
that many tasks compute partial moments, and only those partial aggregates are merged. In both cases a task streams
through its groups sequentially and never buffers a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradecast.functions.columns import column
from gradecast.functions.draws import TEST, TRAIN, is_in_split
from gradecast.operators.linear import (
    ZERO_TOLERANCE,
    RIDGE,
    Penalty,
    fit_linear,
    zero_out_rounding_noise,
)
from gradecast.operators.moments import (
    MOMENTS_DDL,
    GroupKey,
    Moments,
    merge_by_group,
    from_batches,
    from_tagged_rows,
    tag_rows,
    to_batches,
)
from gradecast.sources.storage import checkpoint
from gradecast.spec import FeatureSpec

LARGE_GROUP_ROWS = 50_000

_MAX_SALT_BUCKETS = 4096
_MAX_BROADCAST_GROUPS = 1_000_000
_RESULTS_PER_BATCH = 1000
_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "n_features": pa.int32(),
        "intercept": pa.float64(),
        "rmse_train": pa.float64(),
        "rmse_test": pa.float64(),
    }
)

_PartialMoments = Iterator[tuple[GroupKey, Moments]]


def fit_ridge_per_group(
    df: DataFrame,
    spec: FeatureSpec,
    group_col: str,
    penalty: Penalty = RIDGE,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Fit and evaluate a model per value of the integer column ``group_col``. ``df`` must have a ``side`` column.

    Returns (``group_col``, n_train, n_test, n_features, intercept, rmse_train, rmse_test) for each group with at least
    one training row. Rows with a null group are excluded.
    """
    tagged_df = tag_rows(
        df.where(column(group_col).isNotNull()),
        spec,
        [is_in_split(TRAIN), is_in_split(TEST)],
        column(group_col),
    )
    n_salt_buckets = F.least(
        F.ceil(F.count("*") / large_group_rows), F.lit(_MAX_SALT_BUCKETS)
    )
    large_groups_df = checkpoint(
        tagged_df.groupBy("key")
        .agg(n_salt_buckets.alias("n_shares"))
        .where(F.col("n_shares") > 1)
    )

    def fit_models(
        input_df: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], _PartialMoments]
    ) -> DataFrame:
        sorted_df = input_df.repartition("key").sortWithinPartitions("key")
        results_df = sorted_df.mapInArrow(
            partial(_fit_groups, read, spec, penalty), from_arrow_schema(_RESULT_SCHEMA)
        )
        return results_df.withColumnRenamed("key", group_col)

    from_rows = partial(from_tagged_rows, spec=spec)
    if not (n_large_groups := large_groups_df.count()):
        return fit_models(tagged_df, from_rows)
    large_groups_df = (
        F.broadcast(large_groups_df)
        if n_large_groups <= _MAX_BROADCAST_GROUPS
        else large_groups_df
    )
    salted_df = tagged_df.join(large_groups_df, "key").withColumn(
        "share", F.spark_partition_id() % F.col("n_shares")
    )
    repartitioned_df = salted_df.repartition("key", "share").sortWithinPartitions("key")
    partial_moments_df = repartitioned_df.mapInArrow(
        partial(_compute_partial_moments, spec), MOMENTS_DDL
    )
    return fit_models(
        tagged_df.join(large_groups_df, "key", "left_anti"), from_rows
    ).union(fit_models(partial_moments_df, from_batches))


def _compute_partial_moments(
    spec: FeatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, moments_by_split in _merge_moments_by_key(from_tagged_rows(batches, spec)):
        yield from to_batches(moments_by_split.items())


def _merge_moments_by_key(
    partials: _PartialMoments,
) -> Iterator[tuple[int, dict[GroupKey, Moments]]]:
    return (
        (key, merge_by_group(key_partials))
        for key, key_partials in groupby(partials, key=lambda item: item[0][0])
    )


def _fit_groups(
    read: Callable[[Iterator[pa.RecordBatch]], _PartialMoments],
    spec: FeatureSpec,
    penalty: Penalty,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for results in batched(
        _fit_and_evaluate(read(batches), spec, penalty), _RESULTS_PER_BATCH
    ):
        columns = [
            pa.array(values, from_pandas=True) for values in zip(*results, strict=True)
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _fit_and_evaluate(
    partials: _PartialMoments, spec: FeatureSpec, penalty: Penalty
) -> Iterator[tuple]:
    empty_moments = Moments.empty(spec)
    for key, moments_by_split in _merge_moments_by_key(partials):
        if (key, 0) in moments_by_split:
            train, test = moments_by_split[key, 0].laid_out(spec), moments_by_split.get(
                (key, 1), empty_moments
            )
            model = fit_linear(train, penalty, min_deviation=ZERO_TOLERANCE)
            rmses = (
                zero_out_rounding_noise(model.rmse(moments))
                for moments in (train, test)
            )
            yield key, train.n_rows, test.n_rows, len(
                train.slots
            ), model.intercept, *rmses
