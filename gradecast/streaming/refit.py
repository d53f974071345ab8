"""Incrementally refit the ridge model as labelled records arrive.

The state holds the cumulative moments, a few kilobytes regardless of record count. Each batch's moments are merged in,
including new category values, so each record is read only once and the model matches a fit on the full dataset.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradecast.operators.linear import MODEL_DDL, build_coefficient_report, fit_linear
from gradecast.operators.moments import (
    MOMENTS_DDL,
    from_batches,
    merge_moments,
    compute_moments,
    to_batches,
)
from gradecast.plans.cohort import usable
from gradecast.sources.tables import FEATURES
from gradecast.sources.versions import VersionedTable
from gradecast.streaming.runtime import StreamJob


def get_model_path(job: StreamJob) -> str:
    """Return the path where the current model is published, in the format that the scoring jobs load."""
    return job.path("model")


def _get_model_table(job: StreamJob) -> VersionedTable:
    return VersionedTable(
        job.spark, get_model_path(job), f"{MODEL_DDL}, n_train bigint"
    )


def start_ridge_refit(job: StreamJob, students_df: DataFrame) -> StreamingQuery:
    """After every batch, publish a ridge model fitted on all usable records so far."""
    state = VersionedTable(job.spark, job.path("moments"), MOMENTS_DDL)
    return job.start(
        usable(students_df).writeStream.foreachBatch(
            partial(_process_batch, state, _get_model_table(job))
        )
    )


def current_coefficients(job: StreamJob) -> DataFrame:
    """Return (feature_name, coefficient, n_train) for the published model."""
    return build_coefficient_report(_get_model_table(job).read())


def _process_batch(
    state: VersionedTable, model: VersionedTable, records: DataFrame, batch_id: int
) -> None:
    """Merge a batch's moments and refit. The moments are committed last, with the batch ID, so replays are idempotent."""
    stored_moments = dict(from_batches(state.read().toArrow().to_batches()))
    if any(last_batch_id >= batch_id for last_batch_id, _ in stored_moments):
        return
    train_moments = merge_moments(
        [*stored_moments.values(), compute_moments(records, FEATURES)], FEATURES
    )
    coefficients_df = fit_linear(train_moments).to_frame(model.spark)
    model.replace(
        coefficients_df.withColumn(
            "n_train", F.lit(train_moments.n_rows).cast("bigint")
        ).coalesce(1)
    )
    moments_table = pa.Table.from_batches(to_batches([((batch_id, 0), train_moments)]))
    state.replace(state.spark.createDataFrame(moments_table).coalesce(1))
