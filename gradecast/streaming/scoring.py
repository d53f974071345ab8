"""Streaming model scoring of incoming forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gradecast.operators.keys import KeyedTable
from gradecast.operators.linear import LinearModel
from gradecast.plans.cohort import filter_scorable_forms
from gradecast.plans.scoring import fit_scoring_model, load_model, save_model
from gradecast.sources.versions import VersionedTable
from gradecast.streaming.runtime import StreamJob


def load_or_fit_model(job: StreamJob, data_dir: str) -> LinearModel:
    """Load the saved model, or fit and save one on the first run, so restarts never mix two models' predictions."""
    path = job.path("model")
    if VersionedTable(job.spark, path).exists():
        return load_model(job.spark, path)
    model = fit_scoring_model(job.spark, data_dir)
    save_model(job.spark, model, path)
    return model


def score_valid_forms(forms_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return (student_id, submitted_at, submission_id, prediction) for forms whose flags and numerics are all finite."""
    return filter_scorable_forms(forms_df).select(
        "student_id",
        "submitted_at",
        "submission_id",
        model.prediction().alias("prediction"),
    )


def _get_predictions_table(job: StreamJob) -> KeyedTable:
    schema = "student_id bigint, submitted_at timestamp_ntz, submission_id bigint, prediction double"
    table = VersionedTable(job.spark, job.path("predictions"), schema)
    return KeyedTable(
        table, key="student_id", sequence=["submitted_at", "submission_id"]
    )


def start_score_upsert(
    job: StreamJob, forms_df: DataFrame, model: LinearModel
) -> StreamingQuery:
    """Upsert each batch's predictions by student, keeping the latest by submission time rather than arrival order.

    The predictions table is the only state, and a batch's cost is proportional to its own size.
    """
    predictions_table = _get_predictions_table(job)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        predictions_table.upsert(batch_df)

    return job.start(
        score_valid_forms(forms_df, model).writeStream.foreachBatch(upsert_batch)
    )


def current_predictions(job: StreamJob) -> DataFrame:
    """Return each student's predicted GPA and the ID of the submission it is based on."""
    return (
        _get_predictions_table(job)
        .read()
        .select("student_id", "submission_id", "prediction")
    )
