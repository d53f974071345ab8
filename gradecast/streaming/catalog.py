"""Registry of the streaming jobs that the CLI starts, wired to the landing zone and the students table."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gradecast.sources.tables import read_table
from gradecast.streaming.accuracy import start_error_monitor, weekly_errors
from gradecast.streaming.ingest import ingest_tally, start_csv_ingest
from gradecast.streaming.monitors import (
    daily_nulls,
    start_feature_histograms,
    start_null_profile,
    start_unseen_categories,
    unseen_values,
    weekly_histograms,
)
from gradecast.streaming.refit import current_coefficients, start_ridge_refit
from gradecast.streaming.runtime import LandingZone, StreamJob
from gradecast.streaming.scoring import (
    current_predictions,
    load_or_fit_model,
    start_score_upsert,
)

FORMS = "student_intake"
REPORTS = "gpa_reports"
STUDENTS = "students"


def csv_ingest(job: StreamJob, landing: LandingZone, _data_dir: str) -> StreamingQuery:
    """Ingest CSV exports as they arrive and quarantine invalid lines."""
    return start_csv_ingest(job, landing.lines())


def null_profile(
    job: StreamJob, landing: LandingZone, _data_dir: str
) -> StreamingQuery:
    """Count nulls in incoming forms per day and column."""
    return start_null_profile(job, landing.rows(FORMS))


def feature_histograms(
    job: StreamJob, landing: LandingZone, data_dir: str
) -> StreamingQuery:
    """Monitor feature drift with weekly histograms of incoming forms, using bins fitted on the students table."""
    return start_feature_histograms(
        job, landing.rows(FORMS), read_table(job.spark, data_dir, STUDENTS)
    )


def unseen_categories(
    job: StreamJob, landing: LandingZone, data_dir: str
) -> StreamingQuery:
    """Track category values in incoming forms that are missing from the encoding vocabulary."""
    return start_unseen_categories(
        job, landing.rows(FORMS), read_table(job.spark, data_dir, STUDENTS)
    )


def score_upsert(job: StreamJob, landing: LandingZone, data_dir: str) -> StreamingQuery:
    """Upsert each student's predicted GPA from their latest form."""
    return start_score_upsert(
        job, landing.rows(FORMS), load_or_fit_model(job, data_dir)
    )


def error_monitor(
    job: StreamJob, landing: LandingZone, data_dir: str
) -> StreamingQuery:
    """Track the model's weekly error as schools report actual GPAs."""
    return start_error_monitor(
        job,
        landing.rows(FORMS),
        landing.rows(REPORTS),
        load_or_fit_model(job, data_dir),
    )


def ridge_refit(job: StreamJob, landing: LandingZone, _data_dir: str) -> StreamingQuery:
    """Incrementally refit the ridge model as labelled records arrive."""
    return start_ridge_refit(job, landing.rows(STUDENTS))


class StreamDefinition(NamedTuple):
    """The functions that start a streaming job and read its current result."""

    start: Callable[[StreamJob, LandingZone, str], StreamingQuery]
    result: Callable[[StreamJob], DataFrame]


STREAMS = {
    "csv_ingest": StreamDefinition(csv_ingest, ingest_tally),
    "null_profile": StreamDefinition(null_profile, daily_nulls),
    "feature_histograms": StreamDefinition(feature_histograms, weekly_histograms),
    "unseen_categories": StreamDefinition(unseen_categories, unseen_values),
    "score_upsert": StreamDefinition(score_upsert, current_predictions),
    "error_monitor": StreamDefinition(error_monitor, weekly_errors),
    "ridge_refit": StreamDefinition(ridge_refit, current_coefficients),
}
