"""Track weekly model error by comparing reported GPAs with the predictions from earlier forms.

Each report is as-of joined to the student's latest form submitted at or before it, and either may arrive very late.
A stream-stream join would have to pair each of a student's reports with each of their forms. Instead, both streams are
appended to a narrow event log sorted by student. Each batch reads and rematches only the affected students, once
without and once with the batch's events, and applies the delta to the weekly totals.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradecast.functions.bins import week_start
from gradecast.functions.numeric import is_finite
from gradecast.operators.linear import LinearModel
from gradecast.operators.ordering import forward_fill
from gradecast.sources.keyed_log import KeyedLog
from gradecast.sources.storage import scratch_folder
from gradecast.sources.versions import VersionedTable
from gradecast.streaming.runtime import StreamJob
from gradecast.streaming.scoring import score_valid_forms

_EVENTS_DDL = "student_id bigint, happened_at timestamp_ntz, is_report boolean, event_id bigint, value double, batch_id bigint"
_TOTALS_DDL = (
    "week_start date, n_reports bigint, n_matched bigint, "
    "residuals double, distances double, squares double, turnover double, batch_id bigint"
)

# The value column holds a form's prediction or a report's GPA. On timestamp ties, forms sort before reports.
_EVENT_ORDER = ["happened_at", "is_report", "event_id"]
_EVENT_COLUMNS = ["student_id", *_EVENT_ORDER, "value"]

# Retracting a very large residual leaves floating-point error in the totals. They are rebuilt from the log once the sum
# of all squared residuals ever added or retracted (turnover) exceeds the current sum of squares by this factor.
_MAX_TURNOVER = 1e6


def start_error_monitor(
    job: StreamJob, forms_df: DataFrame, reports_df: DataFrame, model: LinearModel
) -> StreamingQuery:
    """Start a query that updates the totals read by ``weekly_errors`` as either stream advances."""
    scored_df = score_valid_forms(forms_df, model)
    valid_reports_df = reports_df.filter(is_finite(F.col("gpa")))
    form_events_df = scored_df.select(
        "student_id", "submitted_at", F.lit(False), "submission_id", "prediction"
    )
    report_events_df = valid_reports_df.select(
        "student_id", "reported_at", F.lit(True), "report_id", "gpa"
    )
    events_df = form_events_df.union(report_events_df).toDF(*_EVENT_COLUMNS)
    log = KeyedLog(job.spark, job.path("events"), _EVENTS_DDL, "student_id")
    return job.start(
        events_df.writeStream.foreachBatch(
            partial(_process_batch, log, _get_totals_table(job))
        )
    )


def _get_totals_table(job: StreamJob) -> VersionedTable:
    return VersionedTable(job.spark, job.path("weekly_totals"), _TOTALS_DDL)


def weekly_errors(job: StreamJob) -> DataFrame:
    """Return each reporting week's report count, the number matched to a prediction, and their error metrics."""
    totals_df = _get_totals_table(job).read()
    return totals_df.select(
        "week_start",
        "n_reports",
        "n_matched",
        F.try_divide("residuals", "n_matched").alias("mean_residual"),
        F.try_divide("distances", "n_matched").alias("mae"),
        F.sqrt(F.try_divide("squares", "n_matched")).alias("rmse"),
    )


def _process_batch(
    log: KeyedLog, totals: VersionedTable, events: DataFrame, batch_id: int
) -> None:
    """Log a batch and update the totals idempotently: the totals store the last batch ID, and log reads deduplicate."""
    current_batch_id = F.lit(batch_id).cast("bigint")
    previous_totals_df = _materialize_locally(totals.read())
    if not previous_totals_df.filter(F.col("batch_id") >= current_batch_id).isEmpty():
        return
    appended_df = log.append(events.withColumn("batch_id", current_batch_id))
    signs = F.when(F.col("batch_id") < current_batch_id, F.lit([-1, 1])).otherwise(
        F.lit([1])
    )
    weekly_df = _aggregate_weekly_totals(
        log.with_keys_of(appended_df), signs, previous_totals_df.drop("batch_id")
    )
    if not weekly_df.filter(
        F.col("turnover") > _MAX_TURNOVER * F.col("squares")
    ).isEmpty():
        weekly_df = _aggregate_weekly_totals(log.read(), F.lit([1]))
    totals.replace(weekly_df.withColumn("batch_id", current_batch_id).coalesce(1))


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*_EVENT_COLUMNS).agg(F.min("batch_id").alias("batch_id"))


def _aggregate_weekly_totals(
    events: DataFrame, signs: Column, initial_totals_df: DataFrame | None = None
) -> DataFrame:
    """Match reports to predictions separately for each sign, and add their deltas to ``initial_totals_df`` by week."""
    prediction = F.when(~F.col("is_report"), F.col("value")).alias("prediction")
    signed_events_df = _deduplicate_events(events).select(
        *_EVENT_COLUMNS, prediction, F.explode(signs).alias("sign")
    )
    with scratch_folder(events.sparkSession, "timelines") as scratch_dir:
        filled_df = forward_fill(
            signed_events_df,
            ["student_id", "sign"],
            _EVENT_ORDER,
            "prediction",
            scratch_dir,
        )
        deltas_df = _compute_report_deltas(filled_df.filter("is_report"))
        by_week = (
            deltas_df
            if initial_totals_df is None
            else deltas_df.unionByName(initial_totals_df)
        ).groupBy("week_start")
        return _materialize_locally(
            by_week.agg(
                *(
                    F.sum(name).alias(name)
                    for name in deltas_df.columns
                    if name != "week_start"
                )
            )
        )


def _compute_report_deltas(reports_df: DataFrame) -> DataFrame:
    """Compute each report's delta to its weekly totals: an addition (sign 1) or a retraction (sign -1)."""
    sign = F.col("sign").cast("bigint")
    residual = F.col("value") - F.col("prediction")
    return reports_df.select(
        week_start(F.col("happened_at")).alias("week_start"),
        sign.alias("n_reports"),
        F.when(residual.isNotNull(), sign).otherwise(0).alias("n_matched"),
        (sign * residual).alias("residuals"),
        (sign * F.abs(residual)).alias("distances"),
        (sign * residual * residual).alias("squares"),
        (residual * residual).alias("turnover"),
    )


def _materialize_locally(weekly_df: DataFrame) -> DataFrame:
    """Collect a table with one row per calendar week into a local DataFrame that is independent of its source files."""
    return weekly_df.sparkSession.createDataFrame(weekly_df.toArrow(), weekly_df.schema)
