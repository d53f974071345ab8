"""Data quality monitors for incoming forms. Each form is counted once, by event time, even if duplicated or late.

Unbounded lateness rules out a watermark. The state holds one ID per form, plus the small aggregate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradecast.functions.bins import week_start
from gradecast.operators.encoding import count_category_values
from gradecast.operators.histograms import Bins
from gradecast.operators.keys import deduplicate_stream
from gradecast.operators.reshape import column_name, melt
from gradecast.plans.cohort import with_derived_features
from gradecast.sources.tables import ANSWER_COLUMNS, CATEGORIES, FEATURES
from gradecast.sources.versions import VersionedTable
from gradecast.streaming.runtime import StreamJob

_SCHEMAS = {
    "daily_nulls": "submitted_on date, column_name string, null_count bigint, total_rows bigint",
    "weekly_histograms": "week_start date, column_name string, bin int, n_rows bigint",
    "unseen_values": (
        "column_name string, category_value string, n_forms bigint, "
        "first_submitted_at timestamp_ntz, last_submitted_at timestamp_ntz"
    ),
}


def daily_nulls(job: StreamJob) -> DataFrame:
    """Read the latest null counts published by ``start_null_profile``."""
    return _table(job, "daily_nulls").read()


def weekly_histograms(job: StreamJob) -> DataFrame:
    """Read the latest histograms published by ``start_feature_histograms``."""
    return _table(job, "weekly_histograms").read()


def unseen_values(job: StreamJob) -> DataFrame:
    """Read the latest unseen category values published by ``start_unseen_categories``."""
    return _table(job, "unseen_values").read()


def _table(job: StreamJob, table_name: str) -> VersionedTable:
    return VersionedTable(job.spark, job.path(table_name), _SCHEMAS[table_name])


def _start_snapshot_query(
    job: StreamJob, table_name: str, aggregate_df: DataFrame
) -> StreamingQuery:
    """Publish a full snapshot of a streaming aggregate after every batch. Batch replays are idempotent."""
    output_table = _table(job, table_name)

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        output_table.replace(batch_df)

    return job.start(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot)
    )


def start_null_profile(job: StreamJob, forms_df: DataFrame) -> StreamingQuery:
    """Maintain (submitted_on, column_name, null_count, total_rows) to show when a column stops being populated."""
    null_flags = F.array(*map(F.isnull, ANSWER_COLUMNS)).alias("nulls")
    null_flags_df = forms_df.select(
        "submission_id",
        F.col("submitted_at").cast("date").alias("submitted_on"),
        null_flags,
    )
    profile_df = (
        deduplicate_stream(null_flags_df, "submission_id")
        .select("submitted_on", F.posexplode("nulls").alias("position", "is_null"))
        .groupBy("submitted_on", "position")
        .agg(
            F.count_if("is_null").alias("null_count"), F.count("*").alias("total_rows")
        )
        .select("submitted_on", column_name(ANSWER_COLUMNS), "null_count", "total_rows")
    )
    return _start_snapshot_query(job, "daily_nulls", profile_df)


def start_feature_histograms(
    job: StreamJob, forms_df: DataFrame, students_df: DataFrame
) -> StreamingQuery:
    """Maintain weekly feature histograms on 30 bins fitted on ``students_df``; bin -1 is underflow and 30 overflow."""
    bins = _load_or_create_bins(job, students_df)
    week = week_start(F.col("submitted_at")).alias("week_start")
    features_df = with_derived_features(forms_df).select(
        "submission_id", week, *FEATURES.numbers
    )
    counts_df = (
        bins.assign(
            deduplicate_stream(features_df, "submission_id"),
            keep=["week_start"],
            outer_bins=True,
        )
        .groupBy("week_start", "position", "bin")
        .agg(F.count("*").alias("n_rows"))
        .select("week_start", column_name(bins.ranges), "bin", "n_rows")
    )
    return _start_snapshot_query(job, "weekly_histograms", counts_df)


def _load_or_create_bins(job: StreamJob, students_df: DataFrame) -> Bins:
    """Load the saved bins, or fit and save them on the first run. Changing them would invalidate existing counts."""
    table = VersionedTable(job.spark, job.path("bins"))
    if table.exists():
        return Bins.from_frame(table.read())
    bins = Bins.fit(with_derived_features(students_df), FEATURES.numbers)
    table.replace(bins.to_frame(job.spark).coalesce(1))
    return bins


def start_unseen_categories(
    job: StreamJob, forms_df: DataFrame, students_df: DataFrame
) -> StreamingQuery:
    """Track counts and first/last submission times of category values absent from ``students_df`` on the first run."""
    category_keys = ["column_name", "category_value"]
    vocabulary = VersionedTable(job.spark, job.path("known_values"))
    known_df = (
        vocabulary.read()
        if vocabulary.exists()
        else vocabulary.replace(count_category_values(students_df, CATEGORIES))
    )
    form_columns = ["submission_id", "submitted_at"]
    values_df = melt(forms_df, CATEGORIES, "string", keep=form_columns).filter(
        F.isnotnull("value")
    )
    values_df = values_df.select(
        *form_columns, column_name(CATEGORIES), F.col("value").alias("category_value")
    )
    # Filter out known values before any stateful operator. Spark auto-broadcasts them if their stored size allows.
    unseen_df = values_df.join(known_df, category_keys, "left_anti")
    deduplicated_df = deduplicate_stream(unseen_df, "submission_id", "column_name")
    totals_df = deduplicated_df.groupBy(*category_keys).agg(
        F.count("*").alias("n_forms"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    return _start_snapshot_query(job, "unseen_values", totals_df)
