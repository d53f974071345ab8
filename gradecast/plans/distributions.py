"""Feature and GPA distributions, and drift detection for intake forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradecast.functions.draws import TRAIN, is_in_split
from gradecast.operators.density import estimate_density_curves
from gradecast.operators.histograms import (
    compute_binned_response,
    compute_drift,
    compute_histograms,
)
from gradecast.plans.cohort import (
    load_all_students,
    load_usable_students,
    with_derived_features,
)
from gradecast.sources.tables import (
    ANSWER_COLUMNS,
    DERIVED_NUMERICS,
    FEATURES,
    read_table,
)
from gradecast.sources.versions import publish


def feature_distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 30-bin histogram of each flag, each numeric feature and GPA on the training split."""
    train_df = load_usable_students(spark, data_dir).filter(is_in_split(TRAIN))
    return publish(
        compute_histograms(train_df, FEATURES.measures).coalesce(1),
        output_dir,
        "feature_histograms",
    )


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 200-point density curve for each flag, each numeric feature and GPA on the training split."""
    return estimate_density_curves(
        load_usable_students(spark, data_dir).filter(is_in_split(TRAIN)),
        FEATURES.measures,
    )


def gpa_by_derived_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean GPA per bin of each derived feature: the STEM-to-reading ratio and the mean test score."""
    return compute_binned_response(
        load_usable_students(spark, data_dir), DERIVED_NUMERICS, FEATURES.label
    )


def intake_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of the deduplicated intake forms against the students table used for training."""
    answers = read_table(spark, data_dir, "student_intake").select(
        "submission_id", *ANSWER_COLUMNS
    )
    forms = with_derived_features(answers.distinct())
    drift_df = compute_drift(
        load_all_students(spark, data_dir), forms, FEATURES.categories, FEATURES.numbers
    )
    return drift_df.withColumnsRenamed(
        {"n_baseline": "n_students", "n_recent": "n_intake"}
    )
