"""Shared report inputs: derived features, valid records, and the default train/test split.

The default split is keyed on student id, so every report holds out the same students on every run. Duplicate rows
are not removed, unless a report states that it counts distinct students or forms.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import N_FOLDS, TEST, TRAIN, is_in_split
from gradecast.functions.numeric import all_finite, mean_to_column_ratio, row_mean
from gradecast.operators.linear import LinearModel, fit_linear
from gradecast.operators.moments import Moments, compute_moments, compute_subset_moments
from gradecast.sources.tables import FEATURES, read_table

STEM_SCORES = ("test_score_math", "test_score_science")
READING_SCORE = "test_score_reading"
SCORE_COLUMNS = (*STEM_SCORES, READING_SCORE)


def assign_fold_by_id() -> Column:
    """Assign each student to one of five folds by id. Fold 0 is the test split."""
    return F.pmod("student_id", N_FOLDS).cast("int")


def assign_default_split() -> Column:
    """Assign students whose id is divisible by 5 to the test split, and the rest to the training split."""
    return F.when(assign_fold_by_id() == 0, TEST).otherwise(TRAIN)


def assign_training_group(n_groups: int) -> Column:
    """Assign training students evenly to groups: floor(student_id / 5) mod ``n_groups``."""
    return F.floor(F.pmod("student_id", N_FOLDS * n_groups) / N_FOLDS)


def build_derived_columns(score_overrides: Mapping[str, Column]) -> dict[str, Column]:
    """Return derived feature expressions by name, using ``score_overrides`` in place of the matching score columns."""
    *stem, reading = (score_overrides.get(name, name) for name in SCORE_COLUMNS)
    return {
        "stem_ratio": mean_to_column_ratio(stem, reading),
        "test_score_avg": row_mean([*stem, reading]),
    }


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the STEM-to-reading score ratio and the mean test score."""
    return df.withColumns(build_derived_columns({}))


def usable(df: DataFrame) -> DataFrame:
    """Add derived features and keep records valid for training: those whose flags, numerics and GPA are all finite."""
    features_df = with_derived_features(df)
    return features_df.filter(all_finite(features_df, FEATURES.measures))


def filter_scorable_forms(forms: DataFrame) -> DataFrame:
    """Add derived features and keep forms valid for scoring: those whose flags and numerics are all finite."""
    features_df = with_derived_features(forms)
    return features_df.filter(all_finite(features_df, FEATURES.numbers))


def load_all_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all student records with derived features, including records with missing values."""
    return with_derived_features(read_table(spark, data_dir, "students"))


def load_usable_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid student records, with their train/test split in the ``side`` column."""
    return usable(read_table(spark, data_dir, "students")).withColumn(
        "side", assign_default_split()
    )


def compute_train_moments(students: DataFrame) -> Moments:
    return compute_moments(students.filter(is_in_split(TRAIN)), FEATURES)


def compute_train_test_moments(students: DataFrame) -> list[Moments]:
    return compute_subset_moments(
        students, FEATURES, [is_in_split(TRAIN), is_in_split(TEST)]
    )


def with_residuals(students: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prediction`` and ``residual`` columns. Return no rows if the model had no training data."""
    scored = students.filter(F.lit(model.is_fitted)).withColumn(
        "prediction", model.prediction()
    )
    return scored.withColumn("residual", F.col("gpa") - F.col("prediction"))


def score_students_with_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on the training split and score both splits."""
    students = load_usable_students(spark, data_dir)
    return with_residuals(students, fit_linear(compute_train_moments(students)))
