"""Error diagnostics for the ridge model. A residual is the actual GPA minus the prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import TEST, is_in_split
from gradecast.operators.density import (
    estimate_density_curves,
    estimate_density_surface,
)
from gradecast.operators.histograms import compute_histograms
from gradecast.operators.linear import fit_linear, fit_mean_baseline
from gradecast.operators.metrics import DECIMALS, METRICS, mae, metrics_by, rmse
from gradecast.operators.ordering import get_top_k_distinct
from gradecast.operators.reshape import column_name, melt
from gradecast.plans.cohort import (
    score_students_with_ridge,
    compute_train_moments,
    load_usable_students,
)
from gradecast.sources.storage import checkpoint
from gradecast.sources.tables import CATEGORIES

BINS_PER_GRADE_POINT = 10


def materialize_test_predictions(scored: DataFrame) -> DataFrame:
    """Checkpoint the test split's prediction, GPA and residual so that later passes do not rescore the table."""
    return checkpoint(
        scored.filter(is_in_split(TEST)).select("prediction", "gpa", "residual")
    )


def histogram_of_residuals(outcomes: DataFrame) -> DataFrame:
    """Compute a 30-bin residual histogram from the output of ``materialize_test_predictions``."""
    return compute_histograms(outcomes, ["residual"]).drop("column_name")


def density_of_residuals(outcomes: DataFrame) -> DataFrame:
    """Estimate the residual density curve from the output of ``materialize_test_predictions``."""
    return estimate_density_curves(outcomes, ["residual"]).drop("column_name")


def density_of_outcomes(outcomes: DataFrame) -> DataFrame:
    """Estimate the joint density of predicted and actual GPA. The identity line runs from ideal_low to ideal_high."""
    renames = {
        "x": "prediction",
        "y": "gpa",
        "y_low": "ideal_low",
        "y_high": "ideal_high",
    }
    return estimate_density_surface(outcomes, "prediction", "gpa").withColumnsRenamed(
        renames
    )


# Report builders keyed by output name. Each takes the result of ``materialize_test_predictions`` for any model.
OUTCOME_REPORTS = {
    "actual_vs_predicted": density_of_outcomes,
    "residual_histogram": histogram_of_residuals,
    "residual_density": density_of_residuals,
}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 per split for the ridge model and the training-mean baseline."""
    students = load_usable_students(spark, data_dir)
    train = compute_train_moments(students)
    predictions = {
        "ridge": fit_linear(train).prediction(),
        "train_mean": fit_mean_baseline(train).prediction(),
    }
    metrics = metrics_by(
        students.withColumns(predictions), "gpa", list(predictions), "side"
    )
    return metrics.withColumns({name: F.round(name, DECIMALS) for name in METRICS})


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the test residuals with 30 equal-width bins."""
    return histogram_of_residuals(
        materialize_test_predictions(score_students_with_ridge(spark, data_dir))
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the test residuals at 200 points."""
    return density_of_residuals(
        materialize_test_predictions(score_students_with_ridge(spark, data_dir))
    )


def actual_vs_predicted_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of predicted and actual test GPA, with the region to shade and the identity line."""
    return density_of_outcomes(
        materialize_test_predictions(score_students_with_ridge(spark, data_dir))
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and mean actual test GPA in prediction bins of 0.1 grade points."""
    test_df = score_students_with_ridge(spark, data_dir).filter(is_in_split(TEST))
    return test_df.groupBy(
        F.floor(F.col("prediction") * BINS_PER_GRADE_POINT).alias("band")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("gpa").alias("mean_gpa"),
        rmse(F.col("residual")).alias("rmse"),
    )


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error per category value, including null, to find groups where the model performs poorly."""
    test_df = score_students_with_ridge(spark, data_dir).filter(is_in_split(TEST))
    by_value = melt(test_df, CATEGORIES, "string", keep=["residual"]).groupBy(
        "position", "value"
    )
    errors = by_value.agg(
        F.count("*").alias("n_rows"),
        F.avg("residual").alias("mean_residual"),
        mae(F.col("residual")).alias("mae"),
        rmse(F.col("residual")).alias("rmse"),
    )
    return (
        errors.select(column_name(CATEGORIES), "*")
        .drop("position")
        .withColumnRenamed("value", "category_value")
    )


def largest_residuals(
    spark: SparkSession, data_dir: str, n_students: int = 100
) -> DataFrame:
    """Return the students with the largest absolute residuals across both splits, so their records can be reviewed."""
    scored = score_students_with_ridge(spark, data_dir)
    residuals_df = scored.select(
        "student_id", "school_id", "side", "gpa", "prediction", "residual"
    )
    return get_top_k_distinct(
        residuals_df, [F.abs("residual").desc(), F.col("student_id")], n_students
    )
