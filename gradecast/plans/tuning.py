"""Linear model tuning by five-fold grid search on the training split. The test split never affects model selection."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import N_FOLDS, TRAIN, is_in_split
from gradecast.operators.linear import get_top_coefficients
from gradecast.operators.metrics import SIDE_METRICS, metrics_side_by_side
from gradecast.operators.moments import summarise_folds
from gradecast.operators.tuning import TunedModel, tune_linear, tune_on_folds
from gradecast.plans.cohort import (
    assign_training_group,
    load_usable_students,
    with_residuals,
)
from gradecast.plans.diagnostics import OUTCOME_REPORTS, materialize_test_predictions
from gradecast.session import run_concurrently
from gradecast.sources.storage import generate_scratch_path
from gradecast.sources.tables import FEATURES
from gradecast.sources.versions import publish
from gradecast.spec import Mode

logger = logging.getLogger(__name__)


def _tune(students: DataFrame, mode: Mode) -> TunedModel:
    return tune_linear(
        students.filter(is_in_split(TRAIN)),
        FEATURES,
        assign_training_group(N_FOLDS),
        mode,
    )


def get_top_coefficients_output_name(mode: Mode) -> str:
    """Return a mode-specific output name, since coefficients are not comparable across modes."""
    return f"top_coefficients_{Mode(mode).name.lower()}"


def cv_grid_scores(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.SCALED
) -> DataFrame:
    """Return the per-fold and mean validation RMSE for each of the 18 hyperparameter combinations."""
    return _tune(load_usable_students(spark, data_dir), mode).score_table(spark)


def tuned_linear_report(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.SCALED
) -> DataFrame:
    """Return the best hyperparameters with train and test metrics after refitting on the full training split."""
    students = load_usable_students(spark, data_dir)
    return _evaluate_best_model(students, _tune(students, mode), mode)


def _evaluate_best_model(
    students: DataFrame, tuned: TunedModel, mode: Mode
) -> DataFrame:
    pca_params = (
        {"n_components": len(tuned.inputs.input_names)} if mode == Mode.PCA else {}
    )
    param_columns = [
        F.lit(value).alias(name)
        for name, value in {**pca_params, **tuned.setting._asdict()}.items()
    ]
    scored = students.withColumn("prediction", tuned.model.prediction())
    return metrics_side_by_side(scored, "gpa", ["prediction"]).select(
        *param_columns, *SIDE_METRICS
    )


def tuned_linear_report_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters and their metrics in PCA mode. PCA is refitted within each fold."""
    return tuned_linear_report(spark, data_dir, Mode.PCA)


def tuned_linear_predictions(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.SCALED
) -> DataFrame:
    """Return the tuned model's predicted GPA and residual for every usable record in both splits."""
    students = load_usable_students(spark, data_dir)
    scored = with_residuals(students, _tune(students, mode).model)
    return scored.select("student_id", "side", "gpa", "prediction", "residual")


def tuned_top_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: Mode = Mode.SCALED,
) -> DataFrame:
    """Write the tuned model's top ten features by coefficient magnitude in the given mode."""
    tuned = _tune(load_usable_students(spark, data_dir), mode)
    top_coefficients = get_top_coefficients(spark, tuned.model, tuned.inputs)
    if mode != Mode.UNSCALED:
        top_coefficients = top_coefficients.withColumnRenamed(
            "coefficient", "scaled_coefficient"
        )
    return publish(
        top_coefficients.coalesce(1), output_dir, get_top_coefficients_output_name(mode)
    )


def tuned_model_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the linear model in all three modes; return each best model's top ten coefficients and residual histogram.

    The three grid searches share one scan. Each mode also writes tables for the best hyperparameters and their
    metrics, the signed coefficients, the predicted vs. actual GPA density, and the residual histogram and density.
    A principal component's sign is arbitrary, so the coefficients returned for mode 3 (PCA) are absolute values.
    """
    students = load_usable_students(spark, data_dir)
    folds = summarise_folds(
        students.filter(is_in_split(TRAIN)),
        FEATURES,
        assign_training_group(N_FOLDS),
        N_FOLDS,
    )
    output_dir = output_dir or generate_scratch_path(spark, "tuned-diagnostics")
    jobs = {
        mode: partial(
            _diagnose, students, tune_on_folds(folds, FEATURES, mode), mode, output_dir
        )
        for mode in Mode
    }
    return reduce(DataFrame.union, run_concurrently(spark, jobs).values())


def _diagnose(
    students: DataFrame, tuned: TunedModel, mode: Mode, output_dir: str
) -> DataFrame:
    def publish_report(name: str, report_df: DataFrame) -> DataFrame:
        return publish(report_df.coalesce(1), output_dir, f"{name}_{mode.name.lower()}")

    logger.info(
        "mode %d: %s",
        mode,
        publish_report("winner", _evaluate_best_model(students, tuned, mode)).first(),
    )
    test_predictions = materialize_test_predictions(
        with_residuals(students, tuned.model)
    )
    reports = {
        name: publish_report(name, build_report(test_predictions))
        for name, build_report in OUTCOME_REPORTS.items()
    }
    coefficients = publish_report(
        "top_coefficients",
        get_top_coefficients(students.sparkSession, tuned.model, tuned.inputs),
    )
    coefficient_rows = coefficients.select(
        F.lit("coefficient").alias("report"),
        F.col("place").alias("position"),
        F.col("feature_name").alias("input_name"),
        (F.abs("coefficient") if mode is Mode.PCA else F.col("coefficient")).alias(
            "coefficient"
        ),
    )
    residual_bins = reports["residual_histogram"].select(
        F.lit("residual").alias("report"),
        (F.col("bin") + 1).alias("position"),
        "bin_low",
        "n_rows",
    )
    return coefficient_rows.unionByName(residual_bins, allowMissingColumns=True).select(
        F.lit(int(mode)).alias("prep_mode"), "*"
    )
