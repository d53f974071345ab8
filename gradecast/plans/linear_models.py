"""Linear models with fixed penalties, fitted on the training split."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.operators.linear import (
    INTERCEPT,
    Penalty,
    fit_linear,
    fit_mean_baseline,
    predict_by_model_index,
    zero_out_rounding_noise,
)
from gradecast.operators.metrics import SIDE_METRICS, side_metrics
from gradecast.operators.preprocessing import fit_feature_map
from gradecast.operators.regressors import GLM, LINEAR_PENALTIES
from gradecast.operators.reshape import lookup_by_column_position, append_null_row
from gradecast.plans.cohort import (
    score_students_with_ridge,
    compute_train_test_moments,
    compute_train_moments,
    load_usable_students,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.spec import Mode

# Ridge, 50/50 elastic net and lasso, each with a weak and a strong penalty.
SHRINKAGE_PENALTIES = [Penalty(*pair) for pair in product((0.01, 0.1), (0.0, 0.5, 1.0))]


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's predicted GPA for every valid record in both splits."""
    return score_students_with_ridge(spark, data_dir).select(
        "student_id", "side", "gpa", "prediction"
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients by feature name, per unit and per sample standard deviation."""
    train = compute_train_moments(load_usable_students(spark, data_dir))
    model = fit_linear(train)
    names = [*(slot.name for slot in model.slots), INTERCEPT]
    coefs = zero_out_rounding_noise([*model.coefficients, model.intercept])
    scaled_coefs = zero_out_rounding_noise(
        [*model.coefficients * train.deviation(ddof=1)[:-1], model.intercept]
    )
    records = zip(names, coefs, scaled_coefs, strict=True) if model.is_fitted else []
    return create_local_dataframe(
        spark,
        records,
        "feature_name string, coefficient double, scaled_coefficient double",
    )


def glm_gaussian_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Gaussian GLM's deviance, null (intercept-only) deviance and test RMSE."""
    train, test = compute_train_test_moments(load_usable_students(spark, data_dir))
    model = fit_linear(train, LINEAR_PENALTIES[GLM])
    deviance = model.squared_error(train)
    null_deviance = fit_mean_baseline(train).squared_error(train)
    return create_local_dataframe(
        spark,
        [
            (
                train.n_rows,
                len(train.slots),
                model.intercept,
                deviance,
                null_deviance,
                model.rmse(test),
            )
        ],
        "n_train bigint, n_features int, intercept double, deviance double, null_deviance double, rmse_test double",
    )


def elastic_net_grid_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised coefficients for six penalty settings to show which ones each setting shrinks or zeroes."""
    train = compute_train_moments(load_usable_students(spark, data_dir))
    records = []
    for setting_no, penalty in enumerate(
        SHRINKAGE_PENALTIES if train.n_rows else [], start=1
    ):
        scaled_coefs = zero_out_rounding_noise(
            fit_linear(train, penalty).coefficients * train.deviation(ddof=0)[:-1]
        )
        records += [
            (setting_no, slot.name, *penalty, coef)
            for slot, coef in zip(train.slots, scaled_coefs, strict=True)
        ]
    return create_local_dataframe(
        spark,
        records,
        "setting_no int, feature_name string, reg_param double, elastic_net double, standard_coefficient double",
    )


def ridge_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge metrics on unscaled features (1), scaled features (2) and principal components (3)."""
    students = load_usable_students(spark, data_dir)
    train = compute_train_moments(students)
    feature_maps = [fit_feature_map(train, mode) for mode in Mode]
    prediction = predict_by_model_index(
        [fit_linear(train, inputs=feature_map) for feature_map in feature_maps],
        "position",
    )
    n_inputs = lookup_by_column_position(
        F.lit([len(feature_map.input_names) for feature_map in feature_maps])
    )
    return (
        append_null_row(students)
        .select(
            "*",
            F.posexplode(F.lit([mode.value for mode in Mode])).alias(
                "position", "prep_mode"
            ),
        )
        .withColumn("prediction", prediction)
        .groupBy("position", "prep_mode")
        .agg(*side_metrics(F.col("gpa"), F.col("prediction")))
        .select("prep_mode", n_inputs.alias("n_inputs"), *SIDE_METRICS)
    )
