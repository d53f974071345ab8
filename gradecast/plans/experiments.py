"""Sensitivity and ablation experiments for the ridge model. Each experiment fits all of its models in one scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.columns import alias_columns
from gradecast.functions.draws import (
    N_FOLDS,
    TEST,
    TRAIN,
    is_in_md5_test_split,
    is_in_split,
)
from gradecast.operators.linear import fit_linear, predict_by_model_index
from gradecast.operators.metrics import error_metrics
from gradecast.operators.moments import (
    leave_one_out,
    merge_moments,
    summarise_folds,
    compute_subset_moments,
)
from gradecast.plans.cohort import (
    READING_SCORE,
    STEM_SCORES,
    assign_fold_by_id,
    compute_train_test_moments,
    assign_training_group,
    load_usable_students,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.tables import ANSWER_COLUMNS, DERIVED_NUMERICS, FEATURES

SPLIT_SEEDS = tuple(range(1, 11))
TRAINING_PERCENTS = (5, 10, 25, 50, 100)

# Derived features included in each model variant.
FEATURE_SETS = {
    "neither": (),
    **{name: (name,) for name in DERIVED_NUMERICS},
    "both": DERIVED_NUMERICS,
}


def split_seed_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = SPLIT_SEEDS
) -> DataFrame:
    """Compute test metrics for one 80/20 split per seed (ten by default) to show how much they vary by chance."""
    students = load_usable_students(spark, data_dir)
    test_conditions = [is_in_md5_test_split("student_id", seed) for seed in seeds]
    train_moments = compute_subset_moments(
        students, FEATURES, [~condition for condition in test_conditions]
    )
    metrics = {
        f"{name}_test": metric
        for name, metric in error_metrics(F.col("gpa"), F.col("prediction")).items()
    }
    errors = (
        students.select(
            "*", F.posexplode(F.array(*test_conditions)).alias("split", "is_test")
        )
        .filter("is_test")
        .withColumn(
            "prediction",
            predict_by_model_index(
                [fit_linear(train) for train in train_moments], "split"
            ),
        )
        .groupBy("split")
        .agg(F.count("*").alias("n_test"), *alias_columns(metrics))
    )
    splits = create_local_dataframe(
        spark,
        [
            (split, seed, train_moments[split].n_rows)
            for split, seed in enumerate(seeds)
        ],
        "split int, seed int, n_train bigint",
    )
    # Safe to broadcast: the aggregated errors have one row per seed.
    return (
        splits.join(F.broadcast(errors), "split", "left")
        .fillna({"n_test": 0})
        .drop("split")
    )


def sample_size_learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TRAINING_PERCENTS
) -> DataFrame:
    """Compute RMSE for models fitted on increasing percentages of the training split to show the cost of sampling."""
    percents, bucket = sorted(percents), assign_training_group(100)
    bands = [
        is_in_split(TRAIN) & bucket.between(low, high - 1)
        for low, high in pairwise([0, *percents])
    ]
    test, *band_moments = compute_subset_moments(
        load_usable_students(spark, data_dir), FEATURES, [is_in_split(TEST), *bands]
    )
    records = []
    for n_bands, percent in enumerate(percents, start=1):
        train = merge_moments(band_moments[:n_bands], FEATURES)
        model = fit_linear(train)
        records.append(
            (
                percent,
                train.n_rows,
                len(train.slots),
                model.rmse(train),
                model.rmse(test),
            )
        )
    return create_local_dataframe(
        spark,
        records,
        "pct int, n_train bigint, n_features int, rmse_train double, rmse_test double",
    )


def derived_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics on the same rows with neither, either and both derived features to measure their contribution."""
    train, test = compute_train_test_moments(load_usable_students(spark, data_dir))
    records = []
    for name, included_features in FEATURE_SETS.items():
        model = fit_linear(
            train.without(set(DERIVED_NUMERICS) - set(included_features))
        )
        records.append(
            (
                name,
                len(model.slots),
                model.rmse(train),
                model.rmse(test),
                model.r2(test),
            )
        )
    return create_local_dataframe(
        spark,
        records,
        "feature_set string, n_features int, rmse_train double, rmse_test double, r2_test double",
    )


def input_column_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ridge without each input column and report the test RMSE increase, to show which are worth collecting.

    Dropping a test score also drops the derived features, since they cannot be computed without it.
    """
    train, test = compute_train_test_moments(load_usable_students(spark, data_dir))
    baseline_rmse = fit_linear(train).rmse(test)
    records = []
    for name in ANSWER_COLUMNS:
        dependent_features = (
            DERIVED_NUMERICS if name in (*STEM_SCORES, READING_SCORE) else ()
        )
        model = fit_linear(train.without({name, *dependent_features}))
        records.append(
            (name, len(model.slots), model.rmse(test), model.rmse(test) - baseline_rmse)
        )
    return create_local_dataframe(
        spark,
        records,
        "column_name string, n_features int, rmse_test double, rmse_rise double",
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per student from a model fitted without that student's fold."""
    students = load_usable_students(spark, data_dir).withColumn(
        "fold", assign_fold_by_id()
    )
    fold_moments = summarise_folds(students, FEATURES, F.col("fold"), N_FOLDS)
    prediction = predict_by_model_index(
        [fit_linear(train) for train in leave_one_out(fold_moments, FEATURES)], "fold"
    )
    return students.select(
        "student_id", "fold", "gpa", prediction.alias("prediction")
    ).dropDuplicates(["student_id"])
