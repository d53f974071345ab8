"""Batch scoring of intake forms with a saved model, and retraining once their GPA labels are reported."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.columns import string_array_literal
from gradecast.functions.draws import TEST, is_in_split
from gradecast.functions.numeric import all_finite, is_finite
from gradecast.operators.encoding import count_unseen
from gradecast.operators.keys import MirroredTable, get_latest_per_key, merge_by_key
from gradecast.operators.linear import (
    ZERO_TOLERANCE,
    RIDGE,
    LinearModel,
    build_coefficient_report,
    fit_linear,
)
from gradecast.operators.moments import (
    merge_moments,
    compute_moments,
    compute_subset_moments,
)
from gradecast.operators.portable import build_portable_pipeline
from gradecast.plans.cohort import (
    filter_scorable_forms,
    compute_train_moments,
    usable,
    load_usable_students,
    with_derived_features,
    with_residuals,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.tables import FEATURES, STUDENT_COLUMNS, read_table
from gradecast.sources.versions import (
    VersionedFolder,
    VersionedTable,
    resolve_output_path,
    publish,
)
from gradecast.spec import Mode

COVERAGE = 0.9


def fit_scoring_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Fit the ridge model for scoring new forms on all usable students, with no holdout set."""
    return fit_linear(compute_moments(load_usable_students(spark, data_dir), FEATURES))


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save the model and its feature encoding as the current version at ``path``."""
    VersionedTable(spark, path).replace(model.to_frame(spark).coalesce(1))


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model saved at ``path``."""
    return LinearModel.from_frame(VersionedTable(spark, path).read())


def score_forms(forms: DataFrame, model: LinearModel) -> DataFrame:
    """Return each distinct form's predicted GPA (null for invalid numeric features) and unseen category count."""
    forms = with_derived_features(forms)
    scored = forms.select(
        "submission_id",
        "student_id",
        F.when(all_finite(forms, FEATURES.numbers), model.prediction()).alias(
            "prediction"
        ),
        count_unseen(model.slots, FEATURES.categories).alias("n_unseen"),
    )
    return scored.dropDuplicates(["submission_id"])


def batch_score_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write each form's predicted GPA using the model at ``model_path``. If no path is given, fit and save one first."""
    if model_path is None:
        model_path = resolve_output_path(spark, output_dir, "scoring_model")
        save_model(spark, fit_scoring_model(spark, data_dir), model_path)
    predictions = score_forms(
        read_table(spark, data_dir, "student_intake"), load_model(spark, model_path)
    )
    return publish(predictions, output_dir, "intake_predictions")


def portable_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scoring model in native MLlib format for other teams' Spark jobs, and score the forms with it.

    Forms with missing numeric features are dropped. With no training data, no model is saved and the result is empty.
    """
    students = load_usable_students(spark, data_dir)
    if students.isEmpty():
        return create_local_dataframe(
            spark, [], "submission_id bigint, student_id bigint, prediction double"
        )
    estimator = build_portable_pipeline(
        FEATURES, LinearRegression(regParam=RIDGE.reg_param), Mode.UNSCALED
    )
    with VersionedFolder(
        spark, resolve_output_path(spark, output_dir, "portable_model")
    ).new_version() as version_dir:
        estimator.fit(students).save(version_dir)
    scored = PipelineModel.load(version_dir).transform(
        filter_scorable_forms(read_table(spark, data_dir, "student_intake"))
    )
    return scored.select("submission_id", "student_id", "prediction").dropDuplicates(
        ["submission_id"]
    )


def intake_prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = COVERAGE
) -> DataFrame:
    """Return each form's predicted GPA with a prediction interval at the given ``coverage`` (90% by default).

    The margin is the ``coverage`` quantile of the absolute test residuals (split conformal prediction, Lei et al.
    2018). It assumes that new students resemble past ones, but makes no assumption about the error distribution.
    The bounds are null if the test split is empty.
    """
    students = load_usable_students(spark, data_dir)
    model = fit_linear(compute_train_moments(students))
    test = with_residuals(students.filter(is_in_split(TEST)), model)
    margin = F.lit(
        test.agg(F.percentile_approx(F.abs("residual"), coverage)).first()[0]
    )
    scored = score_forms(read_table(spark, data_dir, "student_intake"), model).drop(
        "n_unseen"
    )
    return scored.withColumns(
        {
            "gpa_low": F.col("prediction") - margin,
            "gpa_high": F.col("prediction") + margin,
        }
    )


def intake_prediction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each scorable form's prediction as per-feature contributions relative to the mean GPA.

    ``contributions`` is ordered by categorical, flag and then numeric features. ``raised_by`` and ``lowered_by`` name
    the largest positive and negative contributors. Ties within ``ZERO_TOLERANCE`` go to the earlier feature.
    """
    train_moments = compute_moments(load_usable_students(spark, data_dir), FEATURES)
    model = fit_linear(train_moments)
    feature_names = [*FEATURES.categories, *FEATURES.numbers]
    forms = filter_scorable_forms(read_table(spark, data_dir, "student_intake")).filter(
        F.lit(model.is_fitted)
    )
    explained = (
        forms.select("submission_id", "student_id", *feature_names)
        .distinct()
        .select(
            "submission_id",
            "student_id",
            F.lit(train_moments.mean[-1]).alias("baseline"),
            model.prediction().alias("prediction"),
            model.contributions(feature_names, train_moments).alias("contributions"),
        )
    )

    def get_top_feature(extremum: Column, sign: int) -> Column:
        is_top = F.transform(
            "contributions",
            lambda x: (sign * x > 0) & (sign * (extremum - x) <= ZERO_TOLERANCE),
        )
        return F.get(
            string_array_literal(feature_names), F.array_position(is_top, True) - 1
        )

    return explained.withColumns(
        {
            "raised_by": get_top_feature(F.array_max("contributions"), 1),
            "lowered_by": get_top_feature(F.array_min("contributions"), -1),
        }
    )


def build_labelled_records(forms: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each student's latest form and latest GPA into a student record, unless that GPA is null or non-finite."""
    form_order = ["submitted_at", "submission_id"]
    report_order = ["reported_at", "report_id"]
    latest_forms = get_latest_per_key(forms, "student_id", form_order)
    labels = get_latest_per_key(reports, "student_id", report_order).filter(
        is_finite(F.col("gpa"))
    )
    return latest_forms.join(labels, "student_id").select(*STUDENT_COLUMNS)


def get_training_table(spark: SparkSession, output_dir: str | None) -> MirroredTable:
    """Return the table used by the last retraining run in ``output_dir``. ``from_form`` marks newly labelled rows."""
    return MirroredTable(
        VersionedTable(spark, resolve_output_path(spark, output_dir, "training_table")),
        "student_id",
    )


def retrain_on_reported_gpa(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly labelled forms into a stored copy of the students table, refit ridge and return its coefficients.

    A rerun with the same ``output_dir`` writes only changed rows and matches a full refresh: new students are
    inserted, and a student whose reported GPA has since been withheld reverts to their original record.
    """
    students = read_table(spark, data_dir, "students").withColumn(
        "from_form", F.lit(False)
    )
    forms, reports = (
        read_table(spark, data_dir, table)
        for table in ("student_intake", "gpa_reports")
    )
    labelled = build_labelled_records(forms, reports).withColumn(
        "from_form", F.lit(True)
    )
    merged = get_training_table(spark, output_dir).mirror(
        merge_by_key(students, labelled, "student_id")
    )
    existing_moments, new_moments = compute_subset_moments(
        usable(merged), FEATURES, [~F.col("from_form"), F.col("from_form")]
    )
    train_moments = merge_moments([existing_moments, new_moments], FEATURES)
    counts = {
        "n_train": F.lit(train_moments.n_rows).cast("bigint"),
        "n_new": F.lit(new_moments.n_rows).cast("bigint"),
    }
    return build_coefficient_report(
        fit_linear(train_moments).to_frame(spark)
    ).withColumns(counts)
