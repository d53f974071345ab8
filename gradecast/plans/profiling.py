"""Data profiling and training readiness reports for the students table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.numeric import first_non_finite
from gradecast.operators.linear import ZERO_TOLERANCE, Penalty, fit_linear
from gradecast.operators.moments import compute_moments
from gradecast.operators.profile import (
    estimate_cardinality,
    estimate_quantiles,
    count_nulls,
    compute_summary_statistics,
)
from gradecast.plans.cohort import (
    load_all_students,
    compute_train_moments,
    load_usable_students,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.tables import FEATURES, read_table
from gradecast.sources.versions import publish
from gradecast.spec import FeatureSpec, Slot


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored column's type, null count and total row count. NaN and empty strings do not count as null."""
    return count_nulls(read_table(spark, data_dir, "students"))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored column's cardinality, to help distinguish flag, categorical and numeric columns."""
    return estimate_cardinality(read_table(spark, data_dir, "students"))


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column, to guide feature scaling."""
    return compute_summary_statistics(
        load_all_students(spark, data_dir), FEATURES.measures
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles and tail quantiles, to expose outliers that equal-width bins hide."""
    return estimate_quantiles(load_all_students(spark, data_dir), FEATURES.measures)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric columns over usable students (null for a constant column)."""
    numeric_spec = FeatureSpec((), FEATURES.flags, FEATURES.numerics, FEATURES.label)
    moments = compute_moments(load_usable_students(spark, data_dir), numeric_spec)
    correlation = moments.correlation()
    index_of = FEATURES.measures.index
    pairs = combinations(sorted(FEATURES.measures), 2)
    records = [
        (a, b, moments.n_rows, correlation[index_of(a), index_of(b)]) for a, b in pairs
    ]
    return create_local_dataframe(
        spark,
        records,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each flag and numeric feature on the other features to identify unreliable coefficients.

    ``variance_inflation`` is 1 / (1 - r2). It is null for constant columns and for perfectly collinear ones, such as
    the mean of the three scores.
    """
    train_moments = compute_train_moments(load_usable_students(spark, data_dir))
    records = []
    for name in FEATURES.numbers:
        relabelled = train_moments.with_label(Slot(name))
        r2 = fit_linear(relabelled, Penalty(0.0)).r2(relabelled)
        records.append((name, r2, 1 / (1 - r2) if 1 - r2 > ZERO_TOLERANCE else None))
    return create_local_dataframe(
        spark, records, "column_name string, r2 double, variance_inflation double"
    )


def training_readiness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and count all rows by status: 'ready' or the name of the first invalid column."""
    students = load_all_students(spark, data_dir)
    validated = students.withColumn(
        "status", first_non_finite(students, FEATURES.measures)
    )
    quarantined = publish(
        validated.filter(F.isnotnull("status")), output_dir, "students_not_ready"
    )
    # This collects at most one row per column, and the total comes from Parquet footers without a second data scan.
    invalid_counts = dict(quarantined.groupBy("status").count().collect())
    total = students.count()
    counts = {"ready": total - sum(invalid_counts.values()), **invalid_counts}
    records = [
        (status, n_rows, n_rows / total) for status, n_rows in counts.items() if n_rows
    ]
    return create_local_dataframe(
        spark, records, "status string, n_rows bigint, share double"
    )
