"""Principal component analysis (PCA) of the scaled training features."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.numeric import l2_norm
from gradecast.operators.linear import fit_linear, zero_out_rounding_noise
from gradecast.operators.preprocessing import PrincipalComponents
from gradecast.plans.cohort import compute_train_moments, load_usable_students
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.versions import publish

logger = logging.getLogger(__name__)


def build_explained_variance_curve(
    spark: SparkSession, components: PrincipalComponents
) -> DataFrame:
    """Return per-component and cumulative explained variance ratios, and the component count needed to reach 95%."""
    n_features = len(components.variances)
    optimal_k = components.fewest_holding()
    logger.info(
        "%d features; %d components hold 95%% of their variance", n_features, optimal_k
    )
    ratios = zip(
        zero_out_rounding_noise(components.explained),
        np.minimum(np.cumsum(components.explained), 1.0),
        strict=True,
    )
    return create_local_dataframe(
        spark,
        [
            (k, ratio, cumulative, n_features, optimal_k)
            for k, (ratio, cumulative) in enumerate(ratios, start=1)
        ],
        "component int, explained double, cumulative double, n_features int, optimal_k int",
    )


def pca_variance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the explained variance curve used to choose the number of components."""
    components = PrincipalComponents.fit(
        compute_train_moments(load_usable_students(spark, data_dir))
    )
    return publish(
        build_explained_variance_curve(spark, components).coalesce(1),
        output_dir,
        "explained_variance",
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the components that explain 95% of the variance."""
    components = PrincipalComponents.fit(
        compute_train_moments(load_usable_students(spark, data_dir))
    )
    records = [
        (position + 1, name, components.variances[position], loading)
        for position in range(components.fewest_holding())
        for name, loading in zip(
            components.scaling.input_names,
            components.loadings[:, position],
            strict=True,
        )
    ]
    return create_local_dataframe(
        spark,
        records,
        "component int, feature_name string, eigenvalue double, loading double",
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's projection onto the components that explain 95% of the variance, and its L2 norm."""
    students = load_usable_students(spark, data_dir)
    projection = PrincipalComponents.fit(compute_train_moments(students)).projection()
    norm = l2_norm(F.col("pca_features")).alias("projection_length")
    return students.withColumn("pca_features", projection.column()).select(
        "student_id", "side", norm, "pca_features"
    )


def pca_coefficients_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge on the principal components and return coefficients per standard deviation of each original feature."""
    train = compute_train_moments(load_usable_students(spark, data_dir))
    projection = PrincipalComponents.fit(train).projection()
    scaled_coefs = zero_out_rounding_noise(
        fit_linear(train, inputs=projection).coefficients * projection.unit
    )
    records = [
        (slot.name, coef) for slot, coef in zip(train.slots, scaled_coefs, strict=True)
    ]
    return create_local_dataframe(
        spark,
        records if train.n_rows else [],
        "feature_name string, scaled_coefficient double",
    )
