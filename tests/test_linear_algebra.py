"""Tests for moment aggregation and the solvers built on it, including parity with MLlib stages."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import PCA
from pyspark.sql import functions as F

from gradecast.operators.elastic_net import solve
from gradecast.operators.linear import Penalty, fit_linear
from gradecast.operators.moments import compute_moments, compute_subset_moments
from gradecast.plans.cohort import load_all_students, load_usable_students
from gradecast.sources.tables import FEATURES
from gradecast.spec import FeatureSpec
from tests.support.brute_force import DesignMatrix


@pytest.mark.parametrize("fan_in", [1024, 2], ids=["one_lane", "several_lanes"])
def test_overlapping_subsets_have_separate_feature_layouts_and_moments(
    spark, odd_tables, fan_in
):
    df = load_usable_students(spark, odd_tables.dir).repartition(5)
    *subset_moments, empty_moments = compute_subset_moments(
        df, FEATURES, [F.col("student_id") < 0, F.col("age") > 15, F.lit(None)], fan_in
    )
    assert empty_moments.n_rows == 0
    for moments, condition in zip(
        subset_moments, ["student_id < 0", "age > 15"], strict=True
    ):
        subset = odd_tables.usable.query(condition)
        design = DesignMatrix(subset)
        matrix = np.column_stack([design(subset), subset.gpa])
        assert [slot.name for slot in moments.slots] == design.names
        np.testing.assert_allclose(
            moments.covariance(ddof=1), np.cov(matrix.T), atol=1e-9
        )
        np.testing.assert_allclose(
            moments.covariance_times(matrix[0]),
            np.cov(matrix.T, ddof=0) @ matrix[0],
            atol=1e-9,
        )
        np.testing.assert_array_equal(
            [moments.low, moments.high], [matrix.min(axis=0), matrix.max(axis=0)]
        )


def test_fit_handles_special_column_names_and_large_offset(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a.b": rng.choice(["x", "y"], 500),
            "epoch `s`": 1e9 + rng.random(500),
            "tenth": 0.1,
        }
    )
    pdf["the label"] = 3 * (pdf["epoch `s`"] - 1e9) + 2 * (pdf["a.b"] == "x")
    df = spark.createDataFrame(pdf)
    model = fit_linear(
        compute_moments(
            df, FeatureSpec(("a.b",), (), ("epoch `s`", "tenth"), "the label")
        ),
        Penalty(0.0),
    )
    coefficients = {
        slot.name: value
        for slot, value in zip(model.slots, model.coefficients, strict=True)
    }
    assert coefficients == pytest.approx(
        {"a.b_x": 1, "a.b_y": -1, "epoch `s`": 3, "tenth": 0}, abs=1e-5
    )
    assert (
        df.agg(F.max(F.abs(F.col("the label") - model.prediction()))).first()[0] < 1e-4
    )


def test_non_finite_values_raise_error_with_column_name(spark, odd_tables):
    with pytest.raises(Exception, match="gpa has null, NaN or infinite values"):
        compute_moments(
            load_all_students(spark, odd_tables.dir), FeatureSpec((), (), (), "gpa")
        )


def test_ridge_fits_high_cardinality_category_without_dense_matrix(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50000")
    df = session.range(200_000, numPartitions=2).selectExpr(
        "string(id % 100000) AS name", "double(id % 8) AS y"
    )
    model = fit_linear(compute_moments(df, FeatureSpec(("name",), (), (), "y")))
    shrinkage = 1 + 0.1 / np.arange(8).std() * (1 - 1e-5)
    np.testing.assert_allclose(
        model.coefficients,
        [(int(slot.value) % 8 - 3.5) / shrinkage for slot in model.slots],
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(3, 40),
    st.sampled_from([1e-4, 0.01, 0.1]),
    st.sampled_from([0.0, 0.05]),
)
def test_elastic_net_is_optimal_and_weights_collinear_features_equally(
    seed, n_rows, l1, l2
):
    rng = np.random.default_rng(seed)
    x_base = rng.normal(size=(n_rows, 8))
    x = np.column_stack([x_base, -x_base[:, 0], x_base[:, 1:4].mean(axis=1)])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    y = x_base @ rng.normal(size=8) + rng.normal(size=n_rows)
    correlation = z.T @ z / n_rows
    target = z.T @ y / n_rows

    solution = solve(correlation, target, l1, l2)
    neg_gradient = target - correlation @ solution - l2 * solution
    is_active = np.abs(solution) > 1e-9
    np.testing.assert_allclose(
        neg_gradient[is_active], l1 * np.sign(solution[is_active]), atol=1e-7
    )
    assert np.abs(neg_gradient).max() <= l1 + 1e-7
    assert solution[0] == pytest.approx(-solution[8], abs=1e-7)


def collect_column_pair(df, actual_col, expected_col) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.array(column)
        for column in zip(*df.select(actual_col, expected_col).collect(), strict=True)
    )
