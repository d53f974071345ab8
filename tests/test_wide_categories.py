"""Test reports on a table with a high-cardinality categorical column (over 3,000 distinct values)."""

import numpy as np
import pandas as pd
import pytest

from gradecast.plans import features, linear_models, schools
from tests.support import made_up
from tests.support.brute_force import DesignMatrix, fit_reference_linear
from tests.support.tables import Tables, assert_rows_equal


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> Tables:
    """Return tables where one school has thousands of distinct locales and the other has only three."""
    records = made_up.make_students(3900)
    for row in records[:3750]:
        row |= {"locale": f"village {row['student_id']}", "school_id": 1}
    for row in records[3750:]:
        row |= {"school_id": 2}
    forms = [
        made_up.make_form(submission_id, row, made_up.TERM_START)
        for submission_id, row in enumerate(records[::390])
    ]
    return Tables(
        made_up.write_tables(
            tmp_path_factory.mktemp("wide"), students=records, student_intake=forms
        )
    )


def test_encoding(spark, wide):
    forms = features.one_hot_encoding(spark, wide.dir).collect()
    assert [
        (len(row.locale_vec), row.locale_vec[row.locale_index]) for row in forms
    ] == [(3753, 1.0)] * 10
    vectors = (
        features.feature_vectors(spark, wide.dir)
        .where("student_id <= 20")
        .orderBy("student_id")
        .collect()
    )
    expected = DesignMatrix(wide.train)(wide.usable.sort_values("student_id").head(20))
    np.testing.assert_allclose([row.features for row in vectors], expected)


def test_ridge(spark, wide):
    design = DesignMatrix(wide.train)
    actual = (
        linear_models.ridge_predictions(spark, wide.dir)
        .where("side = 'train'")
        .toPandas()
    )
    x = design(wide.train)
    y = wide.train.gpa.to_numpy()
    z = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    weights = np.linalg.solve(
        z.T @ z + len(y) * 0.1 / y.std() * np.eye(z.shape[1]), z.T @ y
    )
    expected = pd.Series(z @ weights + y.mean(), wide.train.student_id)
    np.testing.assert_allclose(
        actual.prediction, expected[actual.student_id], rtol=1e-9
    )


def test_high_cardinality_school_does_not_affect_other_school_model(spark, wide):
    actual = schools.per_school_ridge(spark, wide.dir)
    assert actual.where("school_id = 1").first().n_features > 3000
    model = fit_reference_linear(wide.train[wide.train.school_id == 2])
    expected = [{"n_features": len(model.coefficients), "intercept": model.intercept}]
    assert_rows_equal(
        actual.where("school_id = 2").select("n_features", "intercept"), expected
    )
    effects = [
        row.effect for row in schools.school_effect_ridge(spark, wide.dir).collect()
    ]
    assert effects[0] == pytest.approx(-effects[1])
