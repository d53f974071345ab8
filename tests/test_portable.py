"""Test standard MLlib models and their consistency with the moment-based fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from gradecast.operators.portable import build_portable_pipeline
from gradecast.plans.scoring import portable_model_scores
from gradecast.sources.tables import FEATURES
from gradecast.sources.versions import VersionedFolder
from gradecast.spec import FeatureSpec, Mode
from tests.support.brute_force import fit_reference_linear
from tests.support.tables import assert_rows_equal, filter_finite, add_derived_features


def test_exported_model_matches_reference_ridge_predictions(spark, tables, tmp_path):
    forms = filter_finite(
        add_derived_features(
            tables.frame("student_intake").drop_duplicates("submission_id")
        ),
        FEATURES.numbers,
    )
    expected = forms[["submission_id", "student_id"]].assign(
        prediction=fit_reference_linear(tables.usable)(forms)
    )
    assert_rows_equal(
        portable_model_scores(spark, tables.dir, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    [model_path] = VersionedFolder(spark, f"{tmp_path}/portable_model").current()
    assert PipelineModel.load(model_path).stages[-1].getRegParam() == 0.1


def test_pipeline_handles_high_cardinality_category(spark):
    codes = np.arange(18_000) % 6_000
    df = spark.createDataFrame(
        pd.DataFrame({"place": codes.astype(str), "y": codes % 7.0})
    ).coalesce(2)
    estimator = build_portable_pipeline(
        FeatureSpec(("place",), (), (), "y"),
        LinearRegression(regParam=1e-6),
        Mode.UNSCALED,
    )
    predictions_df = estimator.fit(df).transform(df)
    assert predictions_df.selectExpr("max(abs(y - prediction))").first()[0] < 1e-3
