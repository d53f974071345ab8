"""Test linear models, tuning and experiments against reference fits on the full feature matrix."""

import hashlib
from functools import cache
from itertools import product

import numpy as np
import pandas as pd

from gradecast.plans import components, experiments, linear_models, profiling, tuning
from gradecast.sources.tables import ANSWER_COLUMNS, FEATURES
from gradecast.sources.versions import VersionedTable
from gradecast.spec import Mode
from tests.support import brute_force, made_up
from tests.support.brute_force import (
    ReferencePCA,
    DesignMatrix,
    deviation,
    fit_reference_linear,
    rmse,
    compute_split_metrics,
)
from tests.support.tables import assert_rows_equal

PARAM_GRID = list(product((0.0, 0.01, 0.1), (0.0, 0.5, 1.0), (50, 100)))


@cache
def grid_scores(tables, n_components=None) -> pd.DataFrame:
    folds = tables.train.student_id // 5 % 5

    @cache
    def cross_validate(*penalty):
        fold_rmse = []
        for fold in range(5):
            train = tables.train[folds != fold]
            validation = tables.train[folds == fold]
            model = fit_reference_linear(
                train,
                *penalty,
                inputs=n_components and ReferencePCA(train, n_components),
            )
            fold_rmse.append(rmse(validation, model(validation)))
        return fold_rmse

    scores = pd.DataFrame(PARAM_GRID, columns=["reg_param", "elastic_net", "max_iter"])
    scores.insert(0, "grid_no", range(1, 19))
    scores["fold_rmse"] = [cross_validate(*params[:2]) for params in PARAM_GRID]
    return scores.assign(mean_rmse=scores.fold_rmse.map(np.mean))


def select_best_params(scores: pd.DataFrame) -> dict:
    tied = scores[scores.mean_rmse <= scores.mean_rmse.min() + 1e-7]
    return tied[["reg_param", "elastic_net", "max_iter"]].to_dict("records")[0]


def test_ridge_predictions(spark, tables):
    expected = tables.usable[["student_id", "side", "gpa"]].assign(
        prediction=fit_reference_linear(tables.train)(tables.usable)
    )
    assert_rows_equal(linear_models.ridge_predictions(spark, tables.dir), expected)


def test_ridge_coefficients(spark, tables):
    model = fit_reference_linear(tables.train)
    scaled = model.coefficients * deviation(model.inputs(tables.train), ddof=1)
    expected = {
        "feature_name": [*model.inputs.names, "(intercept)"],
        "coefficient": [*model.coefficients, model.intercept],
        "scaled_coefficient": [*scaled, model.intercept],
    }
    assert_rows_equal(
        linear_models.ridge_coefficients(spark, tables.dir), pd.DataFrame(expected)
    )


def test_glm_summary(spark, tables):
    train = tables.train
    model = fit_reference_linear(tables.train)
    expected = {
        "n_train": len(train),
        "n_features": len(model.coefficients),
        "intercept": model.intercept,
        "deviance": ((train.gpa - model(train)) ** 2).sum(),
        "null_deviance": ((train.gpa - train.gpa.mean()) ** 2).sum(),
        "rmse_test": rmse(tables.test, model(tables.test)),
    }
    assert_rows_equal(linear_models.glm_gaussian_summary(spark, tables.dir), [expected])


def test_elastic_net_coefficients(spark, tables):
    expected = []
    for setting_no, (reg_param, elastic_net) in enumerate(
        product((0.01, 0.1), (0.0, 0.5, 1.0)), start=1
    ):
        model = fit_reference_linear(tables.train, reg_param, elastic_net)
        columns = {
            "setting_no": setting_no,
            "feature_name": model.inputs.names,
            "reg_param": reg_param,
            "elastic_net": elastic_net,
            "standard_coefficient": model.coefficients
            * deviation(model.inputs(tables.train), ddof=0),
        }
        expected.append(pd.DataFrame(columns))
    assert_rows_equal(
        linear_models.elastic_net_grid_coefficients(spark, tables.dir),
        pd.concat(expected),
    )


def test_mode_comparison(spark, tables):
    base_model = fit_reference_linear(tables.train)
    pca_model = fit_reference_linear(tables.train, inputs=ReferencePCA(tables.train))
    expected = [
        {
            "prep_mode": mode,
            "n_inputs": len(model.coefficients),
            **compute_split_metrics(tables.train, tables.test, model),
        }
        for mode, model in enumerate([base_model, base_model, pca_model], start=1)
    ]
    assert_rows_equal(linear_models.ridge_mode_comparison(spark, tables.dir), expected)


def test_grid_scores(spark, tables):
    assert_rows_equal(tuning.cv_grid_scores(spark, tables.dir), grid_scores(tables))


def test_tuned_report(spark, tables):
    best_params = select_best_params(grid_scores(tables))
    model = fit_reference_linear(
        tables.train, best_params["reg_param"], best_params["elastic_net"]
    )
    assert_rows_equal(
        tuning.tuned_linear_report(spark, tables.dir),
        [best_params | compute_split_metrics(tables.train, tables.test, model)],
    )


def test_tuned_predictions(spark, tables):
    best_params = select_best_params(grid_scores(tables))
    predictions = fit_reference_linear(
        tables.train, best_params["reg_param"], best_params["elastic_net"]
    )(tables.usable)
    expected = tables.usable[["student_id", "side", "gpa"]].assign(
        prediction=predictions
    )
    expected = expected.assign(residual=expected.gpa - predictions)
    assert_rows_equal(tuning.tuned_linear_predictions(spark, tables.dir), expected)


def test_tuned_report_with_pca(spark, tables):
    pca = ReferencePCA(tables.train)
    best_params = select_best_params(grid_scores(tables, pca.k))
    model = fit_reference_linear(
        tables.train, best_params["reg_param"], best_params["elastic_net"], pca
    )
    expected = {
        "n_components": pca.k,
        **best_params,
        **compute_split_metrics(tables.train, tables.test, model),
    }
    assert_rows_equal(tuning.tuned_linear_report_pca(spark, tables.dir), [expected])


def test_top_coefficients_are_written_to_mode_specific_table(spark, tables, tmp_path):
    best_params = select_best_params(grid_scores(tables))
    model = fit_reference_linear(
        tables.train, best_params["reg_param"], best_params["elastic_net"]
    )
    scaled = zip(
        model.inputs.names,
        model.coefficients * deviation(model.inputs(tables.train), ddof=1),
        strict=True,
    )
    top = sorted(scaled, key=lambda term: (-round(abs(term[1]), 9), term[0]))[:10]
    expected = [
        {"place": rank, "feature_name": name, "scaled_coefficient": value}
        for rank, (name, value) in enumerate(top, start=1)
    ]
    assert_rows_equal(
        tuning.tuned_top_coefficients(spark, tables.dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/top_coefficients_scaled").read(), expected
    )


def test_best_model_diagnostics_in_every_mode(spark, tables, tmp_path):
    actual = tuning.tuned_model_diagnostics(spark, tables.dir, str(tmp_path))
    assert actual.count() == 3 * (10 + 30)
    for mode in Mode:
        pca = ReferencePCA(tables.train) if mode is Mode.PCA else None
        best_params = select_best_params(
            grid_scores(tables, pca.k) if pca else grid_scores(tables)
        )
        model = fit_reference_linear(
            tables.train, best_params["reg_param"], best_params["elastic_net"], pca
        )
        mode_df = actual.where(f"prep_mode = {mode.value}")
        coefficients_df = mode_df.where("report = 'coefficient'").select(
            "position", "input_name", "coefficient"
        )
        assert_rows_equal(
            coefficients_df.toDF("place", "feature_name", "coefficient"),
            brute_force.get_top_ten_coefficients(tables.train, model, mode),
        )
        histogram_df = mode_df.where("report = 'residual'").selectExpr(
            "position - 1 AS bin", "bin_low", "n_rows"
        )
        assert_rows_equal(
            histogram_df,
            brute_force.compute_residual_histogram(tables.test, model).drop(
                columns="bin_high"
            ),
        )
        written_df = (
            VersionedTable(spark, f"{tmp_path}/winner_{mode.name.lower()}")
            .read()
            .drop("n_components")
        )
        assert_rows_equal(
            written_df,
            [best_params | compute_split_metrics(tables.train, tables.test, model)],
        )


def test_pca_explained_variance(spark, tables, tmp_path):
    pca = ReferencePCA(tables.train)
    variance_ratios = pca.variances / pca.variances.sum()
    expected = pd.DataFrame(
        {"component": range(1, len(variance_ratios) + 1), "explained": variance_ratios}
    )
    expected = expected.assign(
        cumulative=variance_ratios.cumsum(),
        n_features=len(variance_ratios),
        optimal_k=pca.k,
    )
    assert_rows_equal(
        components.pca_variance_report(spark, tables.dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/explained_variance").read(), expected
    )


def test_loadings_are_orthonormal_eigenvectors(spark, tables):
    pca = ReferencePCA(tables.train)
    actual = components.pca_loadings(spark, tables.dir).toPandas()
    loadings = actual.pivot(index="feature_name", columns="component", values="loading")
    vectors = loadings.loc[pca.design.names].to_numpy()
    eigenvalues = actual.groupby("component").eigenvalue.first().to_numpy()
    np.testing.assert_allclose(eigenvalues, pca.variances[: pca.k])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(pca.k), atol=1e-9)
    np.testing.assert_allclose(
        np.cov(pca.scaled.T) @ vectors, vectors * eigenvalues, atol=1e-9
    )


def test_pca_projection(spark, tables):
    pca = ReferencePCA(tables.train)
    actual = (
        components.pca_projection(spark, tables.dir)
        .toPandas()
        .sort_values("student_id")
    )
    students = tables.usable.sort_values("student_id")
    coordinates = np.vstack(actual.pca_features)
    expected = pca(students)
    assert (
        actual[["student_id", "side"]].values.tolist()
        == students[["student_id", "side"]].values.tolist()
    )
    np.testing.assert_allclose(
        coordinates * np.sign((coordinates * expected).sum(axis=0)), expected, atol=1e-6
    )
    np.testing.assert_allclose(
        actual.projection_length, np.linalg.norm(expected, axis=1)
    )


def test_pca_coefficients_by_feature(spark, tables):
    pca = ReferencePCA(tables.train)
    coefficients = (
        pca.loadings @ fit_reference_linear(tables.train, inputs=pca).coefficients
    )
    expected = pd.DataFrame(
        {"feature_name": pca.design.names, "scaled_coefficient": coefficients}
    )
    assert_rows_equal(
        components.pca_coefficients_by_feature(spark, tables.dir), expected
    )


def test_seed_stability(spark, tables):
    expected = []
    for seed in range(1, 11):
        digests = np.array(
            [
                hashlib.md5(f"{seed}|{key}".encode()).hexdigest()
                for key in tables.usable.student_id
            ]
        )
        train, test = (
            tables.usable[digests < "cccccccc"],
            tables.usable[digests >= "cccccccc"],
        )
        metrics = {
            f"{name}_test": value
            for name, value in brute_force.compute_metrics(
                test, fit_reference_linear(train)(test)
            ).items()
        }
        expected.append(
            {"seed": seed, "n_train": len(train), "n_test": len(test), **metrics}
        )
    assert_rows_equal(experiments.split_seed_stability(spark, tables.dir), expected)


def test_learning_curve(spark, tables):
    expected = []
    for percent in (5, 10, 25, 50, 100):
        train = tables.train[tables.train.student_id // 5 % 100 < percent]
        model = fit_reference_linear(train)
        metrics = {
            "rmse_train": rmse(train, model(train)),
            "rmse_test": rmse(tables.test, model(tables.test)),
        }
        expected.append(
            {
                "pct": percent,
                "n_train": len(train),
                "n_features": len(model.coefficients),
                **metrics,
            }
        )
    assert_rows_equal(
        experiments.sample_size_learning_curve(spark, tables.dir), expected
    )


def test_derived_feature_ablation(spark, tables):
    derived = ["stem_ratio", "test_score_avg"]
    expected = []
    for name, included_features in {
        "neither": [],
        derived[0]: derived[:1],
        derived[1]: derived[1:],
        "both": derived,
    }.items():
        model = fit_reference_linear(
            tables.train,
            inputs=DesignMatrix(
                tables.train, numbers=[*FEATURES.numbers[:-2], *included_features]
            ),
        )
        test_metrics = brute_force.compute_metrics(tables.test, model(tables.test))
        rmse_train = rmse(tables.train, model(tables.train))
        metrics = {
            "rmse_train": rmse_train,
            "rmse_test": test_metrics["rmse"],
            "r2_test": test_metrics["r2"],
        }
        expected.append(
            {"feature_set": name, "n_features": len(model.coefficients), **metrics}
        )
    assert_rows_equal(experiments.derived_feature_ablation(spark, tables.dir), expected)


def test_input_column_ablation(spark, tables):
    baseline_rmse = rmse(tables.test, fit_reference_linear(tables.train)(tables.test))
    expected = []
    for name in ANSWER_COLUMNS:
        dropped_columns = (
            {name, "stem_ratio", "test_score_avg"}
            if name.startswith("test_score")
            else {name}
        )
        remaining_columns = (
            [column for column in group if column not in dropped_columns]
            for group in (FEATURES.categories, FEATURES.numbers)
        )
        model = fit_reference_linear(
            tables.train, inputs=DesignMatrix(tables.train, *remaining_columns)
        )
        rmse_test = rmse(tables.test, model(tables.test))
        metrics = {"rmse_test": rmse_test, "rmse_rise": rmse_test - baseline_rmse}
        expected.append(
            {"column_name": name, "n_features": len(model.coefficients), **metrics}
        )
    assert_rows_equal(experiments.input_column_ablation(spark, tables.dir), expected)


def test_ablation_identifies_the_only_predictive_column(spark, tmp_path):
    scores = np.random.default_rng(0).uniform(0, 100, 1000)
    records = [
        {**row, "test_score_math": score, "gpa": score / 25}
        for row, score in zip(made_up.make_students(1000), scores, strict=True)
    ]
    actual = experiments.input_column_ablation(
        spark, str(made_up.write_tables(tmp_path, students=records))
    )
    rmse_increases = dict(actual.select("column_name", "rmse_rise").collect())
    assert rmse_increases.pop("test_score_math") > 0.8 * np.std(scores / 25)
    assert max(rmse_increases.values()) < 0.01


def test_collinearity(spark, tables):
    expected = []
    for name in FEATURES.numbers:
        train = tables.train.assign(gpa=tables.train[name])
        model = fit_reference_linear(
            train,
            0.0,
            inputs=DesignMatrix(
                train, numbers=[other for other in FEATURES.numbers if other != name]
            ),
        )
        r2 = (
            brute_force.compute_metrics(train, model(train))["r2"]
            if train.gpa.nunique() > 1
            else None
        )
        vif = None if r2 is None or name.startswith("test_score") else 1 / (1 - r2)
        expected.append({"column_name": name, "r2": r2, "variance_inflation": vif})
    assert_rows_equal(profiling.feature_collinearity(spark, tables.dir), expected)


def test_out_of_fold_predictions(spark, tables):
    students = tables.usable.assign(fold=tables.usable.student_id % 5)
    expected = pd.concat(
        validation[["student_id", "fold", "gpa"]].assign(
            prediction=fit_reference_linear(students[students.fold != fold])(validation)
        )
        for fold, validation in students.drop_duplicates("student_id").groupby("fold")
    )
    assert_rows_equal(experiments.out_of_fold_predictions(spark, tables.dir), expected)
