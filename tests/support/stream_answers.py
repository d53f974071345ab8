"""Expected final outputs of the model-based streaming queries, computed in batch over the full tables."""

import numpy as np
import pandas as pd

from gradecast.sources.tables import FEATURES
from tests.support.brute_force import fit_reference_linear
from tests.support.tables import Tables, filter_finite, add_derived_features


def week_start(timestamps: pd.Series) -> pd.Series:
    return (timestamps - pd.to_timedelta(timestamps.dt.weekday, unit="D")).dt.date


def _score_forms(tables: Tables) -> pd.DataFrame:
    forms = filter_finite(
        add_derived_features(tables.frame("student_intake")), FEATURES.numbers
    )
    return forms.assign(
        prediction=fit_reference_linear(tables.usable)(forms)
    ).sort_values(["submitted_at", "submission_id"])


def expected_latest_predictions(tables: Tables) -> pd.DataFrame:
    latest = _score_forms(tables).drop_duplicates("student_id", keep="last")
    return latest[["student_id", "submission_id", "prediction"]]


def expected_weekly_errors(tables: Tables) -> pd.DataFrame:
    reports = filter_finite(
        tables.frame("gpa_reports").drop_duplicates("report_id"), ["gpa"]
    ).sort_values("reported_at")
    forms = _score_forms(tables)
    joined = pd.merge_asof(
        reports, forms, left_on="reported_at", right_on="submitted_at", by="student_id"
    )
    residuals = (joined.gpa - joined.prediction).groupby(
        week_start(joined.reported_at).rename("week_start")
    )
    return residuals.agg(
        n_reports="size",
        n_matched="count",
        mean_residual="mean",
        mae=lambda values: values.abs().mean(),
        rmse=lambda values: np.sqrt((values**2).mean()),
    ).reset_index()


def coefficients(tables: Tables) -> pd.DataFrame:
    model = fit_reference_linear(tables.usable)
    names = [*model.inputs.names, "(intercept)"]
    values = [*model.coefficients, model.intercept]
    return pd.DataFrame(
        {"feature_name": names, "coefficient": values, "n_train": len(tables.usable)}
    )
