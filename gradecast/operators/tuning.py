"""Grid search for the linear model by k-fold cross-validation, in a single scan.

Each fold's training moments are merged from the other folds, and its validation error is computed from its own moments.
Encoding, scaling, PCA and coefficients are refitted per fold and parameter combination without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from gradecast.functions.draws import N_FOLDS
from gradecast.operators.linear import LinearModel, Penalty, fit_linear
from gradecast.operators.moments import (
    Moments,
    leave_one_out,
    merge_moments,
    summarise_folds,
)
from gradecast.operators.preprocessing import FeatureMap, fit_feature_map
from gradecast.sources.frames import create_local_dataframe
from gradecast.spec import FeatureSpec, Mode

# Mean RMSEs within this tolerance are tied. Ties are broken by grid order.
TIE_TOLERANCE = 1e-7

_HYPERPARAMS_DDL = "reg_param double, elastic_net double, max_iter int"


class Hyperparams(NamedTuple):
    """One hyperparameter combination. Fits are solved exactly, so ``max_iter`` is recorded but has no effect."""

    reg_param: float
    elastic_net: float
    max_iter: int

    @property
    def penalty(self) -> Penalty:
        return Penalty(self.reg_param, self.elastic_net)


def build_param_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float], max_iters: Sequence[int]
) -> list[Hyperparams]:
    """Return the Cartesian product of the parameter values, with the first parameter varying slowest."""
    return [
        Hyperparams(*values) for values in product(reg_params, elastic_nets, max_iters)
    ]


PARAM_GRID = build_param_grid(
    reg_params=(0.0, 0.01, 0.1), elastic_nets=(0.0, 0.5, 1.0), max_iters=(50, 100)
)


class CrossValidationScore(NamedTuple):
    """Per-fold validation RMSE for one candidate; NaN where the validation or training set is empty."""

    setting: Hyperparams
    fold_rmse: list[float]

    @property
    def mean_rmse(self) -> float:
        valid_rmse = [rmse for rmse in self.fold_rmse if not math.isnan(rmse)]
        return fmean(valid_rmse) if valid_rmse else math.nan


@dataclass(frozen=True)
class TunedModel:
    """The best hyperparameters, their model refitted on the full training set, and the scores of all candidates."""

    setting: Hyperparams
    model: LinearModel
    inputs: FeatureMap
    train: Moments
    scores: list[CrossValidationScore]

    def setting_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, [self.setting], _HYPERPARAMS_DDL)

    def score_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of scores per candidate, numbered from 1 in grid order."""
        return create_local_dataframe(
            spark,
            [
                (i, *score.setting, score.fold_rmse, score.mean_rmse)
                for i, score in enumerate(self.scores, start=1)
            ],
            f"grid_no int, {_HYPERPARAMS_DDL}, fold_rmse array<double>, mean_rmse double",
        )


def tune_linear(
    train_df: DataFrame,
    spec: FeatureSpec,
    fold: Column,
    mode: Mode = Mode.SCALED,
    grid: Sequence[Hyperparams] = PARAM_GRID,
    n_folds: int = N_FOLDS,
) -> TunedModel:
    """Cross-validate the grid and refit the best candidate on ``train_df``. ``fold`` is the zero-based fold index."""
    return tune_on_folds(
        summarise_folds(train_df, spec, fold, n_folds), spec, mode, grid
    )


def tune_on_folds(
    folds: Sequence[Moments],
    spec: FeatureSpec,
    mode: Mode = Mode.SCALED,
    grid: Sequence[Hyperparams] = PARAM_GRID,
) -> TunedModel:
    """Run the ``tune_linear`` grid search on precomputed per-fold moments.

    For PCA, the number of components is selected once on the full training set and reused in every fold.
    """
    merged = merge_moments(folds, spec)
    feature_map = fit_feature_map(merged, mode)
    fold_errors = [
        _compute_validation_rmse(
            train,
            validation,
            fit_feature_map(train, mode, len(feature_map.input_names)),
            grid,
        )
        for train, validation in zip(leave_one_out(folds, spec), folds, strict=True)
    ]
    scores = [
        CrossValidationScore(params, [errors[params.penalty] for errors in fold_errors])
        for params in grid
    ]
    best_params = select_best_hyperparams(scores)
    return TunedModel(
        best_params,
        fit_linear(merged, best_params.penalty, feature_map),
        feature_map,
        merged,
        scores,
    )


def _compute_validation_rmse(
    train: Moments,
    validation: Moments,
    feature_map: FeatureMap,
    grid: Sequence[Hyperparams],
) -> dict[Penalty, float]:
    penalties = {params.penalty for params in grid}
    return {
        penalty: fit_linear(train, penalty, feature_map).rmse(validation)
        for penalty in penalties
    }


def select_best_hyperparams(scores: Sequence[CrossValidationScore]) -> Hyperparams:
    """Return the first candidate tied for the lowest mean RMSE, or the first overall if all scores are NaN."""
    min_rmse = min(
        (score.mean_rmse for score in scores if not math.isnan(score.mean_rmse)),
        default=math.nan,
    )
    return next(
        (
            score.setting
            for score in scores
            if score.mean_rmse <= min_rmse + TIE_TOLERANCE
        ),
        scores[0].setting,
    )
