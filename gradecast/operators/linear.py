"""Linear models that are fitted from moments, applied as a column expression, and stored as a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions import sql
from gradecast.operators.elastic_net import solve, solve_ridge
from gradecast.operators.encoding import get_category_values
from gradecast.operators.moments import Moments
from gradecast.operators.preprocessing import FeatureMap
from gradecast.sources.frames import create_local_dataframe
from gradecast.spec import Slot

INTERCEPT = "(intercept)"
ZERO_TOLERANCE = 1e-9

# Ridge models with more slots are solved iteratively, reaching the same optimum without a feature-by-feature matrix.
_MAX_FACTORED_SLOTS = 256

MODEL_DDL = "slot int, feature_name string, source_column string, category_value string, coefficient double"


class Penalty(NamedTuple):
    """Regularisation parameters, equivalent to MLlib's ``regParam`` and ``elasticNetParam``.

    A fit minimises MSE/2 + reg_param * (elastic_net * sum|b| + (1 - elastic_net) * sum(b^2) / (2 sy)), where b is a
    coefficient times its input's population standard deviation and sy is the label's. The intercept is not penalised.
    """

    reg_param: float
    elastic_net: float = 0.0


RIDGE = Penalty(0.1)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model on the unscaled slots. Without training rows, the intercept is NaN and predictions are null."""

    slots: tuple[Slot, ...]
    coefficients: np.ndarray
    intercept: float

    @property
    def is_fitted(self) -> bool:
        return not math.isnan(self.intercept)

    def prediction(self) -> Column:
        """Return the prediction expression, which requires the slots' source columns."""
        return _build_prediction_column([self], choice="0")

    def contributions(self, columns: Sequence[str], train: Moments) -> Column:
        """Return each source column's contribution to a row's prediction, relative to the training mean."""
        effects_at_mean = self.coefficients * train.on(self.slots).mean[:-1]

        def contribution(col_name: str) -> Column:
            positions = [
                position
                for position, slot in enumerate(self.slots)
                if slot.column == col_name
            ]
            slots = tuple(self.slots[position] for position in positions)
            return LinearModel(
                slots, self.coefficients[positions], -effects_at_mean[positions].sum()
            ).prediction()

        raw_contributions = F.array(*map(contribution, columns))
        return F.transform(
            raw_contributions,
            lambda x: F.when(F.abs(x) < ZERO_TOLERANCE, 0.0).otherwise(x),
        )

    def squared_error(self, moments: Moments) -> float:
        """Compute the sum of squared residuals for any dataset from its moments alone."""
        aligned = moments.on(self.slots)
        weights = np.append(-self.coefficients, 1.0)
        variance = max(weights @ aligned.covariance_times(weights), 0.0)
        return float(
            moments.n_rows * (variance + (weights @ aligned.mean - self.intercept) ** 2)
        )

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error, or NaN if there are no rows."""
        return (
            math.sqrt(self.squared_error(moments) / moments.n_rows)
            if moments.n_rows
            else math.nan
        )

    def r2(self, moments: Moments) -> float:
        """Return R-squared relative to the evaluated data's own label mean, or NaN if the label is constant."""
        variance = moments.deviation(ddof=0)[-1] ** 2
        return 1 - self.rmse(moments) ** 2 / variance if variance else math.nan

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the encoding and coefficients to a DataFrame, intercept last. Empty if the model is not fitted."""
        terms = zip(
            (*self.slots, Slot(INTERCEPT)),
            (*self.coefficients, self.intercept),
            strict=True,
        )
        records = [
            (position, slot.name, *slot, coefficient)
            for position, (slot, coefficient) in enumerate(terms)
        ]
        return create_local_dataframe(
            spark, records if self.is_fitted else [], MODEL_DDL
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        terms = sorted(df.collect(), key=lambda term: term.slot)
        intercept = terms.pop().coefficient if terms else math.nan
        slots = tuple(Slot(term.source_column, term.category_value) for term in terms)
        return cls(slots, np.array([term.coefficient for term in terms]), intercept)


def fit_linear(
    train: Moments,
    penalty: Penalty = RIDGE,
    inputs: FeatureMap | None = None,
    min_deviation: float = 0.0,
) -> LinearModel:
    """Fit the exact optimum on ``inputs`` (by default the unscaled features) and map it back to the unscaled slots.

    Inputs that are constant, or whose standard deviation is below ``min_deviation``, get a zero coefficient.
    """
    if penalty.reg_param < 0 or not 0 <= penalty.elastic_net <= 1:
        raise ValueError(
            f"reg_param is at least 0 and elastic_net between 0 and 1, got {penalty}"
        )
    label_std = train.deviation(ddof=0)[-1]
    coefficients = np.zeros(len(train.slots))
    if label_std > min_deviation:
        l1 = penalty.reg_param * penalty.elastic_net
        l2 = penalty.reg_param * (1 - penalty.elastic_net) / label_std
        is_plain_ridge = l2 > 0 == l1 and (inputs is None or inputs.rotation is None)
        if is_plain_ridge and len(train.slots) > _MAX_FACTORED_SLOTS:
            coefficients = _solve_ridge_iteratively(train, l2, min_deviation)
        else:
            basis = np.eye(len(train.slots)) if inputs is None else inputs.matrix
            coefficients = _solve_by_factorization(train, basis, l1, l2, min_deviation)
    return LinearModel(
        train.slots,
        coefficients,
        float(train.mean[-1] - train.mean[:-1] @ coefficients),
    )


def _solve_by_factorization(
    train: Moments, basis: np.ndarray, l1: float, l2: float, min_deviation: float
) -> np.ndarray:
    covariance = train.covariance(ddof=0)
    input_cov = basis.T @ covariance[:-1, :-1] @ basis
    input_label_cov = basis.T @ covariance[:-1, -1]
    std = np.sqrt(np.maximum(np.diag(input_cov), 0.0))
    weights = np.zeros(len(std))
    if (active := std > min_deviation).any():
        scale = std[active]
        correlation = input_cov[np.ix_(active, active)] / np.outer(scale, scale)
        weights[active] = (
            solve(correlation, input_label_cov[active] / scale, l1, l2) / scale
        )
    return basis @ weights


def _solve_ridge_iteratively(
    train: Moments, l2: float, min_deviation: float
) -> np.ndarray:
    std = train.deviation(ddof=0)[:-1]
    inverse_std = np.divide(1.0, std, out=np.zeros_like(std), where=std > min_deviation)

    def matvec(weights: np.ndarray, label_weight: float = 0.0) -> np.ndarray:
        return (
            inverse_std
            * train.covariance_times(np.append(inverse_std * weights, label_weight))[
                :-1
            ]
        )

    return inverse_std * solve_ridge(
        matvec, matvec(np.zeros(len(inverse_std)), label_weight=1.0), l2
    )


def fit_mean_baseline(train: Moments) -> LinearModel:
    """Fit a baseline model that always predicts the mean training label."""
    return fit_linear(train.on(()))


def predict_by_model_index(
    models: Sequence[LinearModel], model_index_col: str
) -> Column:
    """Predict each row using the model whose index in ``models`` is given by ``model_index_col``."""
    return _build_prediction_column(
        models, choice=sql.quote_identifier(model_index_col)
    )


def _build_prediction_column(models: Sequence[LinearModel], choice: str) -> Column:
    """Build a prediction expression with one term per source column, for any number of models and category values.

    No feature vector is built, and the generated code stays small enough for the JIT compiler.
    """
    model_weights = [
        dict(zip(model.slots, model.coefficients, strict=True)) for model in models
    ]
    slots = list(dict.fromkeys(slot for model in models for slot in model.slots))

    def select_by_model(model_exprs: Iterable[str]) -> str:
        return f"{sql.array(model_exprs)}[{choice}]"

    def build_term(col_name: str) -> str:
        values = get_category_values(slots, col_name)
        if not values:
            return f"{select_by_model(sql.double(weights.get(Slot(col_name), 0.0)) for weights in model_weights)} * {sql.cast(col_name)}"
        weight_arrays = (
            sql.array(
                sql.double(weights.get(Slot(col_name, value), 0.0)) for value in values
            )
            for weights in model_weights
        )
        weight_map = select_by_model(
            f"map_from_arrays({sql.array(map(sql.text, values))}, {weight_array})"
            for weight_array in weight_arrays
        )
        return f"coalesce(try_element_at({weight_map}, {sql.quote_identifier(col_name)}), 0D)"

    intercept = select_by_model(sql.double(model.intercept) for model in models)
    return F.expr(
        " + ".join(
            [intercept, *map(build_term, dict.fromkeys(slot.column for slot in slots))]
        )
    )


def zero_out_rounding_noise(values: np.ndarray | float) -> np.ndarray | float:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly zero, for reporting."""
    return np.where(np.abs(values) < ZERO_TOLERANCE, 0.0, values)[()]


def build_coefficient_report(model_df: DataFrame) -> DataFrame:
    """Return a model's feature names and coefficients with rounding noise zeroed out, keeping any extra columns."""
    cleaned = F.when(F.abs("coefficient") < ZERO_TOLERANCE, 0.0).otherwise(
        F.col("coefficient")
    )
    return model_df.drop("slot", "source_column", "category_value").withColumn(
        "coefficient", cleaned
    )


def get_top_coefficients(
    spark: SparkSession, model: LinearModel, inputs: FeatureMap, k: int = 10
) -> DataFrame:
    """Return (place, feature_name, coefficient) for the top ``k`` inputs by absolute coefficient, then by name."""
    terms = zip(
        inputs.input_names,
        zero_out_rounding_noise(inputs.input_coefficients(model.coefficients)),
        strict=True,
    )
    # Round the magnitudes so floating-point noise cannot break ties, e.g. between a binary category's two indicators.
    ranked = (
        sorted(terms, key=lambda term: (-round(abs(term[1]), 11), term[0]))
        if model.is_fitted
        else []
    )
    records = [(rank, *term) for rank, term in enumerate(ranked[:k], start=1)]
    return create_local_dataframe(
        spark, records, "place int, feature_name string, coefficient double"
    )
