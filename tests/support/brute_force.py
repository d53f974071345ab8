"""Naive in-memory reference implementations of the models. They share no code or algorithms with the library."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd

from gradecast.sources.tables import FEATURES


class DesignMatrix:
    """Encode rows as a feature matrix, using the column layout derived from the training set."""

    def __init__(
        self,
        train: pd.DataFrame,
        categories=FEATURES.categories,
        numbers=FEATURES.numbers,
    ):
        self.numbers = list(numbers)
        self.indicators = [
            (category, value)
            for category in categories
            for value, _ in sorted(
                Counter(train[category].dropna()).items(),
                key=lambda item: (-item[1], item[0]),
            )
        ]
        self.names = [
            f"{category}_{value}" for category, value in self.indicators
        ] + self.numbers

    def __call__(self, df: pd.DataFrame) -> np.ndarray:
        indicators = [
            df[category].to_numpy() == value for category, value in self.indicators
        ]
        return np.column_stack([*indicators, df[self.numbers].to_numpy(float)])


def deviation(matrix: np.ndarray, ddof: int) -> np.ndarray:
    has_variance = np.ptp(matrix, axis=0) > 0
    return np.where(
        has_variance, matrix.std(axis=0, ddof=min(ddof, len(matrix) - 1)), 0.0
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.array([1 / value if value else 0.0 for value in values])


class ReferencePCA:
    """PCA computed from the SVD of the scaled training matrix."""

    def __init__(self, train: pd.DataFrame, k: int | None = None):
        self.design = DesignMatrix(train)
        self.scale = _safe_reciprocal(deviation(self.design(train), ddof=1))
        self.scaled = self.design(train) * self.scale
        _, singular_values, components = np.linalg.svd(
            self.scaled - self.scaled.mean(axis=0), full_matrices=False
        )
        self.variances = singular_values**2 / (len(train) - 1)
        self.k = (
            k
            or int(np.argmax(np.cumsum(self.variances) / self.variances.sum() >= 0.95))
            + 1
        )
        self.loadings = components[: self.k].T

    def __call__(self, df: pd.DataFrame) -> np.ndarray:
        return self.design(df) * self.scale @ self.loadings


@dataclass
class ReferenceLinearModel:
    inputs: DesignMatrix | ReferencePCA
    coefficients: np.ndarray
    intercept: float

    def __call__(self, df: pd.DataFrame) -> np.ndarray:
        return self.inputs(df) @ self.coefficients + self.intercept


def fit_reference_linear(
    train: pd.DataFrame, reg_param: float = 0.1, elastic_net: float = 0.0, inputs=None
) -> ReferenceLinearModel:
    inputs = inputs or DesignMatrix(train)
    x, y = inputs(train), train.gpa.to_numpy()
    scale = _safe_reciprocal(deviation(x, ddof=0))
    standardised_coefficients = np.zeros(x.shape[1])
    if np.ptp(y) > 0:
        z = (x - x.mean(axis=0)) * scale / np.sqrt(len(y))
        y_centred = (y - y.mean()) / np.sqrt(len(y))
        l1 = reg_param * elastic_net
        l2 = reg_param * (1 - elastic_net) / y.std()
        standardised_coefficients = solve_penalised_least_squares(z, y_centred, l1, l2)
    coefficients = standardised_coefficients * scale
    return ReferenceLinearModel(
        inputs, coefficients, y.mean() - x.mean(axis=0) @ coefficients
    )


def solve_penalised_least_squares(
    z: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Solve the L2-augmented least squares problem, using proximal gradient descent if there is an L1 penalty."""
    z, y = np.vstack([z, np.sqrt(l2) * np.eye(z.shape[1])]), np.append(
        y, np.zeros(z.shape[1])
    )
    if l1 == 0:
        return np.linalg.lstsq(z, y, rcond=1e-7)[0]
    gram, target = z.T @ z, z.T @ y
    step_size = 1 / np.linalg.norm(gram, 2)
    solution = np.zeros(z.shape[1])
    for _ in range(1_000_000):
        updated = solution + step_size * (target - gram @ solution)
        previous = solution
        solution = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        if np.abs(solution - previous).max() < 1e-14:
            break
    return solution


def rmse(df: pd.DataFrame, predictions: np.ndarray) -> float | None:
    return (
        float(np.sqrt(np.mean((df.gpa.to_numpy() - predictions) ** 2)))
        if len(df)
        else None
    )


def compute_metrics(df: pd.DataFrame, predictions: np.ndarray) -> dict:
    error = rmse(df, predictions)
    return {
        "rmse": error,
        "mae": np.abs(df.gpa - predictions).mean(),
        "r2": 1 - error**2 / df.gpa.var(ddof=0),
    }


def compute_split_metrics(train: pd.DataFrame, test: pd.DataFrame, model) -> dict:
    metrics = {
        "train": compute_metrics(train, model(train)),
        "test": compute_metrics(test, model(test)),
    }
    return {
        f"{name}_{split}": round(metrics[split][name], 4)
        for name in ("rmse", "mae", "r2")
        for split in metrics
    }


def get_top_ten_coefficients(
    train: pd.DataFrame, model: ReferenceLinearModel, mode: int
) -> pd.DataFrame:
    """Return a mode's top ten coefficients by magnitude. PCA uses absolute values, as component signs are arbitrary."""
    if mode == 3:
        terms = {
            f"PC{number}": abs(value)
            for number, value in enumerate(model.coefficients, start=1)
        }
    else:
        scale = deviation(model.inputs(train), ddof=1) if mode == 2 else 1
        terms = dict(zip(model.inputs.names, model.coefficients * scale, strict=True))
    names = sorted(terms, key=lambda name: (-round(abs(terms[name]), 9), name))[:10]
    return pd.DataFrame(
        {
            "place": range(1, 11),
            "feature_name": names,
            "coefficient": map(terms.get, names),
        }
    )


def compute_residual_histogram(
    df: pd.DataFrame, model: ReferenceLinearModel
) -> pd.DataFrame:
    counts, edges = np.histogram(df.gpa - model(df), bins=30)
    return pd.DataFrame(
        {
            "bin": range(30),
            "bin_low": edges[:-1],
            "bin_high": edges[1:],
            "n_rows": counts,
        }
    )


def estimate_density(
    values: np.ndarray, points: np.ndarray
) -> tuple[float, np.ndarray]:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_sums = np.array(
        [np.exp(-0.5 * ((point - values) / bandwidth) ** 2).sum() for point in points]
    )
    return bandwidth, kernel_sums / (len(values) * bandwidth * np.sqrt(2 * np.pi))


def estimate_joint_density(pairs: np.ndarray, points: np.ndarray) -> np.ndarray:
    kernel_cov = np.cov(pairs.T) * len(pairs) ** (-1 / 3)
    whitening = np.linalg.cholesky(np.linalg.inv(kernel_cov))
    points_x, points_y = (points @ whitening).T
    kernel_sums = sum(
        np.exp(-0.5 * ((points_x - x) ** 2 + (points_y - y) ** 2))
        for x, y in pairs @ whitening
    )
    return kernel_sums / (len(pairs) * 2 * np.pi * np.sqrt(np.linalg.det(kernel_cov)))


def predict_with_tree(
    x, y, x_eval, depth: int, min_leaf: int = 1, rng=None
) -> np.ndarray:
    """Fit an exact-split regression tree and score ``x_eval``. With ``rng``, sample a third of the features per node."""
    predictions = np.full(len(x_eval), y.mean())
    if depth == 0 or len(y) < 2 * min_leaf or np.ptp(y) == 0:
        return predictions
    features = (
        np.arange(x.shape[1])
        if rng is None
        else rng.choice(x.shape[1], -(-x.shape[1] // 3), replace=False)
    )
    order = np.argsort(x[:, features], axis=0)
    values = np.take_along_axis(x[:, features], order, axis=0)
    left_sums = np.cumsum((y - y.mean())[order], axis=0)[:-1]
    n_left = np.arange(1, len(y))[:, None]
    is_valid_split = (
        (values[:-1] < values[1:])
        & (n_left >= min_leaf)
        & (len(y) - n_left >= min_leaf)
    )
    gains = np.where(is_valid_split, left_sums**2 / (n_left * (len(y) - n_left)), 0)
    if gains.max() == 0:
        return predictions
    best_row, best_col = np.unravel_index(gains.argmax(), gains.shape)
    threshold = values[best_row : best_row + 2, best_col].mean()
    for is_left in (True, False):
        fit_mask, eval_mask = (
            (matrix[:, features[best_col]] <= threshold) == is_left
            for matrix in (x, x_eval)
        )
        predictions[eval_mask] = predict_with_tree(
            x[fit_mask], y[fit_mask], x_eval[eval_mask], depth - 1, min_leaf, rng
        )
    return predictions


def predict_with_tree_model(
    name: str,
    x: np.ndarray,
    y: np.ndarray,
    x_eval: np.ndarray,
    n_boosted_trees: int = 50,
):
    if name == "DecisionTree":
        return predict_with_tree(x, y, x_eval, depth=10, min_leaf=5)
    if name == "RandomForest":
        rng = np.random.default_rng(0)
        samples = [rng.integers(len(y), size=int(0.8 * len(y))) for _ in range(20)]
        return np.mean(
            [
                predict_with_tree(x[idx], y[idx], x_eval, depth=5, rng=rng)
                for idx in samples
            ],
            axis=0,
        )
    return predict_boosting_stages(x, y, x_eval, n_boosted_trees)[-1]


def predict_boosting_stages(
    x: np.ndarray, y: np.ndarray, x_eval: np.ndarray, n_trees: int = 50
) -> list[np.ndarray]:
    """Return the predictions for ``x_eval`` after each boosting iteration."""
    x_all = np.vstack([x, x_eval])
    stages = [predict_with_tree(x, y, x_all, depth=5)]
    for _ in range(n_trees - 1):
        stages.append(
            stages[-1]
            + 0.1 * predict_with_tree(x, 2 * (y - stages[-1][: len(y)]), x_all, depth=5)
        )
    return [predictions[len(y) :] for predictions in stages]
