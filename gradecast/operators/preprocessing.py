"""Feature vector assembly, scaling and PCA, all fitted from the moments of the training data."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradecast.functions import sql
from gradecast.functions.columns import column, string_array_literal
from gradecast.operators.encoding import get_category_values
from gradecast.operators.moments import Moments
from gradecast.spec import Mode, Slot

EXPLAINED_VARIANCE_THRESHOLD = 0.95

# Differences in explained variance ratio below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class FeatureMap:
    """Transforms a row into model inputs by scaling each slot as (value - origin) / unit, then optionally rotating.

    A unit of zero marks a slot that was constant in training. Such a slot always maps to ``constant_value``.
    """

    slots: tuple[Slot, ...]
    origin: np.ndarray
    unit: np.ndarray
    constant_value: float = 0.0
    rotation: np.ndarray | None = None

    @property
    def input_names(self) -> list[str]:
        if self.rotation is None:
            return [slot.name for slot in self.slots]
        return [f"PC{number}" for number in range(1, self.rotation.shape[1] + 1)]

    @property
    def matrix(self) -> np.ndarray:
        """The (n_slots, n_inputs) transformation matrix: the change in each input per unit increase in a slot."""
        scaling = np.diag(
            np.divide(
                1.0, self.unit, out=np.zeros_like(self.unit), where=self.unit != 0
            )
        )
        return scaling if self.rotation is None else scaling @ self.rotation

    def input_coefficients(self, slot_coefficients: np.ndarray) -> np.ndarray:
        """Convert per-slot coefficients to per-input coefficients for a linear model fitted on these inputs."""
        scaled = slot_coefficients * self.unit
        return scaled if self.rotation is None else scaled @ self.rotation

    def column(self) -> Column:
        """Return the model inputs as an array<double> column.

        Only the rotation runs outside the JVM, as one matrix multiplication per Arrow batch.
        """
        vector = F.expr(
            sql.array(map(self._slot_value, self.slots, self.origin, self.unit))
        )
        return (
            vector
            if self.rotation is None
            else _multiply_by_matrix(vector, self.rotation)
        )

    def source_column(self) -> Column:
        """Encode one double per source column, which is cheaper to transfer than one per input. See ``expand``."""

        def encode(name: str, is_category: bool) -> Column:
            return (
                F.array_position(
                    string_array_literal(get_category_values(self.slots, name)),
                    column(name),
                )
                if is_category
                else column(name)
            )

        return F.array(*(encode(*source).cast("double") for source in self._sources()))

    def expand(self, sources: pa.ListArray) -> np.ndarray:
        """Expand a batch of ``source_column`` values into an (n_inputs, n_rows) matrix."""
        by_source = dict(zip(self._sources(), by_position(sources), strict=True))
        category_codes = Counter()
        values = np.empty((len(self.slots), len(sources)))
        for slot, offset, scale, slot_values in zip(
            self.slots, self.origin, self.unit, values, strict=True
        ):
            source = by_source[slot.column, slot.is_indicator]
            if slot.is_indicator:
                category_codes[slot.column] += 1
                source = source == category_codes[slot.column]
            slot_values[:] = (source - offset) / scale if scale else self.constant_value
        return values if self.rotation is None else self.rotation.T @ values

    def _sources(self) -> list[tuple[str, bool]]:
        return list(
            dict.fromkeys((slot.column, slot.is_indicator) for slot in self.slots)
        )

    def _slot_value(self, slot: Slot, offset: float, scale: float) -> str:
        if scale == 0:
            return sql.double(self.constant_value)
        if slot.is_indicator:
            is_match = f"{sql.quote_identifier(slot.column)} <=> {sql.text(slot.value)}"
            return f"IF({is_match}, {sql.double((1 - offset) / scale)}, {sql.double((0 - offset) / scale)})"
        shifted = (
            f"({sql.cast(slot.column)} - {sql.double(offset)})"
            if offset
            else sql.cast(slot.column)
        )
        return shifted if scale == 1 else f"{shifted} / {sql.double(scale)}"


def by_position(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to an (array_length, n_rows) matrix, with NaN for null."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T
    )


def _multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        products = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(matrix)) @ matrix
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * matrix.shape[1], products.ravel()
        )

    return project(vector)


def build_identity_map(slots: tuple[Slot, ...]) -> FeatureMap:
    """Build a feature map that encodes indicators as 0 or 1 and leaves numeric features unchanged."""
    return FeatureMap(slots, np.zeros(len(slots)), np.ones(len(slots)))


def fit_standard_scaler(moments: Moments) -> FeatureMap:
    """Fit a scaler to unit sample standard deviation. Features are not centred, so zeros are preserved."""
    return FeatureMap(
        moments.slots, np.zeros(len(moments.slots)), moments.deviation(ddof=1)[:-1]
    )


def fit_min_max_scaler(moments: Moments) -> FeatureMap:
    """Fit a scaler that maps the training range to [0, 1]. Out-of-range values are not clipped."""
    return FeatureMap(
        moments.slots,
        moments.low[:-1],
        (moments.high - moments.low)[:-1],
        constant_value=0.5,
    )


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """All principal components of the scaled features, one per column of ``loadings``, by descending variance."""

    scaling: FeatureMap
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, moments: Moments) -> PrincipalComponents:
        variances, loadings = np.linalg.eigh(
            np.nan_to_num(moments.correlation()[:-1, :-1])
        )
        variances = np.maximum(variances[::-1], 0.0)
        loadings = loadings[:, ::-1]
        # Eigenvector signs are arbitrary. Make the largest-magnitude loading positive for deterministic results.
        max_abs_idx = np.abs(loadings).round(9).argmax(axis=0)
        signs = np.sign(loadings[max_abs_idx, np.arange(len(variances))])
        return cls(fit_standard_scaler(moments), variances, loadings * signs)

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio per component; empty if the total variance is zero."""
        return (
            self.variances / self.variances.sum()
            if self.variances.any()
            else np.zeros(0)
        )

    def fewest_holding(self, threshold: float = EXPLAINED_VARIANCE_THRESHOLD) -> int:
        """Return the number of components needed to explain ``threshold`` of the variance, or 0 if there is none."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a share of the variance lies above 0 and at most at 1, got {threshold}"
            )
        meets_threshold = np.cumsum(self.explained) >= threshold - _ROUNDING_TOLERANCE
        return int(meets_threshold.argmax()) + 1 if meets_threshold.any() else 0

    def projection(self, n_components: int | None = None) -> FeatureMap:
        """Return an uncentred projection onto the top components, by default enough to explain 95% of the variance."""
        selected = slice(
            self.fewest_holding() if n_components is None else n_components
        )
        has_variance = (
            self.variances[selected] > _ROUNDING_TOLERANCE * self.variances.sum()
        )
        return replace(self.scaling, rotation=self.loadings[:, selected] * has_variance)


def fit_feature_map(
    moments: Moments, mode: Mode, n_components: int | None = None
) -> FeatureMap:
    """Fit the preprocessing for ``mode``. ``n_components`` applies only to PCA."""
    if Mode(mode) is Mode.PCA:
        return PrincipalComponents.fit(moments).projection(n_components)
    return (
        fit_standard_scaler(moments)
        if mode == Mode.SCALED
        else build_identity_map(moments.slots)
    )
