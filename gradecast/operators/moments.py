"""Single-pass sufficient statistics for scaling, PCA and all linear models.

Each task aggregates the cross-products of its one-hot indicators and numeric columns. Partial aggregates from
different tasks, folds or micro-batches merge exactly, even if they contain different category values. This avoids a
separate vocabulary pass and any shuffle of input rows, and allows refitting on another union of subsets without a
rescan.

Indicators are never materialized as columns. Their cross-products are stored as sparse co-occurrence counts, so the
moments grow linearly rather than quadratically with category cardinality.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import columns_to_array
from gradecast.operators.encoding import order_slots_by_frequency
from gradecast.spec import FeatureSpec, Slot

# Maximum number of partial aggregates per subset that reach the final merge.
FAN_IN = 64

MOMENTS_DDL = (
    "key bigint, part int, n_rows bigint, columns array<string>, values array<string>, total array<double>, "
    "low array<double>, high array<double>, products array<double>, pairs array<bigint>, pair_counts array<double>"
)
_ARRAY_FIELDS = ("total", "low", "high", "products", "pairs", "pair_counts")

# Multiplier for packing two slot indices into one integer.
_PAIR_BASE = 1 << 32

# (grouping key, subset index), where the key identifies e.g. a school or a fold.
GroupKey = tuple[int, int]


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, sums, min/max and cross-products for the feature ``slots``, followed by the label.

    ``products`` holds the centred cross-products of every column with each numeric column. ``pairs`` holds the
    distinct packed index pairs of co-occurring indicators, and ``pair_counts`` the row count for each pair.
    """

    slots: tuple[Slot, ...]
    n_rows: int
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    @classmethod
    def of(
        cls,
        spec: FeatureSpec,
        indicators: Sequence[Slot],
        codes: np.ndarray,
        measures: np.ndarray,
    ) -> Moments:
        """Compute the moments of a non-empty batch, creating slots only for the indicators observed in it.

        ``codes`` has one column per categorical feature, holding an index into ``indicators`` or -1 for null.
        """
        not_null = codes >= 0
        counts = np.bincount(codes[not_null], minlength=len(indicators))
        observed = np.flatnonzero(counts)
        counts = counts[observed]
        codes = np.searchsorted(observed, codes)
        total = measures.sum(axis=0)
        centred = measures - total / len(measures)
        row_idx = np.nonzero(not_null)[0]
        slot_idx = codes[not_null]
        indicator_products = np.column_stack(
            [np.bincount(slot_idx, col[row_idx], len(observed)) for col in centred.T]
        )
        first, second = np.triu_indices(codes.shape[1], 1)
        packed_pairs = (codes[:, first] * _PAIR_BASE + codes[:, second])[
            not_null[:, first] & not_null[:, second]
        ]
        pairs, pair_counts = np.unique_counts(packed_pairs)
        return cls(
            (*(indicators[index] for index in observed), *map(Slot, spec.numbers)),
            len(measures),
            np.append(counts, total),
            np.append(counts == len(measures), measures.min(axis=0)),
            np.append(counts > 0, measures.max(axis=0)),
            np.vstack([indicator_products, centred.T @ centred]),
            pairs,
            pair_counts.astype(float),
        )

    @classmethod
    def empty(cls, spec: FeatureSpec) -> Moments:
        zeros = np.zeros(len(spec.measures))
        slots = tuple(map(Slot, spec.numbers))
        return cls(
            slots,
            0,
            zeros,
            zeros,
            zeros,
            np.outer(zeros, zeros),
            np.zeros(0, np.int64),
            np.zeros(0),
        )

    @property
    def mean(self) -> np.ndarray:
        return self.total / (self.n_rows or np.nan)

    @cached_property
    def _is_number(self) -> np.ndarray:
        return _get_numeric_mask(self.slots)

    @property
    def _varies(self) -> np.ndarray:
        """Mask of non-constant columns. Uses min/max because sums are subject to floating-point error."""
        return self.low < self.high

    def deviation(self, ddof: int) -> np.ndarray:
        """Return the population (``ddof=0``) or sample (``ddof=1``) standard deviations."""
        scatter = self.total * (self.n_rows - self.total) / max(self.n_rows, 1)
        scatter[self._is_number] = np.diag(self.products[self._is_number])
        return np.sqrt(scatter * self._varies / max(self.n_rows - ddof, 1))

    def covariance(self, ddof: int) -> np.ndarray:
        """Return the dense covariance matrix, with exact zeros for constant columns.

        See ``covariance_times`` for high-dimensional features.
        """
        scatter = np.diag(self.total)
        first, second = np.divmod(self.pairs, _PAIR_BASE)
        scatter[first, second] = scatter[second, first] = self.pair_counts
        scatter -= np.outer(self.total, self.total) / max(self.n_rows, 1)
        scatter[:, self._is_number], scatter[self._is_number] = (
            self.products,
            self.products.T,
        )
        return (
            scatter * np.outer(self._varies, self._varies) / max(self.n_rows - ddof, 1)
        )

    def covariance_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by a vector without materializing the matrix."""
        vector = vector * self._varies
        is_numeric = self._is_number
        n_rows = max(self.n_rows, 1)
        indicator_vec = vector * ~is_numeric
        result = (
            self.total * (indicator_vec - self.total @ indicator_vec / n_rows)
            + self.products @ vector[is_numeric]
        )
        first, second = np.divmod(self.pairs, _PAIR_BASE)
        for row_idx, col_idx in ((first, second), (second, first)):
            result += np.bincount(
                row_idx, self.pair_counts * vector[col_idx], len(vector)
            )
        result[is_numeric] = vector @ self.products
        return result * self._varies / n_rows

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        std_dev = self.deviation(ddof=0)
        std_dev[std_dev == 0] = np.nan
        return np.clip(self.covariance(ddof=0) / np.outer(std_dev, std_dev), -1.0, 1.0)

    def on(self, slots: Sequence[Slot]) -> Moments:
        """Reindex the moments to ``slots``, filling unseen indicators with zeros."""
        return (
            self
            if tuple(slots) == self.slots
            else self._picked(slots, label_position=len(self.slots))
        )

    def without(self, columns: Collection[str]) -> Moments:
        """Return the moments without the slots derived from ``columns``."""
        return self.on([slot for slot in self.slots if slot.column not in columns])

    def with_label(self, slot: Slot) -> Moments:
        """Return the moments with the numeric ``slot`` as the label and the remaining slots as features."""
        return self._picked(
            [other for other in self.slots if other != slot], self.slots.index(slot)
        )

    def _picked(self, slots: Sequence[Slot], label_position: int) -> Moments:
        positions = {slot: position for position, slot in enumerate(self.slots)}
        indices = np.array(
            [*(positions.get(slot, -1) for slot in slots), label_position]
        )
        is_known = indices >= 0
        is_numeric = _get_numeric_mask(slots)
        total, low, high = (
            values[indices] * is_known for values in (self.total, self.low, self.high)
        )
        numeric_indices = (np.cumsum(self._is_number) - 1)[indices[is_numeric]]
        products = self.products[np.ix_(indices, numeric_indices)] * np.outer(
            is_known, is_known[is_numeric]
        )
        old_to_new = np.full(len(self.total), -1)
        old_to_new[indices[is_known]] = np.flatnonzero(is_known)
        first, second = np.sort(
            old_to_new[np.stack(np.divmod(self.pairs, _PAIR_BASE))], axis=0
        )
        pairs, pair_counts = (
            values[first >= 0]
            for values in (first * _PAIR_BASE + second, self.pair_counts)
        )
        return Moments(
            tuple(slots), self.n_rows, total, low, high, products, pairs, pair_counts
        )

    def laid_out(self, spec: FeatureSpec) -> Moments:
        """Reindex to this data's feature layout: indicators by frequency, then flags and numeric features."""
        counts = dict(zip(self.slots, self.total[:-1].tolist(), strict=True))
        return self.on(
            (
                *order_slots_by_frequency(counts, spec.categories),
                *map(Slot, spec.numbers),
            )
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        slots = tuple(dict.fromkeys(self.slots + other.slots))
        left, right = self.on(slots), other.on(slots)
        n_rows = left.n_rows + right.n_rows
        delta = left.mean - right.mean
        between_scatter = np.outer(delta, delta[left._is_number]) * (
            left.n_rows * right.n_rows / n_rows
        )
        pairs, inverse_indices = np.unique_inverse(np.append(left.pairs, right.pairs))
        return Moments(
            slots,
            n_rows,
            left.total + right.total,
            np.minimum(left.low, right.low),
            np.maximum(left.high, right.high),
            left.products + right.products + between_scatter,
            pairs,
            np.bincount(
                inverse_indices, np.append(left.pair_counts, right.pair_counts)
            ).astype(float),
        )


def _get_numeric_mask(slots: Sequence[Slot]) -> np.ndarray:
    """Return a mask of the non-indicator slots, with a trailing True for the label."""
    return np.array([*(not slot.is_indicator for slot in slots), True])


def merge_moments(partials: Iterable[Moments], spec: FeatureSpec) -> Moments:
    """Merge the moments of disjoint subsets and reindex to the combined data's feature layout."""
    return sum(partials, Moments.empty(spec)).laid_out(spec)


def leave_one_out(partials: Sequence[Moments], spec: FeatureSpec) -> list[Moments]:
    """Return, for each subset, the merged moments of all other subsets."""
    return [
        merge_moments([*partials[:i], *partials[i + 1 :]], spec)
        for i in range(len(partials))
    ]


def compute_moments(rows: DataFrame, spec: FeatureSpec) -> Moments:
    """Compute the moments of all rows. Numeric features and the label must be finite."""
    return compute_subset_moments(rows, spec, [F.lit(True)])[0]


def summarise_folds(
    rows: DataFrame, spec: FeatureSpec, fold: Column, n_folds: int
) -> list[Moments]:
    """Compute per-fold moments in a single scan. ``fold`` must be a non-null, zero-based fold index."""
    partials_df = compute_partial_moments(rows, spec, [F.lit(True)], key=fold)
    return _collect_group_moments(
        partials_df, spec, [(fold_idx, 0) for fold_idx in range(n_folds)]
    )


def compute_subset_moments(
    rows: DataFrame, spec: FeatureSpec, filters: Sequence[Column], fan_in: int = FAN_IN
) -> list[Moments]:
    """Compute the moments of the rows matching each filter in a single scan. The subsets may overlap."""
    partials_df = compute_partial_moments(rows, spec, filters, fan_in=fan_in)
    return _collect_group_moments(
        partials_df, spec, [(0, subset) for subset in range(len(filters))]
    )


def _collect_group_moments(
    partials_df: DataFrame, spec: FeatureSpec, groups: Sequence[GroupKey]
) -> list[Moments]:
    merged = merge_by_group(from_batches(partials_df.toArrow().to_batches()))
    return [merged.get(group, Moments.empty(spec)).laid_out(spec) for group in groups]


def compute_partial_moments(
    rows: DataFrame,
    spec: FeatureSpec,
    filters: Sequence[Column],
    key: Column | int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute at most ``fan_in`` partial aggregates (``MOMENTS_DDL``) per filter and low-cardinality ``key`` value.

    Results from adjacent tasks are bucketed together and merged in task order, so that floating-point rounding is
    deterministic.
    """
    partials_df = tag_rows(rows, spec, filters, key).mapInArrow(
        partial(_summarise_partition, spec), MOMENTS_DDL
    )
    bucket = F.floor(F.col("task") / fan_in) % fan_in
    bucketed_df = partials_df.withColumn("task", F.spark_partition_id()).repartition(
        "key", "part", bucket
    )
    return bucketed_df.sortWithinPartitions("task").mapInArrow(
        _merge_partition, MOMENTS_DDL
    )


def _summarise_partition(
    spec: FeatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return to_batches(merge_by_group(from_tagged_rows(batches, spec)).items())


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(merge_by_group(from_batches(batches)).items())


def tag_rows(
    rows: DataFrame, spec: FeatureSpec, filters: Sequence[Column], key: Column | int
) -> DataFrame:
    """Select each row's integer ``key``, ``categories``, ``measures`` and ``parts`` (one match flag per filter).

    Values are packed into arrays because Arrow conversion costs far more per column than per array element.
    """
    return rows.select(
        F.lit(key).cast("bigint").alias("key"),
        columns_to_array(spec.categories, "string").alias("categories"),
        columns_to_array(spec.measures, "double").alias("measures"),
        F.array(*(condition.eqNullSafe(True) for condition in filters)).alias("parts"),
    )


def from_tagged_rows(
    batches: Iterable[pa.RecordBatch], spec: FeatureSpec
) -> Iterator[tuple[GroupKey, Moments]]:
    """Yield per-group moments for each batch of ``tag_rows`` output, in ascending key order within the batch."""
    for batch in batches:
        (indicators, codes), measures = _encode_categories(
            batch, spec
        ), _extract_finite_measures(batch, spec)
        keys = batch["key"].to_numpy()
        subset_masks = _as_matrix(batch["parts"])
        order = np.argsort(keys, kind="stable")
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys[order])) + 1), len(batch)]
        ):
            key_rows = order[start:end]
            for subset, mask in enumerate(subset_masks[key_rows].T):
                if len(idx := key_rows[mask]):
                    yield (int(keys[idx[0]]), subset), Moments.of(
                        spec, indicators, codes[idx], measures[idx]
                    )


def _as_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _encode_categories(
    batch: pa.RecordBatch, spec: FeatureSpec
) -> tuple[list[Slot], np.ndarray]:
    """Dictionary-encode the batch's categories into indicator slots and per-row slot indices (-1 for null)."""
    indicators: list[Slot] = []
    codes = np.empty((len(batch), len(spec.categories)), np.int64)
    for position, column in enumerate(spec.categories):
        encoded = pc.list_element(batch["categories"], position).dictionary_encode()
        codes[:, position] = (
            pc.add(encoded.indices, len(indicators)).fill_null(-1).to_numpy()
        )
        indicators += [Slot(column, value) for value in encoded.dictionary.to_pylist()]
    return indicators, codes


def _extract_finite_measures(batch: pa.RecordBatch, spec: FeatureSpec) -> np.ndarray:
    measures = _as_matrix(batch["measures"])
    is_finite = np.isfinite(measures).all(axis=0)
    if not is_finite.all():
        invalid_col = spec.measures[is_finite.argmin()]
        raise ValueError(
            f"{invalid_col} has null, NaN or infinite values; set those rows aside first"
        )
    return measures


def merge_by_group(
    partials: Iterable[tuple[GroupKey, Moments]],
) -> dict[GroupKey, Moments]:
    merged: dict[GroupKey, Moments] = {}
    for group, moments in partials:
        merged[group] = merged[group] + moments if group in merged else moments
    return merged


def to_batches(
    partials: Iterable[tuple[GroupKey, Moments]],
) -> Iterator[pa.RecordBatch]:
    """Serialize per-group moments to Arrow record batches with the ``MOMENTS_DDL`` schema."""
    for (key, subset), moments in partials:
        yield pa.record_batch(
            {
                "key": [key],
                "part": pa.array([subset], pa.int32()),
                "n_rows": [moments.n_rows],
                "columns": pa.array(
                    [[slot.column for slot in moments.slots]], pa.list_(pa.string())
                ),
                "values": pa.array(
                    [[slot.value for slot in moments.slots]], pa.list_(pa.string())
                ),
                **{name: [getattr(moments, name).ravel()] for name in _ARRAY_FIELDS},
            }
        )


def from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[GroupKey, Moments]]:
    """Deserialize per-group moments from the output of ``to_batches``."""
    for batch in batches:
        for position, record in enumerate(
            batch.drop_columns(list(_ARRAY_FIELDS)).to_pylist()
        ):
            arrays = {
                name: batch[name][position].values.to_numpy() for name in _ARRAY_FIELDS
            }
            arrays["products"] = arrays["products"].reshape(len(arrays["total"]), -1)
            slots = tuple(map(Slot, record["columns"], record["values"]))
            yield (record["key"], record["part"]), Moments(
                slots, record["n_rows"], **arrays
            )
