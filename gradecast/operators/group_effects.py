"""A single ridge model with one indicator per group, solved in closed form for up to millions of groups.

Groups are disjoint, so the indicator block of the normal equations is diagonal and can be eliminated group by group
(a Schur complement). The reduced system has one unknown per ordinary feature. Each group's effect is then computed
from its own sums, so nothing that grows with the number of groups is ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import column, double_array_literal
from gradecast.functions.numeric import dot
from gradecast.operators.encoding import slot_positions
from gradecast.operators.linear import RIDGE, LinearModel, fit_linear
from gradecast.operators.moments import Moments, compute_moments
from gradecast.sources.storage import checkpoint
from gradecast.spec import FeatureSpec


class GroupEffects(NamedTuple):
    """A shared ``model`` and the per-group ``effects`` (group, n_train, effect) to add to its predictions."""

    model: LinearModel
    effects: DataFrame


def fit_ridge_with_group_effects(
    train_df: DataFrame,
    spec: FeatureSpec,
    group_col: str,
    reg_param: float = RIDGE.reg_param,
) -> GroupEffects:
    """Fit all coefficients jointly in three scans. Rows with a null group are included, with no group indicator set."""
    if reg_param <= 0:
        raise ValueError("group effects are only determined under a positive penalty")
    moments = compute_moments(train_df, spec)
    sums_df = checkpoint(_compute_centred_sums(train_df, spec, group_col, moments))
    label_std = moments.deviation(ddof=0)[-1]
    if label_std == 0:
        return GroupEffects(
            fit_linear(moments),
            sums_df.select(column(group_col), "n_train", F.lit(0.0).alias("effect")),
        )

    # Invert each group's diagonal entry. A group containing every row has a constant indicator, so its effect is zero.
    l2 = reg_param / float(label_std)
    group_size = F.col("n_train")
    inverse_diagonal = F.when(
        group_size < moments.n_rows,
        1 / (group_size * (1 + l2 * (1 - group_size / moments.n_rows))),
    ).otherwise(0.0)
    offset, coefficients = _solve_reduced(
        moments,
        _sum_weighted_outer_products(sums_df, inverse_diagonal, len(moments.slots) + 2),
        l2,
    )

    residual_sum = dot(
        F.col("sums"), double_array_literal([-offset, *-coefficients, 1.0])
    )
    intercept = offset + moments.mean[-1] - moments.mean[:-1] @ coefficients
    return GroupEffects(
        LinearModel(moments.slots, coefficients, float(intercept)),
        sums_df.select(
            column(group_col),
            "n_train",
            (inverse_diagonal * residual_sum).alias("effect"),
        ),
    )


def _compute_centred_sums(
    train_df: DataFrame, spec: FeatureSpec, group_col: str, moments: Moments
) -> DataFrame:
    """Compute each group's ``sums`` array: its row count, then the mean-centred sums of every slot and the label."""
    numeric_cols = [*spec.numbers, spec.label]
    n_indicators = len(moments.slots) - len(spec.numbers)
    indicator_means, numeric_means = np.split(moments.mean, [n_indicators])
    members_df = train_df.filter(column(group_col).isNotNull())
    centred_sums = (
        F.sum(column(name) - mean)
        for name, mean in zip(numeric_cols, numeric_means.tolist(), strict=True)
    )
    totals_df = members_df.groupBy(column(group_col).alias("group")).agg(
        F.count("*").alias("n_train"), F.array(*centred_sums).alias("number_sums")
    )
    active_slots = F.explode(
        F.array_compact(slot_positions(moments.slots, spec.categories))
    )
    counts_df = (
        members_df.select(column(group_col).alias("group"), active_slots.alias("slot"))
        .groupBy("group", "slot")
        .count()
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "counts"
            )
        )
    )
    indicator_sums = F.transform(
        double_array_literal(indicator_means),
        lambda mean, slot: F.zeroifnull(F.col("counts")[slot])
        - F.col("n_train") * mean,
    )
    sums = F.concat(
        F.array(F.col("n_train").cast("double")), indicator_sums, "number_sums"
    )
    return totals_df.join(counts_df, "group", "left").select(
        F.col("group").alias(group_col), "n_train", sums.alias("sums")
    )


def _sum_weighted_outer_products(
    sums_df: DataFrame, weight: Column, vector_size: int
) -> np.ndarray:
    """Sum the outer product of each group's ``sums`` vector with itself, weighted by ``weight``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((vector_size, vector_size))
        for batch in batches:
            vectors = batch["sums"].flatten().to_numpy().reshape(-1, vector_size)
            total += (vectors.T * batch["weight"].to_numpy()) @ vectors
        yield pa.record_batch({"row": np.arange(vector_size), "values": list(total)})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        values = (
            partials["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vector_size)
        )
        return pa.table({"row": partials["row"][:1], "values": [values.sum(axis=0)]})

    schema = "row bigint, values array<double>"
    partials_df = sums_df.select("sums", weight.alias("weight")).mapInArrow(
        sum_partition, schema
    )
    matrix_rows = (
        partials_df.groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    return (
        matrix_rows["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vector_size, vector_size)
        .sum(axis=0)
    )


def _solve_reduced(
    moments: Moments, schur_correction: np.ndarray, l2: float
) -> tuple[float, np.ndarray]:
    """Solve the Schur complement system for the intercept on centred columns and the slot coefficients."""
    covariance = moments.covariance(ddof=0)
    system = np.pad(covariance + l2 * np.diag(np.diag(covariance)), (1, 0))
    system[0, 0] = 1.0
    scale = np.sqrt(np.diag(system))
    active = np.flatnonzero(scale[:-1])
    system -= schur_correction / moments.n_rows

    solution = np.zeros(len(scale) - 1)
    standardised = system[np.ix_(active, active)] / np.outer(
        scale[active], scale[active]
    )
    solution[active] = (
        np.linalg.solve(standardised, system[active, -1] / scale[active])
        / scale[active]
    )
    return float(solution[0]), solution[1:]
