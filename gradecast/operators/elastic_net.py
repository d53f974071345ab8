"""Solvers for the penalised normal equations: the small, final step of a linear fit, with one unknown per feature.

These systems are often singular, because a full set of one-hot indicators sums to one and a mean of other features is
collinear with them. Solving exactly and choosing the minimum-norm solution makes the coefficients reproducible, whereas
an iterative solver's result would depend on its tolerance and starting point.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_RANK_TOLERANCE = 1e-11
_TIE_BREAKING_L2 = 1e-8
_OPTIMALITY_TOLERANCE = 1e-14


def solve(
    correlation: np.ndarray, target: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Return the minimum-norm b that minimises b'Cb/2 - target'b + l1 * sum|b| + l2 * sum(b^2)/2."""
    system = correlation + l2 * np.eye(len(target))
    if l1 == 0:
        return _solve_min_norm(system, target, l2)
    # A tiny L2 penalty selects the active set of the minimum-norm solution; the coefficients are solved without it.
    signs = _find_optimal_signs(
        system + _TIE_BREAKING_L2 * np.eye(len(target)), target, l1
    )
    active = signs != 0
    solution = np.zeros(len(target))
    solution[active] = _solve_min_norm(
        system[np.ix_(active, active)], (target - l1 * signs)[active], l2
    )
    return solution


def solve_ridge(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, l2: float
) -> np.ndarray:
    """Solve the L2-only case of ``solve`` by conjugate gradients. ``matvec`` computes the matrix-vector product."""
    solution = np.zeros(len(target))
    residual = target
    direction = target
    for _ in range(100 * (len(target) + 1)):
        if (residual_norm_sq := residual @ residual) <= _OPTIMALITY_TOLERANCE**2 * (
            target @ target
        ):
            return solution
        product = matvec(direction) + l2 * direction
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("the ridge fit did not converge")


def _solve_min_norm(system: np.ndarray, target: np.ndarray, l2: float) -> np.ndarray:
    if l2 > _TIE_BREAKING_L2:
        return np.linalg.solve(system, target)
    return np.linalg.lstsq(system, target, rcond=_RANK_TOLERANCE)[0]


def _find_optimal_signs(
    system: np.ndarray, target: np.ndarray, l1: float
) -> np.ndarray:
    """Find the optimal coefficient signs using the active-set method of Osborne, Presnell and Turlach (2000)."""
    current = np.zeros(len(target))
    signs = np.zeros(len(target))
    tolerance = _OPTIMALITY_TOLERANCE * np.abs(target).sum()
    for _ in range(100 * (len(target) + 1)):
        active = signs != 0
        candidate = np.zeros(len(target))
        candidate[active] = np.linalg.solve(
            system[np.ix_(active, active)], (target - l1 * signs)[active]
        )
        flipped = np.flatnonzero(candidate * signs < 0)
        if flipped.size:
            # Step only until the first coefficient reaches zero, and remove it from the active set.
            step_sizes = current[flipped] / (current - candidate)[flipped]
            current += step_sizes.min() * (candidate - current)
            signs[flipped[step_sizes.argmin()]] = 0
            continue
        current = candidate
        neg_gradient = np.where(active, 0.0, target - system @ current)
        if np.abs(neg_gradient).max(initial=0.0) <= l1 + tolerance:
            return signs
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise ArithmeticError("the elastic net did not converge")
