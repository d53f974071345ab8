"""Histogram-based bin packing: plan which chunk lengths share a sequence.

The input is a histogram of at most ``capacity`` counts and chunks are consumed in bulk, so the cost depends on
the capacity and is nearly independent of the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences; ``lengths`` maps each chunk length to its count per sequence."""

    lengths: Counter[int]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every chunk once: exact fits first, then best fit for the remaining chunks.

    When short chunks are scarce, using two or three of them in one gap can increase the sequence count. Plans are
    therefore built with up to three, two and one chunks per gap, and the one with the fewest sequences is returned.
    """
    plans = (
        _build_plan(histogram, capacity, max_chunks_per_gap)
        for max_chunks_per_gap in (3, 2, 1)
    )
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, max_chunks_per_gap: int
) -> list[PackingPattern]:
    """Build a plan by starting each sequence with the longest chunk and looking up an exact fit for the gap.

    All single-chunk complements are used before any pair or triple, since they never increase the sequence count.
    """
    index = _SumIndex(histogram, capacity)
    patterns = [index.consume(Counter([capacity]))] if histogram.get(capacity) else []
    for lookups in (
        [index.single],
        [index.pair, index.triple][: max_chunks_per_gap - 1],
    ):
        for first_length in range(capacity - 1, 0, -1):
            for lookup in lookups:
                while combination := index.beside(
                    first_length, lookup, capacity - first_length
                ):
                    patterns.append(index.consume(Counter(combination)))
    return patterns + _pack_best_fit_decreasing(index.available, capacity)


class _SumIndex:
    """Index of combinations of one, two and three lengths by their sum, limited to the chunks still available.

    A pair is stored as its shorter length, and a triple as one length whose remainder is in the pair index. Lookups
    prefer frequent lengths, which saves rare ones for the gaps that only they can fill.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(histogram)] = list(histogram.values())
        lengths = np.flatnonzero(self.available).astype(np.int32)
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}
        self._has_pair = np.zeros(capacity + 1, bool)
        for total in range(1, capacity):
            shorter = lengths[2 * lengths <= total]
            below_total = lengths[lengths < total]
            self._pairs[total] = shorter[self.available[total - shorter] > 0]
            self._has_pair[total] = len(self._pairs[total]) > 0
            self._triples[total] = below_total[
                self._has_pair[total - below_total] & (3 * below_total >= total)
            ]

    def single(self, total: int) -> tuple[int, ...]:
        return (total,) if self.available[total] else ()

    def pair(self, total: int) -> tuple[int, ...]:
        shorter = self._pairs[total]
        n_pairs = np.minimum(
            self.available[shorter], self.available[total - shorter]
        ) // (1 + (2 * shorter == total))
        if not n_pairs.any():
            return ()
        best = int(shorter[n_pairs.argmax()])
        return best, total - best

    def triple(self, total: int) -> tuple[int, ...]:
        candidates = self._triples[total]
        candidates = candidates[
            (self.available[candidates] > 0) & self._has_pair[total - candidates]
        ]
        for length in candidates[
            np.argsort(-self.available[candidates], kind="stable")
        ].tolist():
            if combination := self.beside(length, self.pair, total - length):
                return combination
            self._has_pair[total - length] = bool(self.pair(total - length))
        return ()

    def beside(
        self, length: int, lookup: Callable[[int], tuple[int, ...]], gap: int
    ) -> tuple[int, ...]:
        """Return ``length`` plus the lengths ``lookup`` finds for ``gap`` among the other chunks, or an empty tuple."""
        if not self.available[length]:
            return ()
        self.available[length] -= 1
        complement = lookup(gap)
        self.available[length] += 1
        return complement and (length, *complement)

    def consume(self, lengths: Counter[int]) -> PackingPattern:
        """Fill as many sequences with this combination as the available counts allow, and decrement those counts."""
        repeats = int(
            min(self.available[length] // count for length, count in lengths.items())
        )
        for length, count in lengths.items():
            self.available[length] -= repeats * count
        return PackingPattern(lengths, repeats)


def _pack_best_fit_decreasing(
    available: np.ndarray, capacity: int
) -> list[PackingPattern]:
    """Pack chunks longest first into the tightest-fitting sequence, updating identical sequences in bulk."""
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(
        list, {capacity: [PackingPattern(Counter(), int(available.sum()))]}
    )
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            free_space = min(
                space
                for space, patterns in by_free_space.items()
                if patterns and space >= length
            )
            lengths, repeats = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern(lengths + Counter({length: per_sequence}), n_filled)
            )
            if n_filled < repeats:
                by_free_space[free_space].append(
                    PackingPattern(lengths, repeats - n_filled)
                )
            remaining -= n_filled * per_sequence
    return [
        pattern
        for patterns in by_free_space.values()
        for pattern in patterns
        if pattern.lengths
    ]
