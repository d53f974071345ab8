"""Patience diff: align two sequences of lines, anchored on the lines that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

Match = tuple[int, int]


def align_patience(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the aligned index pairs (i, j) with ``a[i] == b[j]``, increasing in both indices.

    The common prefix and suffix are matched directly. The remainder is split at its anchors, and each gap between two
    anchors is aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(range(len(a)), range(len(b)))]
    while gaps:
        left, right = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and a[left[edge]] == b[right[edge]]:
                matches.append((left[edge], right[edge]))
                left, right = left[rest], right[rest]
        if (
            left
            and right
            and (
                anchors := _longest_increasing_subsequence(
                    _find_candidate_matches(a, left, b, right)
                )
            )
        ):
            matches += anchors
            before = [(left.start - 1, right.start - 1), *anchors]
            after = [*anchors, (left.stop, right.stop)]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in zip(before, after, strict=True)
            ]
    return sorted(matches)


def align_with_moves(
    a: Sequence[Hashable], b: Sequence[Hashable], movable: Iterable[int]
) -> list[Match]:
    """Run ``align_patience``, then repeat it on the unmatched ``movable`` indices of ``a`` to align moved blocks.

    Every other pass reads ``b`` backwards. A list in reverse order would otherwise take one pass per line.
    """
    matched = dict(align_patience(a, b))
    b_lines = set(b)
    left, right = [i for i in movable if a[i] in b_lines], range(len(b) - 1, -1, -1)
    while left := [i for i in left if i not in matched]:
        unmatched_lines = {a[i] for i in left}
        right = [j for j in reversed(right) if b[j] in unmatched_lines]
        matched |= {
            left[i]: right[j]
            for i, j in align_patience([a[i] for i in left], [b[j] for j in right])
        }
    return sorted(matched.items())


def _find_candidate_matches(
    a: Sequence[Hashable], left: range, b: Sequence[Hashable], right: range
) -> list[Match]:
    """Match lines that are unique on both sides; if there are none, pair each common line's occurrences in order."""
    a_index = _index_line_positions(a, left)
    b_index = _index_line_positions(b, right)
    common = [
        (positions, b_index[line])
        for line, positions in a_index.items()
        if line in b_index
    ]
    unique = [
        (a_pos, b_pos) for a_pos, b_pos in common if len(a_pos) == len(b_pos) == 1
    ]
    return sorted(
        match
        for a_pos, b_pos in unique or common
        for match in zip(a_pos, b_pos, strict=False)
    )


def _index_line_positions(
    lines: Sequence[Hashable], indices: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in indices:
        positions[lines[i]].append(i)
    return positions


def _longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of pairs that increases in the second element, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
