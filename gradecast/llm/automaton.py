"""Compile multiple regular expressions into one minimal byte-level deterministic finite automaton (DFA).

Patterns may use literals, escapes, ASCII classes, ``.``, groups, ``(?i:...)``, ``|`` and quantifiers ``? * + {m,n}``.
Anchors, lookarounds and backreferences are not supported. Matching is leftmost-longest.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it safely delimits concatenated texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63

_LANE_BYTES = 128
_TOKEN_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?i?:|\{\d+,?\d*\}|.", re.DOTALL
)
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(r"[?*+^$]|\\[bBAZz1-9]|\{\d.*")


class Automaton(NamedTuple):
    """A DFA starting in state 0. ``transitions[state, byte]`` is the next state; ``accepts[state]`` is a pattern bitmask."""

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorised lanes, each speculatively starting in state 0. A lane with the wrong start
        state is recomputed until it converges with its speculative states, usually within a byte or two. The few
        corrections that extend beyond one lane are finished sequentially.
        """
        table = self.transitions.ravel()
        padded = np.append(data, np.full(-len(data) % _LANE_BYTES, SEPARATOR, np.uint8))
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states_by_step = np.empty(bytes_by_step.shape, table.dtype)
        lane_states = np.zeros(bytes_by_step.shape[1], table.dtype)
        for step, step_bytes in enumerate(bytes_by_step):
            states_by_step[step] = lane_states = table.take(
                lane_states.astype(np.intp) << 8 | step_bytes
            )
        states = states_by_step.T.ravel()
        pending_positions = np.arange(_LANE_BYTES, len(padded), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            corrected_states = self.transitions[
                states[pending_positions - 1], padded[pending_positions]
            ]
            changed_positions = pending_positions[
                corrected_states != states[pending_positions]
            ]
            states[pending_positions] = corrected_states
            pending_positions = (
                changed_positions[changed_positions + 1 < len(padded)] + 1
            )
        table_view = memoryview(table)
        state_view = memoryview(states)
        data_view = memoryview(padded)
        for pos in pending_positions.tolist():
            while (
                pos < len(data_view)
                and (state := table_view[state_view[pos - 1] << 8 | data_view[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states[: len(data)]


class Scanner:
    """Multi-pattern matcher that scans the input in a single pass of a combined DFA.

    The combined DFA runs in reverse, so its accepting states mark exactly where matches start. It omits each
    pattern's optional trailing repetitions, which don't affect start positions. A small per-pattern DFA then runs
    forward from those positions only, to find where each match ends.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"one automaton takes from 1 to {MAX_PATTERNS} patterns")
        trees = [_parse(pattern) for pattern in patterns]
        self.combined = _compile_dfa(
            [_trim_trailing_repeats(tree) for tree in trees],
            anywhere=True,
            backwards=True,
        )
        if self.combined.accepts[0]:
            raise ValueError("a pattern matches the empty text")
        self._delimiters = [_compile_dfa([tree]) for tree in trees]

    def matches(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Return (start, end, pattern index) tuples with byte offsets. Matches of the same pattern never overlap."""
        states = self.combined.run(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.combined.accepts != 0)[states])
        accept_masks = self.combined.accepts[states[candidate_starts]]
        spans = []
        for pattern_index, dfa in enumerate(self._delimiters):
            starts = memoryview(
                candidate_starts[accept_masks >> pattern_index & 1 == 1]
            )
            spans += [
                (start, end, pattern_index)
                for start, end in _find_longest_matches(dfa, memoryview(data), starts)
            ]
        return spans


def _find_longest_matches(
    dfa: Automaton, data: memoryview, starts: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping leftmost-longest matches, given candidate start offsets in ascending order."""
    transitions = dfa.transitions.tolist()
    accepts = dfa.accepts.tolist()
    dead_state = transitions[0][SEPARATOR]
    end = 0
    while (next_index := bisect_left(starts, end)) < len(starts):
        start, state = starts[next_index], 0
        for pos in range(start, len(data)):
            if (state := transitions[state][data[pos]]) == dead_state:
                break
            if accepts[state]:
                end = pos + 1
        yield start, end


def _trim_trailing_repeats(tree: tuple) -> tuple:
    """Reduce trailing repetitions to their minimum count, which preserves match start positions."""
    match tree:
        case "either", alternatives:
            return "either", [
                _trim_trailing_repeats(alternative) for alternative in alternatives
            ]
        case "chain", [*children, ("repeat", _, 0, _)]:
            return _trim_trailing_repeats(("chain", children))
        case "chain", [*children, last]:
            return "chain", [*children, _trim_trailing_repeats(last)]
        case "repeat", child, min_count, _:
            return "repeat", child, min_count, min_count
    return tree


def _parse(pattern: str) -> tuple:
    """Parse a regex into a syntax tree.

    Nodes are ('bytes', set), ('either', alternatives), ('chain', children) or ('repeat', child, min_count, max_count).
    """
    tokens = deque(_TOKEN_PATTERN.findall(pattern))

    def parse_alternation(flags: int) -> tuple:
        alternatives: list[list[tuple]] = [[]]
        while tokens and tokens[0] != ")":
            token = tokens.popleft()
            if token == "|":
                alternatives.append([])
            else:
                alternatives[-1].append(parse_quantifier(parse_atom(token, flags)))
        return "either", [("chain", children) for children in alternatives]

    def parse_atom(token: str, flags: int) -> tuple:
        if token.startswith("("):
            group = parse_alternation(
                flags | re.IGNORECASE if token == "(?i:" else flags
            )
            if not tokens:
                raise ValueError(f"unclosed group in {pattern!r}")
            tokens.popleft()
            return group
        if _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token) or not token.isascii():
            raise ValueError(f"{token!r} is not supported at this place in {pattern!r}")
        byte_pattern = re.compile(token.encode(), flags)
        return "bytes", frozenset(
            byte for byte in range(SEPARATOR) if byte_pattern.fullmatch(bytes([byte]))
        )

    def parse_quantifier(atom: tuple) -> tuple:
        if tokens and tokens[0] in _QUANTIFIER_BOUNDS:
            return "repeat", atom, *_QUANTIFIER_BOUNDS[tokens.popleft()]
        if tokens and re.match(r"\{\d", tokens[0]):
            bounds = tokens.popleft().strip("{}").split(",")
            return (
                "repeat",
                atom,
                int(bounds[0]),
                int(bounds[-1]) if bounds[-1] else None,
            )
        return atom

    tree = parse_alternation(re.NOFLAG)
    if tokens:
        raise ValueError(f"unopened group in {pattern!r}")
    return tree


class _NFA:
    """An NFA with byte-set and epsilon transitions, built by Thompson's construction."""

    def __init__(self, backwards: bool) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self._free: dict[int, list[int]] = defaultdict(list)
        self._backwards = backwards

    def after(self, *sources: int) -> int:
        """Add and return a new state with an epsilon transition from each source."""
        self.moves.append([])
        for source in sources:
            self._free[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def add(self, tree: tuple, state: int) -> int:
        """Build the NFA fragment for ``tree`` starting at ``state``, and return its accepting state."""
        match tree:
            case "bytes", byte_set:
                self.moves[state].append((byte_set, target := self.after()))
                return target
            case "either", alternatives:
                return self.after(
                    *(self.add(alternative, state) for alternative in alternatives)
                )
            case "chain", children:
                for child in reversed(children) if self._backwards else children:
                    state = self.add(child, state)
                return state
            case "repeat", child, min_count, None:
                loop_state = self.after(self.add(("chain", [child] * min_count), state))
                self._free[self.add(child, loop_state)].append(loop_state)
                return self.after(loop_state)
            case _, child, min_count, max_count:
                exit_states = [self.add(("chain", [child] * min_count), state)]
                for _ in range(max_count - min_count):
                    exit_states.append(self.add(child, exit_states[-1]))
                return self.after(*exit_states)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = set(states)
        pending = list(visited)
        while pending:
            new_states = set(self._free[pending.pop()]) - visited
            visited |= new_states
            pending += new_states
        return frozenset(visited)


def _compile_dfa(
    trees: Sequence[tuple], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Build a DFA by subset construction over byte equivalence classes, then minimise it."""
    nfa = _NFA(backwards)
    if anywhere:
        nfa.moves[0].append((frozenset(range(256)), 0))
    accept_masks = {
        nfa.add(tree, nfa.after(0)): 1 << index for index, tree in enumerate(trees)
    }
    byte_sets = {byte_set for transitions in nfa.moves for byte_set, _ in transitions}
    membership = np.array(
        [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    )
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    classes_by_set = {
        byte_set: np.flatnonzero(np.isin(representatives, list(byte_set))).tolist()
        for byte_set in byte_sets
    }
    epsilon_closure = cache(nfa.closure)

    subsets = [epsilon_closure((0,))]
    state_ids = {subsets[0]: 0}
    transition_rows = []
    for subset in subsets:
        next_states: list[list[int]] = [[] for _ in representatives]
        for byte_set, target in (
            transition for state in sorted(subset) for transition in nfa.moves[state]
        ):
            for index in classes_by_set[byte_set]:
                next_states[index].append(target)
        targets = [epsilon_closure(tuple(states)) for states in next_states]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transition_rows.append([state_ids[target] for target in targets])
    accepts = np.array(
        [sum(accept_masks.get(state, 0) for state in subset) for subset in subsets],
        np.int64,
    )
    minimal_dfa = _minimise_dfa(Automaton(np.array(transition_rows), accepts))
    byte_transitions = minimal_dfa.transitions[:, byte_class].astype(
        np.min_scalar_type(len(minimal_dfa.accepts)), order="C"
    )
    return Automaton(byte_transitions, minimal_dfa.accepts)


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's partition refinement, merging states with equal accept masks and successor blocks."""
    block_ids, n_blocks = dfa.accepts, 0
    while True:
        signatures = np.column_stack([block_ids, block_ids[dfa.transitions]])
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_blocks:
            break
        n_blocks = len(representatives)
    retained_states = np.sort(representatives)
    return Automaton(
        np.searchsorted(retained_states, representatives[block_ids])[
            dfa.transitions[retained_states]
        ],
        dfa.accepts[retained_states],
    )
