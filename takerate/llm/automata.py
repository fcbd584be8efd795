"""Byte-level deterministic finite automata (DFAs) compiled from multiple regular expressions.

Patterns may use literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``, and
may start with ``(?i)``. No pattern matches ``SEPARATOR``, a byte that never occurs in UTF-8.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

SEPARATOR = 0xFF
LANE_BYTES = 512
REGEX_TOKEN_PATTERN = re.compile(
    r"\[\^?(?:\\.|[^\]])+\]|\{\d+,?\d*\}|\(\?:|\\x[0-9a-fA-F]{2}|\\.|.", re.DOTALL
)
QUANTIFIER_PATTERN = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}

# A subexpression as (nullable, first positions, last positions).
Fragment = tuple[bool, frozenset[int], frozenset[int]]
EMPTY_FRAGMENT: Fragment = (True, frozenset(), frozenset())


@dataclass
class Automaton:
    """A DFA in which state ``s`` transitions to ``moves[s, byte_class[b]]`` on byte ``b``.

    ``accepts[s]`` is a bitmask of the patterns that match in state ``s``.
    """

    byte_class: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state.
        Each lane is then rerun from its true initial state until the two runs converge, which
        typically takes a few bytes.
        """
        n_lanes = len(data) // LANE_BYTES + 1
        classes = np.resize(self.byte_class.take(data), (n_lanes, LANE_BYTES)).T.copy()
        states = np.empty(classes.shape, np.int32)
        flat_transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        lane_states = np.full(n_lanes, self.start, np.int32)
        for step, step_classes in enumerate(classes):
            lane_states = states[step] = flat_transitions.take(
                lane_states * n_classes + step_classes
            )

        for lane in range(1, n_lanes):
            state = states[-1, lane - 1]
            for step in range(LANE_BYTES):
                state = self.moves[state, classes[step, lane]]
                if state == states[step, lane]:
                    break
                states[step, lane] = state
        return states.T.ravel()[: len(data)]

    def longest(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at ``start``, or None if there is no match."""
        transitions, accepts, is_dead = self._as_lists
        state = self.start
        end = start if accepts[state] else None
        for offset in range(start, len(data)):
            state = transitions[state][data[offset]]
            if accepts[state]:
                end = offset + 1
            elif is_dead[state]:
                break
        return end

    @cached_property
    def _as_lists(self) -> tuple[list, list, list]:
        is_sink = (self.moves == np.arange(len(self.moves))[:, None]).all(axis=1)
        return (
            self.moves[:, self.byte_class].tolist(),
            self.accepts.tolist(),
            is_sink.tolist(),
        )


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool = True, backwards: bool = False
) -> Automaton:
    """Compile patterns into a minimal DFA that reports which of them have a match ending at each byte.

    If ``anchored`` is false, a match may begin anywhere. If ``backwards`` is true, the DFA expects
    reversed input and therefore accepts at the first byte of each match.
    """
    if len(patterns) > 63:
        raise ValueError("one automaton holds at most 63 patterns")
    nfa = _GlushkovAutomaton(backwards)
    accepting_positions = [nfa.add(pattern) for pattern in patterns]
    if not anchored:
        nfa.reads[0] = np.ones(256, bool)
        nfa.follow[0].add(0)

    # Bytes matched by the same positions form an equivalence class and share a transition column.
    class_positions, byte_class = np.unique(
        np.array(nfa.reads).T, axis=0, return_inverse=True
    )
    class_positions = [
        frozenset(np.flatnonzero(row).tolist()) for row in class_positions
    ]
    subsets, transitions = [frozenset([0])], []
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follow[position] for position in subset))
        targets = [reachable & positions for positions in class_positions]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, last in enumerate(accepting_positions) if subset & last)
        for subset in subsets
    ]
    return _minimize_dfa(
        byte_class.astype(np.uint8), np.array(transitions), np.array(accepts, np.int64)
    )


def _minimize_dfa(
    byte_class: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm: split state groups until their members are equivalent."""
    groups, n_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_groups:
            merged_transitions = groups[transitions[representatives]].astype(np.int32)
            return Automaton(
                byte_class, merged_transitions, accepts[representatives], int(groups[0])
            )
        n_groups = len(representatives)


class _GlushkovAutomaton:
    """A Glushkov NFA: start state 0, plus one state (position) per byte-matching atom."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reads = [np.zeros(256, bool)]
        self.follow: list[set[int]] = [set()]

    def add(self, pattern: str) -> frozenset[int]:
        """Add a pattern and return its accepting positions."""
        re.compile(pattern.encode("ascii"))
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
        self._tokens = [*REGEX_TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")), ")"]
        (nullable, first, last), _ = self._choice(0)
        self.follow[0] |= first
        return last | {0} if nullable else last

    def _choice(self, index: int) -> tuple[Fragment, int]:
        """Parse an alternation up to its closing parenthesis; return it and the next token index."""
        branches = [EMPTY_FRAGMENT]
        while self._tokens[index] != ")":
            if self._tokens[index] == "|":
                branches.append(EMPTY_FRAGMENT)
                index += 1
            else:
                fragment, index = self._repeated(index)
                branches[-1] = self._joined(branches[-1], fragment)
        nullables, first_sets, last_sets = zip(*branches)
        return (
            any(nullables),
            frozenset().union(*first_sets),
            frozenset().union(*last_sets),
        ), index + 1

    def _repeated(self, index: int) -> tuple[Fragment, int]:
        fragment, next_index = self._atom(index)
        quantifier = QUANTIFIER_PATTERN.fullmatch(self._tokens[next_index])
        if not quantifier:
            return fragment, next_index
        low, comma, high = quantifier.groups()
        min_count, max_count = QUANTIFIER_BOUNDS.get(quantifier[0]) or (
            int(low),
            None if comma and not high else int(high or low),
        )
        n_copies = max(min_count, 1) if max_count is None else max_count
        copies = [fragment, *(self._atom(index)[0] for _ in range(n_copies - 1))][
            :n_copies
        ]
        if max_count is None:
            self._joined(copies[-1], copies[-1])
        copies[min_count:] = [
            (True, first, last) for _, first, last in copies[min_count:]
        ]
        return reduce(self._joined, copies, EMPTY_FRAGMENT), next_index + 1

    def _atom(self, index: int) -> tuple[Fragment, int]:
        token = self._tokens[index]
        if token in ("(", "(?:"):
            return self._choice(index + 1)
        if re.fullmatch(r"[?*+^$]|\\[bBAZ1-9]", token):
            raise ValueError(
                f"an automaton cannot express {token!r} at this place of a pattern"
            )
        atom = re.compile(token.encode(), self._flags)
        byte_mask = [
            byte != SEPARATOR and bool(atom.fullmatch(bytes([byte])))
            for byte in range(256)
        ]
        position = frozenset([len(self.reads)])
        self.reads.append(np.array(byte_mask))
        self.follow.append(set())
        return (False, position, position), index + 1

    def _joined(self, left: Fragment, right: Fragment) -> Fragment:
        if self.backwards:
            left, right = right, left
        (left_nullable, left_first, left_last), (
            right_nullable,
            right_first,
            right_last,
        ) = (left, right)
        for position in left_last:
            self.follow[position] |= right_first
        return (
            left_nullable and right_nullable,
            left_first | right_first if left_nullable else left_first,
            left_last | right_last if right_nullable else right_last,
        )
