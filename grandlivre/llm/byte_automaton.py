"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns are parsed with Python's regex parser and converted to a Glushkov NFA, which is
determinised by subset construction and minimised with Moore's algorithm. The resulting DFA is
stored as two arrays: a transition table and accept bitmasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import IGNORECASE, _parser

import numpy as np

# Safe delimiter between texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_STATES = 50_000
_BYTES = frozenset(range(255))
_LANE_BYTES = 256
_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class ByteAutomaton:
    """DFA with transitions ``steps[state, byte]``; ``accepts[state]`` has one bit per pattern."""

    steps: np.ndarray
    accepts: np.ndarray
    start: int

    def accepted_after(self, data: bytes) -> np.ndarray:
        """Return the accept bitmask after each byte, computed in a single pass."""
        masks = np.empty(len(data), self.accepts.dtype)
        state = self.start
        for start in range(0, len(data), _BLOCK_BYTES):
            states = self._states_after(data[start : start + _BLOCK_BYTES], state)
            masks[start : start + _BLOCK_BYTES], state = (
                self.accepts.take(states),
                states[-1],
            )
        return masks

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        transitions = memoryview(self.steps)
        accepts = memoryview(self.accepts)
        state = self.start
        dead_state = transitions[self.start, SEPARATOR[0]]
        end = start
        for offset in range(start, len(data)):
            if (state := transitions[state, data[offset]]) == dead_state:
                break
            if accepts[state]:
                end = offset + 1
        return end

    def _states_after(self, data: bytes, initial_state: int) -> np.ndarray:
        """Return the state after each byte, using a speculative scan vectorized across lanes.

        Lanes after the first are assumed to begin in the start state. Each is then replayed from
        its actual initial state until it converges with the speculative result.
        """
        padded = data + SEPARATOR * (-len(data) % _LANE_BYTES)
        columns = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        lane_states = np.empty(columns.shape, np.int32)
        steps = self.steps.ravel()
        state = np.full(columns.shape[1], self.start, np.int32)
        state[0] = initial_state
        for i, column in enumerate(columns):
            state = lane_states[i] = steps.take((state << 8) | column)

        states = lane_states.T.flatten()
        trace = memoryview(states)
        transitions = memoryview(self.steps)
        for i in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while (
                i < len(data)
                and (next_state := transitions[trace[i - 1], data[i]]) != trace[i]
            ):
                trace[i] = next_state
                i += 1
        return states[: len(data)]


def build_anchored_automaton(pattern: str) -> ByteAutomaton:
    """Build a DFA that matches the pattern anchored at the start of the scan."""
    nfa = _PositionAutomaton([pattern], backwards=False)
    return _minimise_dfa(*_determinise(nfa, restart=False))


def build_reverse_automaton(patterns: Sequence[str]) -> ByteAutomaton:
    """Build a DFA that scans reversed data and accepts wherever a match of any pattern starts."""
    if len(patterns) > 63:
        raise ValueError("One automaton holds at most 63 patterns")
    nfa = _PositionAutomaton(patterns, backwards=True)
    if nfa.accepts[0]:
        raise ValueError("A pattern to search for must not match the empty text")
    return _minimise_dfa(*_determinise(nfa, restart=True))


class _PositionAutomaton:
    """Glushkov NFA storing the byte set, follow set and accept bitmask of each position."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        self.bytes = [frozenset()]
        self.follow = [set()]
        self.accepts = [0]
        self._direction = -1 if backwards else 1
        for pattern_index, pattern in enumerate(patterns):
            parsed = _parser.parse(pattern.encode())
            for end in self._append(parsed, {0}, parsed.state.flags):
                self.accepts[end] |= 1 << pattern_index

    def _append(self, nodes: Iterable, ends: set[int], flags: int) -> set[int]:
        """Append parsed nodes after the positions in ``ends`` and return the new end positions."""
        for opcode, value in list(nodes)[:: self._direction]:
            if opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                ends = self._append(subpattern, ends, (flags | add_flags) & ~del_flags)
            elif opcode is _parser.BRANCH:
                ends = set().union(
                    *[self._append(branch, ends, flags) for branch in value[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                ends = self._repeat(*value, ends, flags)
            else:
                for end in ends:
                    self.follow[end].add(len(self.bytes))
                ends = {self._add(_byte_set(opcode, value, flags))}
        return ends

    def _repeat(
        self, min_count: int, max_count: int, body: list, ends: set[int], flags: int
    ) -> set[int]:
        for _ in range(min_count):
            ends = self._append(body, ends, flags)
        if max_count is not _parser.MAXREPEAT:
            for _ in range(max_count - min_count):
                ends = ends | self._append(body, ends, flags)
            return ends
        loop_entry = self._add(frozenset())
        ends = ends | self._append(body, {loop_entry}, flags)
        for end in ends:
            self.follow[end] |= self.follow[loop_entry]
        return ends

    def _add(self, matched: frozenset[int]) -> int:
        self.bytes.append(matched)
        self.follow.append(set())
        self.accepts.append(0)
        return len(self.bytes) - 1


def _byte_set(opcode: object, value: object, flags: int) -> frozenset[int]:
    if opcode is _parser.IN:
        byte_sets = [
            _byte_set(*item, flags) for item in value if item[0] is not _parser.NEGATE
        ]
        members = frozenset().union(*byte_sets)
        return _BYTES - members if value[0][0] is _parser.NEGATE else members
    if opcode is _parser.NOT_LITERAL:
        return _BYTES - _byte_set(_parser.LITERAL, value, flags)
    if opcode not in (_parser.LITERAL, _parser.RANGE):
        raise ValueError(
            f"Use literals, classes, groups, | and greedy repeats, not {opcode}"
        )
    low, high = value if opcode is _parser.RANGE else (value, value)
    members = bytes(range(low, high + 1))
    return _BYTES.intersection(
        members + members.swapcase() if flags & IGNORECASE else members
    )


def _determinise(
    nfa: _PositionAutomaton, restart: bool
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return DFA transitions by byte equivalence class, accept bitmasks and each byte's class."""
    class_ids: dict[frozenset[int], int] = {}
    byte_classes = []
    for byte in range(256):
        positions = frozenset(
            p for p, matched in enumerate(nfa.bytes) if byte in matched
        )
        byte_classes.append(class_ids.setdefault(positions, len(class_ids)))

    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    steps = []
    accepts = []
    restart_positions = subsets[0] if restart else frozenset()
    for subset in subsets:
        successors = set().union(*[nfa.follow[position] for position in subset])
        targets = [
            restart_positions | (positions & successors) for positions in class_ids
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; avoid counted repeats"
            )
        steps.append([state_ids[target] for target in targets])
        accepts.append(sum({nfa.accepts[position] for position in subset}))
    return (
        np.array(steps),
        np.array(accepts, np.min_scalar_type(max(accepts))),
        byte_classes,
    )


def _minimise_dfa(
    steps: np.ndarray, accepts: np.ndarray, byte_classes: list[int]
) -> ByteAutomaton:
    _, representatives, blocks = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    num_blocks = 0
    while num_blocks < len(representatives):
        num_blocks = len(representatives)
        signatures = np.column_stack([blocks, blocks[steps]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = np.ascontiguousarray(
        blocks[steps[representatives]][:, byte_classes], np.int32
    )
    return ByteAutomaton(transitions, accepts[representatives], int(blocks[0]))
