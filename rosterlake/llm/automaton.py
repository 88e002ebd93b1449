"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser, converted to a Glushkov NFA, determinized by subset construction and
minimized with Moore's algorithm. The DFA is stored as three arrays, and each input byte takes one lookup regardless
of the number of patterns. There is no backtracking, so no input can cause a pathologically slow scan.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Separates texts scanned in the same buffer. This byte never occurs in UTF-8, and no pattern matches it.
SEPARATOR = 0xFF

MAX_STATES = 50_000
LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """``transitions[state, byte_classes[byte]]`` is the next state, and ``accepts[state, pattern]`` marks a match."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run in lockstep, each speculatively from the start state. A mispredicted
        lane is rescanned from its actual state until it converges with the previous scan, usually within a few bytes.
        """
        padded = data + bytes([SEPARATOR]) * (LANE_BYTES - len(data) % LANE_BYTES)
        symbols = (
            np.frombuffer(padded.translate(self.byte_classes), np.uint8)
            .reshape(-1, LANE_BYTES)
            .T.copy()
        )
        num_classes = self.transitions.shape[1]
        table = (self.transitions * num_classes).ravel()
        state_offsets = np.empty(symbols.shape, np.int32)
        current_offsets = initial_offsets = np.full(
            symbols.shape[1], self.start * num_classes, np.int32
        )
        for step in range(LANE_BYTES):
            current_offsets = state_offsets[step] = table.take(
                current_offsets + symbols[step]
            )
        while len(
            lanes := np.flatnonzero(initial_offsets[1:] != state_offsets[-1, :-1]) + 1
        ):
            current_offsets = initial_offsets[lanes] = state_offsets[-1, lanes - 1]
            for step in range(LANE_BYTES):
                current_offsets = table.take(current_offsets + symbols[step, lanes])
                is_mismatch = current_offsets != state_offsets[step, lanes]
                if not is_mismatch.any():
                    break
                lanes = lanes[is_mismatch]
                current_offsets = current_offsets[is_mismatch]
                state_offsets[step, lanes] = current_offsets
        return state_offsets.T.ravel()[: len(data)] // num_classes

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of an anchored automaton's matches beginning at ``start``, in ascending order."""
        transitions, is_accepting, dead_state = self._as_lists
        state, position = self.start, start
        while state != dead_state:
            if is_accepting[state]:
                yield position
            state = (
                transitions[state][self.byte_classes[data[position]]]
                if position < len(data)
                else dead_state
            )
            position += 1

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], int]:
        transitions = self.transitions.tolist()
        return (
            transitions,
            self.accepts.any(axis=1).tolist(),
            transitions[self.start][self.byte_classes[SEPARATOR]],
        )


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the full matches of a pattern."""
    nfa = _Positions(backwards=False)
    return _minimise(*_determinise(nfa, [nfa.add(pattern)]))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a reverse DFA that scans a text from its end and accepts a pattern wherever one of its matches starts."""
    nfa = _Positions(backwards=True)
    # Give the start position a self-loop on every byte so that a match can end anywhere.
    nfa.members[0][:], nfa.follow[0] = True, 1
    return _minimise(*_determinise(nfa, [nfa.add(pattern) for pattern in patterns]))


class _Fragment(NamedTuple):
    """A pattern fragment: whether it matches the empty string, and its first and last positions as bitsets."""

    optional: bool
    first: int
    last: int


_EMPTY = _Fragment(True, 0, 0)
_START = _Fragment(False, 1, 1)


class _Positions:
    """A Glushkov NFA, storing the matching bytes and the follow set for each character position in its patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.members = [np.zeros(256, bool)]
        self.follow = [0]

    def add(self, pattern: str) -> int:
        """Attach a pattern to the start position and return its accepting positions as a bitset."""
        parsed = _parser.parse(pattern.encode())
        return self._chain(_START, self._sequence(parsed, parsed.state.flags)).last

    def _sequence(self, nodes: Sequence, flags: int) -> _Fragment:
        fragments = [self._item(node, flags) for node in nodes]
        return reduce(
            self._chain, reversed(fragments) if self.backwards else fragments, _EMPTY
        )

    def _item(self, node: tuple, flags: int) -> _Fragment:
        match str(node[0]), node[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                self.members.append(
                    np.isin(
                        np.arange(256),
                        list(b"".join(byte_regex.findall(bytes(range(SEPARATOR))))),
                    )
                )
                self.follow.append(0)
                return _Fragment(
                    False, 1 << len(self.follow) - 1, 1 << len(self.follow) - 1
                )
            case "SUBPATTERN", (_, added_flags, removed_flags, nodes):
                return self._sequence(nodes, (flags | added_flags) & ~removed_flags)
            case "BRANCH", (_, branches):
                branch_fields = zip(
                    *(self._sequence(nodes, flags) for nodes in branches), strict=True
                )
                return _Fragment(*(reduce(or_, values) for values in branch_fields))
            case "MAX_REPEAT", (min_count, max_count, nodes):
                return self._repeat(
                    nodes,
                    flags,
                    min_count,
                    None if max_count == _parser.MAXREPEAT else max_count,
                )
        raise re.error(
            f"An automaton can't express {node[0]}: use no anchors, look-arounds or lazy repeats."
        )

    def _repeat(
        self, nodes: Sequence, flags: int, min_count: int, max_count: int | None
    ) -> _Fragment:
        optional_tail = _EMPTY
        for _ in range(1 if max_count is None else max_count - min_count):
            optional_tail = self._chain(
                self._sequence(nodes, flags), optional_tail
            )._replace(optional=True)
        if max_count is None:
            self._chain(optional_tail, optional_tail)
        return reduce(
            self._chain,
            [*(self._sequence(nodes, flags) for _ in range(min_count)), optional_tail],
        )

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(head.optional and tail.optional, first, last)


def _determinise(
    nfa: _Positions, accept_masks: list[int]
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    class_signatures, byte_classes = np.unique(
        np.array(nfa.members).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << position for position in np.flatnonzero(signature).tolist())
        for signature in class_signatures
    ]
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise re.error(
                f"The patterns need over {MAX_STATES} states: write + instead of long counted repeats."
            )
    accepts = np.array(
        [[bool(subset & mask) for mask in accept_masks] for subset in subsets]
    )
    return byte_classes.astype(np.uint8).tobytes(), np.array(transitions), accepts


def _minimise(
    byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm: group states by accepted patterns, then refine by their transitions."""
    signatures, group_count = accepts, 0
    while True:
        packed_signatures = signatures.view(f"V{signatures.strides[0]}").ravel()
        _, representatives, groups = np.unique(
            packed_signatures, return_index=True, return_inverse=True
        )
        if len(representatives) == group_count:
            group_transitions = groups[transitions[representatives]].astype(np.int32)
            return Automaton(
                byte_classes,
                group_transitions,
                accepts[representatives],
                int(groups[0]),
            )
        signatures = np.column_stack([groups, groups[transitions]])
        group_count = len(representatives)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
