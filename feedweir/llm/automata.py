r"""Regular expressions compiled to minimal deterministic finite automata (DFAs) over bytes.

Patterns may use ASCII literals, classes, escapes, ``.``, groups, ``(?i:...)``, ``|`` and the greedy
quantifiers. They match bytes, so a negated class consumes a non-ASCII character byte by byte.
Anchors, lookarounds, backreferences and lazy quantifiers are unsupported and raise an error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Never valid in UTF-8 and never matched, so it can delimit texts that are scanned together.
SEPARATOR = 0xFF

MAX_PATTERNS = 63
MAX_STATES = 100_000

# A scan splits its input into lanes of this many bytes and vectorises each step across them.
_LANE_LENGTH = 512

_TOKEN_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\((?:\?i?:)?|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_QUANTIFIER_PATTERN = re.compile(r"[*+?]|\{\d+(?:,\d*)?\}")
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(r"[$^]|\\[bBAZ\d]|[^\0-\x7f]")


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA: state ``s`` transitions to ``table[s, classes[b]]`` on byte ``b``.

    State 0 is the start state. Bit ``k`` of ``accepts[s]`` is set if ``s`` accepts pattern ``k``.
    """

    classes: np.ndarray
    table: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        Each lane first runs speculatively from the start state. If the previous lane ends in a
        different state, the lane is rescanned until both runs converge, which takes a few bytes.
        """
        padded = np.full(
            -(-len(data) // _LANE_LENGTH) * _LANE_LENGTH, self.classes[SEPARATOR]
        )
        symbols = self.classes.take(data, out=padded[: len(data)])
        lane_symbols = np.ascontiguousarray(padded.reshape(-1, _LANE_LENGTH).T)
        lane_states = np.zeros((_LANE_LENGTH + 1, lane_symbols.shape[1]), np.int32)
        for step, column in enumerate(lane_symbols):
            self.table.take(
                lane_states[step] * self.table.shape[1] + column,
                out=lane_states[step + 1],
            )
        states = lane_states[1:].T.ravel()[: len(data)]
        for position in range(_LANE_LENGTH, len(data), _LANE_LENGTH):
            state = self._rows[states[position - 1]][symbols[position]]
            while state != states[position]:
                states[position] = state
                position += 1
                if position == len(data):
                    return states
                state = self._rows[state][symbols[position]]
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return every ``end`` where a pattern matches ``data[start:end]``, in ascending order."""
        transitions = self._rows
        classes = self.classes.tolist()
        accepts = self.accepts.tolist()
        state, ends = 0, [start] if accepts[0] else []
        dead_state = transitions[0][classes[SEPARATOR]]
        for position in range(start, len(data)):
            state = transitions[state][classes[data[position]]]
            if state == dead_state:
                break
            if accepts[state]:
                ends.append(position + 1)
        return ends

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.table.tolist()


def compile_anchored_dfa(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings that fully match ``pattern``."""
    return _compile_dfa([pattern], backwards=False)


def compile_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile one DFA that scans backwards and accepts at the start of any pattern's match."""
    return _compile_dfa(patterns, backwards=True)


def _compile_dfa(patterns: Sequence[str], backwards: bool) -> Automaton:
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _NFA(backwards)
    final_states = [
        nfa.add(_parse_regex(pattern), nfa.state_after(0)) for pattern in patterns
    ]
    if backwards:
        nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimise_dfa(nfa.determinised(final_states))


def _parse_regex(pattern: str) -> tuple:
    """Parse ``pattern`` into an AST of ``bytes``, ``sequence``, ``choice`` and ``repeat`` nodes."""
    tokens = _TOKEN_PATTERN.findall(pattern)[::-1]

    def parse_alternation(flags: int) -> tuple:
        branches = [[]]
        while tokens and tokens[-1] != ")":
            if tokens[-1] == "|":
                tokens.pop()
                branches.append([])
                continue
            node = parse_atom(tokens.pop(), flags)
            if tokens and _QUANTIFIER_PATTERN.fullmatch(tokens[-1]):
                node = ("repeat", node, *_parse_quantifier(tokens.pop()))
            branches[-1].append(node)
        return "choice", [("sequence", branch) for branch in branches]

    def parse_atom(token: str, flags: int) -> tuple:
        if token.startswith("("):
            group = parse_alternation(
                flags | re.IGNORECASE if token == "(?i:" else flags
            )
            tokens.pop()
            return group
        if (
            _QUANTIFIER_PATTERN.fullmatch(token)
            or _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token)
            or not token.isascii()
        ):
            raise ValueError(f"{token!r} in {pattern!r} is not supported")
        byte_pattern = re.compile(token.encode(), flags)
        return "bytes", frozenset(
            b"".join(byte_pattern.findall(bytes(range(SEPARATOR))))
        )

    re.compile(pattern)
    return parse_alternation(0)


def _parse_quantifier(quantifier: str) -> tuple[int, int | None]:
    bounds = {"*": "0,", "+": "1,", "?": "0,1"}.get(quantifier) or quantifier[1:-1]
    min_count, comma, max_count = bounds.partition(",")
    return int(min_count), (
        None if comma and not max_count else int(max_count or min_count)
    )


class _NFA:
    """A nondeterministic automaton built by Thompson's construction. State 0 is the start state."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self._skips: list[list[int]] = [[]]

    def state_after(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        for state in states:
            self._skips[state].append(len(self.moves))
        self.moves.append([])
        self._skips.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, state: int) -> int:
        """Attach the NFA fragment for ``node`` to ``state`` and return its end state."""
        match node:
            case "bytes", byte_set:
                end = self.state_after()
                self.moves[state].append((byte_set, end))
                return end
            case "sequence", children:
                for child in reversed(children) if self._backwards else children:
                    state = self.add(child, state)
                return state
            case "choice", branches:
                return self.state_after(
                    *(self.add(branch, state) for branch in branches)
                )
            case "repeat", child, min_count, None:
                loop_state = self.state_after(
                    self.add(("sequence", [child] * min_count), state)
                )
                self._skips[self.add(child, loop_state)].append(loop_state)
                return self.state_after(loop_state)
            case "repeat", child, min_count, max_count:
                ends = [state]
                for _ in range(max_count):
                    ends.append(self.add(child, ends[-1]))
                return self.state_after(*ends[min_count:])

    def determinised(self, final_states: Sequence[int]) -> Automaton:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        byte_sets = dict.fromkeys(
            byte_set for moves in self.moves for byte_set, _ in moves
        )
        membership = [
            [byte in s for s in ({SEPARATOR}, *byte_sets)] for byte in range(256)
        ]
        _, representatives, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        closures = [
            self._closure(state, final_states) for state in range(len(self.moves))
        ]
        targets_by_class = [
            [
                [closures[end] for byte_set, end in moves if byte in byte_set]
                for moves in self.moves
            ]
            for byte in representatives.tolist()
        ]
        subsets = [closures[0]]
        state_ids = {closures[0]: 0}
        table = []
        for subset in subsets:
            row = [
                frozenset().union(*(c for state in subset for c in targets[state]))
                for targets in targets_by_class
            ]
            for target in row:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"The patterns need more than {MAX_STATES} states")
            table.append([state_ids[target] for target in row])
        accepts = [
            sum(1 << k for k, end in enumerate(final_states) if end in s)
            for s in subsets
        ]
        return Automaton(
            classes.astype(np.uint8), np.array(table), np.array(accepts, np.int64)
        )

    def _closure(self, state: int, final_states: Sequence[int]) -> frozenset[int]:
        """Return the states in the epsilon closure of ``state`` that consume a byte or accept."""
        visited, stack = {state}, [state]
        while stack:
            unvisited = set(self._skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(
            state for state in visited if self.moves[state] or state in final_states
        )


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Minimise by Moore's algorithm: partition states by accepted patterns, then by transitions."""
    table = automaton.table
    accepts = automaton.accepts
    blocks, num_blocks = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[table]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            break
        num_blocks = len(representatives)
    representatives.sort()
    state_ids = np.argsort(blocks[representatives]).astype(np.int32)
    return Automaton(
        automaton.classes,
        state_ids[blocks[table[representatives]]],
        accepts[representatives],
    )
