"""Find credentials in texts with one combined deterministic automaton.

The rules' regular expressions are read right to left and merged into a single
automaton by subset construction and minimisation. One pass over the bytes, from
the end of a text to its start, then marks every place where a match of any rule
begins. The length of a match, and with it the next place to look from, is read
with the rule's own expression at the marked places only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame

from hubsat.llm.common import Texts, with_text_columns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches, and how long ``group`` must be for the match to count.

    Patterns are over UTF-8 bytes and made of literals, positive sets, groups,
    alternatives and greedy repeats. A match that is too short is dropped, but
    the search for the kind goes on behind it.
    """

    kind: str
    pattern: bytes
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", rb"[0-9a-f]{24,}", 0, 24),
)

#: Published token formats of code hosts, cloud and chat services, signed web tokens and key files.
FORMAT_RULES = (
    Rule("git_host", rb"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("cloud_key", rb"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("chat_token", rb"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Never part of UTF-8, so no match crosses it.
GAP = 0xFF


class _Backward:
    """Nondeterministic automaton of the rules, each read from its last byte to its first."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.steps: list[tuple[frozenset[int], int]] = []  # on these bytes, to this node
        self.skips: dict[int, list[int]] = {}
        self.ends = [self._node() for _ in rules]
        self.starts = [
            self._sequence(parser.parse(rule.pattern), end, False) for rule, end in zip(rules, self.ends)
        ]

    def _node(self, on: Iterable[int] = (), to: int = -1) -> int:
        self.steps.append((frozenset(on), to))
        return len(self.steps) - 1

    def _fork(self, *to: int) -> int:
        node = self._node()
        self.skips[node] = list(to)
        return node

    def _sequence(self, items: Iterable, to: int, fold: bool) -> int:
        for kind, value in items:  # the first item is the last to be read
            to = self._item(kind, value, to, fold)
        return to

    def _item(self, kind, value, to: int, fold: bool) -> int:
        if kind is op.LITERAL:
            return self._node(_folded([value], fold), to)
        if kind is op.IN:
            chosen = [b for k, v in value for b in ([v] if k is op.LITERAL else range(v[0], v[1] + 1) if k is op.RANGE else _refuse(k))]
            return self._node(_folded(chosen, fold), to)
        if kind is op.SUBPATTERN:
            _, added, _, inner = value
            return self._sequence(inner, to, fold or bool(added & re.IGNORECASE))
        if kind is op.BRANCH:
            return self._fork(*(self._sequence(branch, to, fold) for branch in value[1]))
        if kind is op.MAX_REPEAT:
            least, most, inner = value
            if most is op.MAXREPEAT:
                loop = self._fork(to)
                self.skips[loop].append(self._sequence(inner, loop, fold))
                to = loop
            else:
                leave = to
                for _ in range(most - least):
                    to = self._fork(leave, self._sequence(inner, to, fold))
            for _ in range(least):
                to = self._sequence(inner, to, fold)
            return to
        return _refuse(kind)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        found, queue = set(), list(nodes)
        while queue:
            node = queue.pop()
            if node not in found:
                found.add(node)
                queue += self.skips.get(node, ())
        return frozenset(n for n in found if n not in self.skips)


def _folded(chosen: Iterable[int], fold: bool) -> set[int]:
    chosen = set(chosen)
    if fold:
        chosen |= {b ^ 32 for b in chosen if chr(b).isascii() and chr(b).isalpha()}
    return chosen


def _refuse(kind):
    raise ValueError(f"a scan rule can't use {kind}")


class Automaton:
    """Transition array over byte classes, and for each state the rules whose match begins there."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = tuple(rules)
        nfa = _Backward(rules)
        seen: dict[tuple, int] = {}
        self.classes = np.zeros(256, dtype=np.uint8)
        sample = []  # a byte of each class
        for byte in range(256):
            key = tuple(byte in on for on, _ in nfa.steps)
            if key not in seen:
                seen[key] = len(seen)
                sample.append(byte)
            self.classes[byte] = seen[key]
        always = nfa.closure(nfa.starts)
        numbers, rows, queue = {always: 0}, [], [always]
        for state in queue:
            row = []
            for byte in sample:
                to = always | nfa.closure(t for on, t in (nfa.steps[n] for n in state) if byte in on)
                if to not in numbers:
                    numbers[to] = len(numbers)
                    queue.append(to)
                row.append(numbers[to])
            rows.append(row)
        begins = [sum(1 << k for k, end in enumerate(nfa.ends) if end in state) for state in queue]
        self._minimise(np.array(rows), np.array(begins, dtype=np.int64))

    def _minimise(self, table: np.ndarray, begins: np.ndarray) -> None:
        """Merge states that no continuation tells apart; the start becomes state 0."""
        _, block = np.unique(begins, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer
        order = np.argsort(first != first[finer[0]], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.table = rank[finer[table[first[order]]]]
        self.begins = begins[first[order]]

    @cached_property
    def _flat(self) -> np.ndarray:
        """The transition array in one row; states count in steps of its width."""
        return np.ascontiguousarray(self.table * self.table.shape[1], dtype=np.intp).reshape(-1)

    def starts(self, data: np.ndarray, length: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Ascending places where a match begins, and the rules (as bits) that match there.

        The bytes are cut into pieces of ``length`` that advance side by side,
        each from the start state. Where the piece before ended in another
        state, the piece is read again until it meets the states found first.
        """
        width = self.table.shape[1]
        pieces = max(1, -(-len(data) // length))
        classes = np.full(pieces * length, self.classes[GAP], dtype=np.uint8)
        classes[: len(data)] = self.classes[data[::-1]]
        classes = np.ascontiguousarray(classes.reshape(pieces, length).T)
        states = np.empty((length, pieces), dtype=np.int32)
        state, place = np.zeros(pieces, dtype=np.intp), np.empty(pieces, dtype=np.intp)
        for at in range(length):
            np.add(state, classes[at], out=place)
            np.take(self._flat, place, out=state, mode="clip")
            states[at] = state
        redo = np.flatnonzero(states[-1, :-1]) + 1
        while redo.size:
            state, open_ = states[-1, redo - 1].astype(np.intp), redo
            for at in range(length):
                state = self._flat[state + classes[at, open_]]
                changed = state != states[at, open_]
                states[at, open_] = state
                open_, state = open_[changed], state[changed]
                if not open_.size:
                    break
            redo = open_[open_ < pieces - 1] + 1
        marked = np.flatnonzero(self.begins)
        found = np.zeros(len(self.begins), dtype=bool)
        found[marked] = True
        at, piece = np.nonzero(np.repeat(found, width)[states])
        place = len(data) - 1 - (piece * length + at)
        order = np.argsort(place)
        return place[order], self.begins[states[at, piece][order] // width]

    def spans(self, texts: Texts) -> Iterator[list[dict]]:
        """Each text's matches by start, then rule; places count code points and the end is exclusive."""
        encoded = [(t or "").encode() for t in texts]
        whole = b"\xff".join(encoded) + b"\xff"
        data = np.frombuffer(whole, dtype=np.uint8)
        begin = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
        place, rules = self.starts(data)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, rule in enumerate(self.rules):
            match, behind = re.compile(rule.pattern).match, 0
            at = place[(rules >> number & 1).astype(bool)]
            for start, row in zip(at.tolist(), (np.searchsorted(begin, at, side="right") - 1).tolist()):
                if start >= behind and (m := match(whole, start)):
                    behind = m.end()
                    if len(m[rule.group]) >= rule.min_length:
                        found[row].append((start, number, behind))
        for row, matches in enumerate(found):
            yield self._in_code_points(data, int(begin[row]), sorted(matches))

    def _in_code_points(self, data: np.ndarray, begin: int, matches: list[tuple[int, int, int]]) -> list[dict]:
        out, before, at = [], 0, begin
        for start, number, end in matches:
            before, at = before + _code_points(data[at:start]), start
            out.append({"kind": self.rules[number].kind, "start": before, "end": before + _code_points(data[start:end])})
        return out


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``secrets``: every match of every rule in the whole text, by start, then rule.

    One row per input row, in one pass without a shuffle. NULL and empty texts
    have an empty array; repeated rows each get their own. A ``secrets`` column
    of the input is replaced. ``keep`` limits the other columns carried along.
    """
    automaton = Automaton(rules)
    return with_text_columns(
        docs, "secrets array<struct<kind: string, start: int, end: int>>",
        lambda: lambda texts: [list(automaton.spans(texts))], text, keep,
    )
