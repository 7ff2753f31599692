"""Secrets in texts, found by automata made from all rules together.

Each rule is a regular expression over bytes. The rules are compiled into deterministic automata
(subset construction, then merging of equal states) held as transition arrays:

1. One pass over the bytes tells which rules match in which stretch of text. Stretches end at
   bytes that return every state to the start, so no match crosses them.
2. In a stretch with a match, the automaton of all rules reversed reads from the end to the
   front. It accepts wherever a match begins.
3. From the leftmost beginning, the rule's own automaton reads on for as long as the match can
   grow. The next match of the rule begins after it.

So matches are leftmost, longest and never overlap within a rule.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.hashing import groups_of, joined

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_BYTES = 1 << 21
#: Bytes of a stretch scanned side by side with others; the rest of a longer one is scanned alone.
ABREAST = 1024


@dataclass(frozen=True)
class Rule:
    """Matches of ``lead`` and then ``pattern`` are secrets of this kind if the latter's part has ``least`` bytes or more.

    A byte that can continue ``lead`` must not begin ``pattern``, so that it is clear where the one
    ends. Shorter matches are dropped after matching: none begins within them. A high ``least``
    costs nothing, whereas each repetition in {n,} adds states.
    """

    kind: str
    pattern: str
    least: int = 0
    lead: str = ""


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


#: Supported syntax: literals, \xHH, [classes], groups, |, ?, *, + and {n,}.
RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        "(" + "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key"))) + r""")["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{6,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("hosting_token", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
)


def _parse(pattern: str) -> tuple:
    """A pattern as nested ('set', bytes), ('all', parts), ('any', choices) and ('many', part, least, most)."""
    at = 0

    def char() -> int:
        nonlocal at
        if pattern[at] == "\\":
            at += 2
            if pattern[at - 1] == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
            return ord(pattern[at - 1])
        at += 1
        return ord(pattern[at - 1])

    def members() -> frozenset[int]:
        nonlocal at
        found: set[int] = set()
        while pattern[at] != "]":
            first = last = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = char()
            found.update(range(first, last + 1))
        at += 1
        return frozenset(found)

    def choices() -> tuple:
        nonlocal at
        found = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            found.append(sequence())
        return ("any", found)

    def sequence() -> tuple:
        nonlocal at
        parts: list[tuple] = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                part = choices()
                at += 1
            elif pattern[at] == "[":
                at += 1
                part = ("set", members())
            else:
                part = ("set", frozenset([char()]))
            if count := re.compile(r"[?*+]|\{(\d+),\}").match(pattern, at):
                at = count.end()
                part = ("many", part, int(count[1] or count[0] == "+"), 1 if count[0] == "?" else None)
            parts.append(part)
        return ("all", parts)

    return choices()


def _shortest(part: tuple) -> tuple:
    """A pattern that ends as soon as ``part`` has matched: further repeats at its end tell nothing new."""
    if part[0] in ("all", "any") and part[1]:
        return (part[0], [*part[1][:-1], _shortest(part[1][-1])] if part[0] == "all" else [_shortest(p) for p in part[1]])
    if part[0] == "many" and part[3] is None:
        return ("all", [part[1]] * part[2])
    return part


def _reversed(part: tuple) -> tuple:
    """The pattern of the same texts read from their ends."""
    if part[0] in ("all", "any"):
        parts = [_reversed(p) for p in part[1]]
        return (part[0], parts[::-1] if part[0] == "all" else parts)
    return ("many", _reversed(part[1]), *part[2:]) if part[0] == "many" else part


class Automaton:
    """Several patterns as one automaton over bytes.

    ``step[state + byte]`` is the next state (states are multiples of 256, the start is 0),
    ``accepts[state >> 8]`` has bit i set where pattern i has just matched. A match may begin at
    any byte, or only at the first one if ``anchored``; then ``dead`` is the state without a way on.
    """

    def __init__(self, patterns: list[tuple], anchored: bool = False):
        self.free: list[list[int]] = [[]]
        self.moves: list[tuple[frozenset[int], int]] = [(frozenset(), 0)]
        ends = {self._add(pattern, 0): 1 << i for i, pattern in enumerate(patterns)}
        self._determine(ends, anchored)
        del self.free, self.moves

    @cached_property
    def lists(self) -> tuple[list[int], list[int]]:
        """``step`` and ``accepts`` for reading one byte at a time."""
        return self.step.tolist(), self.accepts.tolist()

    def _node(self) -> int:
        self.free.append([])
        self.moves.append((frozenset(), 0))
        return len(self.free) - 1

    def _add(self, part: tuple, start: int) -> int:
        """Add nodes for ``part`` that begin at ``start``; the node where it ends."""
        if part[0] == "set":
            here, end = self._node(), self._node()
            self.free[start].append(here)
            self.moves[here] = (part[1], end)
            return end
        if part[0] == "all":
            return reduce(lambda node, p: self._add(p, node), part[1], start)
        if part[0] == "any":
            end = self._node()
            for choice in part[1]:
                self.free[self._add(choice, start)].append(end)
            return end
        _, inner, least, most = part
        for _ in range(least):
            start = self._add(inner, start)
        loop, end = self._node(), self._node()
        self.free[start].append(loop)
        self.free[loop].append(end)
        self.free[self._add(inner, loop)].append(end if most else loop)
        return end

    def _reach(self, nodes: set[int]) -> frozenset[int]:
        """The nodes reached without reading; only those that read or end a rule tell states apart."""
        found, todo = set(nodes), list(nodes)
        while todo:
            new = [n for n in self.free[todo.pop()] if n not in found]
            found.update(new)
            todo += new
        return frozenset(found)

    def _determine(self, ends: dict[int, int], anchored: bool) -> None:
        kinds: dict[tuple, list[int]] = {}
        for b in range(256):
            kinds.setdefault(tuple(b in reads for reads, _ in self.moves), []).append(b)
        begin = self._reach({0})
        always = frozenset() if anchored else begin
        states, todo, rows = {begin: 0}, [begin], []
        for state in todo:
            row = []
            for same in kinds.values():
                after = self._reach({self.moves[n][1] for n in state if same[0] in self.moves[n][0]}) | always
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum(bit for node, bit in ends.items() if node in state) for state in todo])
        group = np.unique(accepts, return_inverse=True)[1]
        while True:  # states are equal if they accept the same and lead to equal states
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        order = np.unique(group, return_index=True)[1]
        rank = np.argsort(np.argsort(order))
        group, order = rank[group], np.sort(order)
        self.accepts = accepts[order].astype(np.int64)
        step = np.zeros((len(order), 256), np.int32)
        for column, same in enumerate(kinds.values()):
            step[:, same] = group[table[order, column]][:, None] * 256
        self.step = step.ravel()
        self.dead = int(group[states[frozenset()]]) * 256 if frozenset() in states else -1


class Scanner:
    """The automata of ``rules``."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        leads = [_parse(rule.lead) for rule in rules]
        whole = [("all", [lead, _parse(rule.pattern)]) for lead, rule in zip(leads, rules)]
        short = [_shortest(pattern) for pattern in whole]
        self.anywhere = Automaton(short)
        self.backward = Automaton([_reversed(pattern) for pattern in short])
        self.onward = [Automaton([lead, pattern], anchored=True) for lead, pattern in zip(leads, whole)]
        self.resets = (self.anywhere.step.reshape(-1, 256) == 0).all(axis=0)

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Stretches of ``data`` with a match: start, end and the bits of the rules that match."""
        a, every = np.frombuffer(data, np.uint8), self.anywhere
        edge = np.diff(np.concatenate([[0], (~self.resets[a]).astype(np.int8), [0]]))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        order = np.argsort(start - end, kind="stable")
        start, end = start[order], end[order]
        size, state, hits = end - start, np.zeros(len(start), np.int32), np.zeros(len(start), np.int64)
        active = np.searchsorted(-size, -np.arange(min(int(size.max(initial=0)), ABREAST)), "left")
        for i, n in enumerate(active):
            state[:n] = every.step[state[:n] + a[start[:n] + i]]
            hits[:n] |= every.accepts[state[:n] >> 8]
        for lane in np.flatnonzero(size > ABREAST):
            (step, accepts), now, met = every.lists, int(state[lane]), set()
            for byte in data[start[lane] + ABREAST : end[lane]]:
                now = step[now + byte]
                met.add(now)
            hits[lane] |= reduce(lambda x, s: x | accepts[s >> 8], met, 0)
        found = np.flatnonzero(hits)
        return sorted(zip(start[found].tolist(), end[found].tolist(), hits[found].tolist()))

    def spans(self, stretch: bytes) -> Iterator[tuple[int, int, int]]:
        """The secrets in a stretch: start, end and rule number."""
        step, accepts = self.backward.lists
        state, begins = 0, []
        for at in range(len(stretch) - 1, -1, -1):
            state = step[state + stretch[at]]
            if accepts[state >> 8]:
                begins.append((at, accepts[state >> 8]))
        free = [0] * len(self.rules)
        for start, bits in reversed(begins):
            for i, rule in enumerate(self.rules):
                if bits >> i & 1 and start >= free[i]:
                    value, free[i] = self._extent(i, stretch, start)
                    if free[i] - value >= rule.least:
                        yield start, free[i], i

    def _extent(self, i: int, stretch: bytes, start: int) -> tuple[int, int]:
        """Where the part after the lead begins and where the match ends, for a match of rule ``i`` that begins at ``start``."""
        (step, accepts), dead = self.onward[i].lists, self.onward[i].dead
        state, value, end = 0, start, start
        for at in range(start, len(stretch)):
            state = step[state + stretch[at]]
            if state == dead:
                break
            if accepts[state >> 8] & 1:
                value = at + 1
            if accepts[state >> 8] & 2:
                end = at + 1
        return value, end


def find(scanner: Scanner, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """For each UTF-8 text its secrets as (start, end, rule number), in code points, by start and then rule."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last in groups_of(texts, GROUP_BYTES):
        data, starts = joined(texts[first:last])
        for a, b, _ in scanner.scan(data):
            text = int(np.searchsorted(starts, a, "right")) - 1
            shift = a - int(starts[text])
            out[first + text] += [(start + shift, end + shift, i) for start, end, i in scanner.spans(data[a:b])]
    for text, spans in zip(texts, out):
        spans.sort(key=lambda s: (s[0], s[2]))
        if spans and not text.isascii():
            continued = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)])
            spans[:] = [(a - int(continued[a]), b - int(continued[b]), i) for a, b, i in spans]
    return out


def secrets_column(scanner: Scanner, text: Column) -> Column:
    """The secrets of each text: array of ``kind, start, end`` (code points, end exclusive). A null text has none."""
    kinds = [rule.kind for rule in scanner.rules]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = find(scanner, [(t or "").encode() for t in texts.to_pylist()])
            yield pa.array([[{"kind": kinds[i], "start": a, "end": b} for a, b, i in spans] for spans in found], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)
