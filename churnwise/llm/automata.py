"""Byte automata compiled from regular expressions.

Patterns use literals, ``\\x20`` and ``\\.`` style escapes, classes, groups,
``(?i:...)``, alternatives and the quantifiers ``? * + {m} {m,} {m,n}``. The
automaton of several patterns is built by subset construction over classes of
bytes that no pattern tells apart, then minimised.
"""

from __future__ import annotations

from dataclasses import dataclass

_ANY = frozenset(range(256))


class _Reader:
    """Turns a pattern into nested ``(kind, ...)`` tuples."""

    def __init__(self, pattern: str):
        self.text, self.at, self.fold = pattern, 0, False

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choices(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("any", options) if len(options) > 1 else options[0]

    def sequence(self) -> tuple:
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.repeated(self.single()))
        return ("all", parts)

    def single(self) -> tuple:
        char = self.take()
        if char == "(":
            before = self.fold
            if self.text.startswith("?i:", self.at):
                self.at, self.fold = self.at + 3, True
            inner = self.choices()
            self.take()
            self.fold = before
            return inner
        if char == "[":
            return ("byte", self.byte_class())
        return ("byte", self.folded({self.escaped() if char == "\\" else ord(char)}))

    def escaped(self) -> int:
        if self.take() != "x":
            return ord(self.text[self.at - 1])
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def byte_class(self) -> frozenset:
        negated = self.peek() == "^"
        self.at += negated
        members: set[int] = set()
        while (char := self.take()) != "]":
            low = self.escaped() if char == "\\" else ord(char)
            high = low
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                char = self.take()
                high = self.escaped() if char == "\\" else ord(char)
            members.update(range(low, high + 1))
        return _ANY - members if negated else self.folded(members)

    def folded(self, members: set[int]) -> frozenset:
        if self.fold:
            members = members | {ord(chr(x).swapcase()) for x in members if x < 128}
        return frozenset(members)

    def repeated(self, part: tuple) -> tuple:
        while self.peek() and self.peek() in "?*+{":
            char = self.take()
            if char == "{":
                end = self.text.index("}", self.at)
                low, _, high = self.text[self.at : end].partition(",")
                least, most = int(low), int(high or 0) if "," in self.text[self.at : end] else int(low)
                most = most or None
                self.at = end + 1
            else:
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[char]
            part = ("repeat", part, least, most)
        return part


def _reversed(node: tuple) -> tuple:
    kind = node[0]
    if kind == "all":
        return ("all", [_reversed(x) for x in reversed(node[1])])
    if kind == "any":
        return ("any", [_reversed(x) for x in node[1]])
    return ("repeat", _reversed(node[1]), *node[2:]) if kind == "repeat" else node


class _Graph:
    """A nondeterministic automaton: free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add ``node`` behind ``start`` and return the state behind it."""
        kind = node[0]
        if kind == "byte":
            end = self.state()
            self.moves[start].append((node[1], end))
            return end
        if kind == "all":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in node[1]:
                begin = self.state()
                self.free[start].append(begin)
                self.free[self.add(part, begin)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        end = self.state()
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            self.free[loop].append(end)
            return end
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(part, start)
        self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        reached, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in reached:
                    reached.add(state)
                    todo.append(state)
        return frozenset(reached)


@dataclass
class Automaton:
    """``table[state][byte class]`` is the next state; ``accepts[state]`` has a bit for each pattern. State 0 starts."""

    classes: bytes
    table: list[list[int]]
    accepts: list[int]


def compile_patterns(patterns: list[str], search: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton of all patterns.

    ``search`` lets a match begin anywhere. ``backwards`` compiles the
    patterns for a text that is read from its end.
    """
    graph = _Graph()
    root = graph.state()
    ends = []
    for pattern in patterns:
        tree = _Reader(pattern).choices()
        ends.append(graph.add(_reversed(tree) if backwards else tree, root))
    sets = {members for moves in graph.moves for members, _ in moves}
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(x in members for members in sets), len(kinds)) for x in range(256))
    sample = [classes.index(kind) for kind in range(len(kinds))]

    start = graph.closure([root])
    numbers, order, table = {start: 0}, [start], []
    for states in order:
        row = []
        for byte in sample:
            reached = graph.closure([to for state in states for members, to in graph.moves[state] if byte in members])
            reached = reached | start if search else reached
            if reached not in numbers:
                numbers[reached] = len(order)
                order.append(reached)
            row.append(numbers[reached])
        table.append(row)
    accepts = [sum(1 << rule for rule, end in enumerate(ends) if end in states) for states in order]
    return Automaton(classes, *_minimised(table, accepts))


def _minimised(table: list[list[int]], accepts: list[int]) -> tuple[list[list[int]], list[int]]:
    """Merge states that no text tells apart, by refining groups until none splits."""
    groups, count = accepts, len(set(accepts))
    while True:
        names: dict[tuple, int] = {}
        groups = [names.setdefault((groups[state], *(groups[to] for to in row)), len(names)) for state, row in enumerate(table)]
        if len(names) == count:
            break
        count = len(names)
    first = {group: state for state, group in reversed(list(enumerate(groups)))}
    return [[groups[to] for to in table[first[x]]] for x in range(count)], [accepts[first[x]] for x in range(count)]
