"""Find credentials in texts with one combined deterministic automaton.

The automaton of all rules reads a text once, from its end, and marks every
byte at which a match of some rule starts. Matches are then taken from left to
right, each as long as possible and none overlapping the one before of its rule.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.automata import Automaton, compile_patterns
from churnwise.llm.common import chars_before, read_columns, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long a group of the match must be at least.

    ``rest`` is what else belongs to the secret if it follows; it also matches nothing.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    rest: str = ""


def _key_body() -> str:
    """What follows the first line of a PEM key: encryption headers, base64 lines and the last line.

    Lines may be quoted, indented, escaped, marked as removed or joined. Without a last line,
    the key goes on as long as runs of 16 base64 characters do, and over one shorter run.
    """
    gap = r"([^A-Za-z0-9+/-]|\\[nrt]|\x0a-)*"
    headers = rf"({gap}(Proc-Type|DEK-Info):\x20*[^\x20\x0a\\]+)*"
    line, short = rf"({gap}[A-Za-z0-9+/]{{16,}})", rf"({gap}[A-Za-z0-9+/]+=*)?"
    return rf"({headers}({line}+{short}|{line}*{short}{gap}-----END [A-Z ]*PRIVATE KEY-----))?"


#: Generic kinds, in the order in which spans that start together are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
#: Kinds with a marker of their own, as their issuers publish it.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_key_body()),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("map_key", r"AIza[A-Za-z0-9_-]+", 39),
)
RULES = BASE_RULES + MARKED_RULES


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        starts = compile_patterns([rule.pattern for rule in rules], search=True, backwards=True)
        self.classes = bytes(kind + 1 for kind in starts.classes)
        self.start = _linked(starts)
        self.exact = [re.compile(rule.pattern.encode()) for rule in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in bytes, by start, then by rule."""
        state, places, marks = self.start, [], []
        for at, kind in enumerate(text[::-1].translate(self.classes), 1):
            state = state[kind]
            if state[0]:
                places.append(len(text) - at)
                marks.append(state[0])
        places, marks = np.array(places[::-1], int), np.array(marks[::-1], int)
        found = []
        for number, rule in enumerate(self.rules if len(places) else ()):
            own = places[(marks >> number) & 1 == 1]
            at = 0
            while at < len(own):
                start = int(own[at])
                end = _longest(_whole(rule), text, start)
                size = len(self.exact[number].fullmatch(text, start, end)[rule.group]) if rule.group else end - start
                if size >= rule.least:
                    found.append((start, end, number))
                at = int(np.searchsorted(own, end))
        return sorted(found, key=itemgetter(0, 2))


@functools.cache
def _whole(rule: Rule) -> Automaton:
    """Compiled when the first match starts, as few texts have every kind."""
    return compile_patterns([rule.pattern + rule.rest])


def _linked(automaton: Automaton) -> list:
    """The states as lists: first the accepted rules, then the next state for each class of bytes."""
    states: list[list] = [[] for _ in automaton.table]
    for state, row, accepted in zip(states, automaton.table, automaton.accepts, strict=True):
        state.append(accepted)
        state.extend(states[to] for to in row)
    return states[0]


def _longest(automaton: Automaton, text: bytes, start: int) -> int:
    """The end of the longest match that starts at ``start``."""
    state, end = 0, start
    dead = _dead(automaton)
    for at in range(start, len(text)):
        state = automaton.table[state][automaton.classes[text[at]]]
        if automaton.accepts[state]:
            end = at + 1
        elif state == dead:
            break
    return end


def _dead(automaton: Automaton) -> int | None:
    """The state that no text leaves and that accepts nothing."""
    stuck = (x for x, row in enumerate(automaton.table) if not automaton.accepts[x] and set(row) == {x})
    return next(stuck, None)


@functools.lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text column as ``kind:start:end``, comma-joined.

    Positions are code points, the end exclusive. Spans are ordered by start,
    then by rule. A null or empty text gives an empty string.
    """

    @F.arrow_udf("string")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        found = []
        for text in utf8(texts):
            spans = scanner.spans(text)
            at = chars_before(text, [x for span in spans for x in span[:2]])
            found.append(",".join(f"{rules[rule].kind}:{at[start]}:{at[end]}" for start, end, rule in spans))
        return pa.array(found, pa.string())

    return scan(text)


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret, or stretch of overlapping secrets, replaced by ``[kind]``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        masked = []
        for text in texts.cast(pa.binary()).to_pylist():
            parts, done = [], 0
            for start, end, rule in scanner.spans(text or b""):
                if start >= done:
                    parts += [text[done:start], f"[{rules[rule].kind}]".encode()]
                done = max(done, end)
            masked.append(b"".join([*parts, text[done:]]) if parts else text)
        return pa.array(masked, pa.binary()).cast(pa.string())

    return mask(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each generic kind, their digest, and the spans of all kinds."""
    docs = read_columns(spark, root, "documents", "doc_id", "text")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("spans"))
    spans = F.filter(F.split("spans", ","), lambda span: F.length(span) > 0)
    base = F.filter(spans, lambda span: F.substring_index(span, ":", 1).isin([rule.kind for rule in BASE_RULES]))
    counts = [_count(spans, rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), "spans")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.startswith(f"{kind}:"))).cast("long")
