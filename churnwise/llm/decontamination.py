"""Find passages of test questions and answers in documents with one Aho-Corasick automaton.

Texts are compared by their words: runs of digits, letters (A-Z in lower case)
and characters beyond ASCII. A window is ten consecutive words of an item, or
the whole item if it is shorter. All windows of all items form one automaton,
which reads each document once. Normalising keeps every byte in its place, so
found words map straight to offsets in the original text.
"""

from __future__ import annotations

import functools
import pickle
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import chars_before, read_columns, utf8

WINDOW_WORDS = 10
#: Test-item text that one automaton holds; a larger set is read in blocks of about this size.
BLOCK_CHARS = 4_000_000
#: Each byte's place in a normalised text: digits and letters in lower case, bytes beyond ASCII, else a space.
_WORD_BYTES = bytes(x if x > 127 else ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(256))
_WORD = re.compile(rb"[^ ]+")
_FOUND = "struct<n_words:bigint,hits:array<bigint>,spans:array<bigint>,items:array<string>,leaked:boolean>"


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(_WORD_BYTES).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> bytes:
    """The pickled automaton of all windows of ``(item_id, text)`` pairs.

    A window leads to its number of words and the ids of the items it is in.
    """
    owners: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        own = words((text or "").encode())
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start : start + window]
            ids = owners.setdefault(b" ".join(part), (len(part), set()))[1]
            if item is not None:
                ids.add(item)
    automaton = ahocorasick.Automaton()
    for key, (count, ids) in owners.items():
        automaton.add_word(f" {key.decode('latin-1')} ", (count, sorted(ids)))
    automaton.make_automaton()
    return pickle.dumps(automaton)


@functools.lru_cache(maxsize=1)
def _loaded(pickled: bytes) -> ahocorasick.Automaton:
    return pickle.loads(pickled)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def scan(automaton: ahocorasick.Automaton, text: bytes, before: dict | None = None) -> dict:
    """Words of ``text`` inside windows, with the items found.

    ``hits`` lists merged word ranges and ``spans`` the same passages in code
    points of the original text, each as start, end, start, end ...
    ``leaked`` tells whether the text has a full window, or a shorter item that
    makes up over half of its words: a short answer says little by itself.
    ``before`` is what earlier blocks of items found in this text.
    """
    plain = text.translate(_WORD_BYTES)
    own = plain.split()
    ranges = list(zip(*[iter(before["hits"] or [])] * 2)) if before else []
    items = set(before["items"] or []) if before else set()
    leaked = bool(before and before["leaked"])
    short: dict[tuple[bytes, ...], tuple[int, int]] = {}  # where the last one ended, and the words in all of them
    if own and len(automaton):
        ends = None
        for end, (count, ids) in automaton.iter(f" {b' '.join(own).decode('latin-1')} "):
            if ends is None:
                ends = np.cumsum([len(word) + 1 for word in own])
            last = int(np.searchsorted(ends, end))
            ranges.append((last - count + 1, last + 1))
            items.update(ids)
            if count >= WINDOW_WORDS:
                leaked = True
            elif not leaked:
                item = tuple(own[last - count + 1 : last + 1])
                ended, covered = short.get(item, (0, 0))
                short[item] = last + 1, covered + min(count, last + 1 - ended)
    leaked = leaked or any(2 * covered > len(own) for _, covered in short.values())
    ranges = _merged(ranges)
    spans: list[int] = []
    if ranges:
        places = [match.span() for match in _WORD.finditer(plain)]
        offsets = [x for start, end in ranges for x in (places[start][0], places[end - 1][1])]
        at = chars_before(text, offsets)
        spans = [at[x] for x in offsets]
    return {"n_words": len(own), "hits": [x for pair in ranges for x in pair], "spans": spans, "items": sorted(items), "leaked": leaked}


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct column ``leaks`` of benchmark passages in its ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Its size is measured first. A
    set larger than ``block_chars`` is dealt into blocks, and each block's
    automaton reads the documents in turn, so neither the driver nor a task
    ever holds more than one block. Null texts have no words. An item without
    an id marks words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    found: Column = F.lit(None).cast(_FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(build_automaton([tuple(row) for row in part.collect()]))
        docs = docs.withColumn("leaks", _scanner(shared)(F.col("text"), found))
        found = F.col("leaks")
    return docs


def _scanner(shared):
    @F.arrow_udf(_FOUND)
    def scan_texts(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _loaded(shared.value)
        found = [scan(automaton, text, old) for text, old in zip(utf8(texts), before.to_pylist(), strict=True)]
        whole = pa.list_(pa.int64())
        kinds = [("n_words", pa.int64()), ("hits", whole), ("spans", whole), ("items", pa.list_(pa.string())), ("leaked", pa.bool_())]
        return pa.array(found, pa.struct(kinds))

    return scan_texts


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found.

    ``items_sha256`` is the digest of the found item ids, sorted as text and
    joined by commas; ``passages`` gives the code-point ranges of the hits.
    """
    docs = read_columns(spark, root, "documents", "doc_id", "text")
    found = find_passages(docs, read_columns(spark, root, "benchmark", "item_id", "text")).select("doc_id", "leaks.*")
    hit = F.expr("aggregate(transform(hits, (x, i) -> IF(i % 2 = 1, x, -x)), 0L, (sum, x) -> sum + x)")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.col("spans").alias("passages"),
    )
