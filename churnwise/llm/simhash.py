"""Near-duplicate groups by SimHash fingerprints.

Fingerprints are compared through an embedding: the number of one-bits in each
of 32 two-bit segments. The Manhattan distance of two embeddings never exceeds
the number of differing bits. The segments form eight bands, and if at most
four bits differ, at least four bands have the same counts. So every
fingerprint enters one grid cell for each choice of four bands, and near ones
meet in some cell. Inside a cell, the Manhattan distance over all segments
rules pairs out before the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, utf8
from churnwise.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
BANDS = 8
_PAIRS = 0x5555555555555555


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed number.

    A bit is one if it is set in over half the hashes of the text's shingles,
    repeats counted. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    last = ends[len(words) - count :].tolist()
    for first in range(0, count, 1 << 16):
        part = slice(first, first + (1 << 16))
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[part], last[part], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x, shingle_words) for x in utf8(texts)], pa.int64())

    return fingerprints(text)


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    """One-bits of the 32 two-bit segments of each fingerprint."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    return bits[:, ::2].astype(np.int8) + bits[:, 1::2].astype(np.int8)


def link_cell(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints of one cell which near pairs connect.

    A group grows from its first member: each member in turn takes in every
    free fingerprint near it. A cell full of near copies is thus exhausted
    after a few members, not after all pairs. Every link leads from a group's
    first member to another one.
    """
    links: list[tuple[int, int]] = []
    free, counts = prints, _segment_counts(prints)
    while len(free) > 1:
        first, todo = free[0], [(free[0], counts[0])]
        free, counts = free[1:], counts[1:]
        while todo and len(free):
            own, own_counts = todo.pop()
            near = np.flatnonzero(np.abs(counts - own_counts).sum(axis=1) <= max_bits)
            near = near[np.bitwise_count(free[near].view(np.uint64) ^ own.view(np.uint64)) <= max_bits]
            if len(near):
                links += [(int(first), int(x)) for x in free[near]]
                todo += list(zip(free[near], counts[near], strict=True))
                rest = np.ones(len(free), bool)
                rest[near] = False
                free, counts = free[rest], counts[rest]
    return links


def _cell_links(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of a batch may go on in the next."""
        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        open_parts: list[tuple[np.ndarray, np.ndarray]] = []

        def links_of(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            sizes = np.diff(np.r_[starts, len(cells)])
            pair = starts[sizes == 2]
            near = pair[np.bitwise_count((prints[pair] ^ prints[pair + 1]).view(np.uint64)) <= max_bits]
            found = list(zip(prints[near].tolist(), prints[near + 1].tolist(), strict=True))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                found += link_cell(prints[start : start + size], max_bits)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cells, prints = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
            cut = int(np.searchsorted(cells, cells[-1]))
            if open_parts and (cut or open_parts[0][0][0] != cells[-1]):
                open_parts.append((cells[:cut], prints[:cut]))
                yield links_of(*(np.concatenate(x) for x in zip(*open_parts)))
                open_parts = []
            elif cut:
                yield links_of(cells[:cut], prints[:cut])
            open_parts.append((cells[cut:], prints[cut:]))
        if open_parts:
            yield links_of(*(np.concatenate(x) for x in zip(*open_parts)))

    return link


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, bands: int = BANDS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` which differ in ``max_bits`` or fewer bits.

    Only fingerprints that share a cell are compared, and a group of near
    copies gives a star of links in each cell, not all its pairs.
    """
    other, odd = F.shiftrightunsigned("print", 1), F.lit(_PAIRS)  # a segment's two bits side by side
    single = F.col("print").bitwiseXOR(other).bitwiseAND(odd)
    double = F.shiftleft(F.col("print").bitwiseAND(other).bitwiseAND(odd), 1)
    ones = single.bitwiseOR(double)
    width = 64 // bands
    masks = [sum(((1 << width) - 1) << (width * band) for band in kept) for kept in combinations(range(bands), bands - max_bits)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    cells = F.array(*[F.xxhash64(F.lit(mask), F.col("ones").bitwiseAND(F.lit(mask))) for mask in masks])
    spread = prints.select("print", ones.alias("ones")).select(F.explode(cells).alias("cell"), "print")
    return spread.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links(max_bits), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in ``max_bits`` or fewer bits. Exact copies are merged before
    any comparison. Rows without a key belong to groups but do not name them;
    a group of such rows only has a null ``component_id``.
    """
    known = materialise(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    prints = known.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints.select("print"), max_bits))
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "root").select("print", "component_id")
    return known.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_columns(spark, root, "documents", "doc_id", "text"))
