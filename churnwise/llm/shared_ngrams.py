"""Documents linked by the share of word n-grams that they have in common.

Two documents link if their sets of n-grams have a Jaccard similarity of at
least ``LINK_PERCENT``. All sets are ordered by one global order of n-grams, from
common to rare. The join runs in four steps, none of which compares all pairs:

1. Equal sets are merged. Sets that can't link are dropped: a linked set shares
   at least 80 % of its n-grams, so a set is out as soon as more than 20 % of
   them, counted in a fixed part of the hash range, occur nowhere else.
2. Linked sets share one of their rarest n-grams, namely one of the 20 % at the
   end of the order. Sets that have such an n-gram in common, directly or
   through others, form a neighbourhood.
3. In each neighbourhood, the sets are stored in a prefix tree. One walk over the
   tree counts what every set shares with each path, once for all sets below it,
   and leaves a branch when its remaining length can't bring enough.
4. Links become components; equal sets get the component of their set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, utf8
from churnwise.llm.components import connected_components

WORDS, LINK_PERCENT = 5, 80
#: Part of the hash range whose n-grams are counted to drop sets without partners; it must exceed 1 - LINK_PERCENT / 100.
COUNTED = 0.3
#: N-grams of one prefix tree; larger neighbourhoods are cut into blocks that meet in pairs.
TREE_SIZE = 500_000
#: Cells of the table that tells which sets have which n-grams.
TABLE_CELLS = 1 << 26
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes, size: int = WORDS) -> np.ndarray:
    """The distinct n-grams of a UTF-8 text as sorted 64-bit hashes; fewer words than ``size`` are one n-gram."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for place in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + hashes[place : place + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def packed(text: Column) -> Column:
    """The compressed text, for the way through a shuffle."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array([compressor.compress(x) for x in utf8(texts)], pa.binary())

    return compress(text)


def ngram_set(text: Column, part: float, unpack: bool = False) -> Column:
    """A struct that describes the n-gram set of a text, or with ``unpack`` of a packed text.

    ``key`` is equal for equal sets and null for an empty one, ``size`` counts
    the n-grams, and ``ngrams`` holds those in the lowest ``part`` of the hash range.
    """
    limit = int((part - 0.5) * 2.0**64) if part < 1 else None

    @F.arrow_udf("struct<key:binary,size:bigint,ngrams:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        read = zstandard.ZstdDecompressor().decompress if unpack else bytes
        keys, sizes, kept = [], [], []
        for x in utf8(texts):
            own = ngrams(read(x))
            keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            sizes.append(len(own))
            kept.append(own if limit is None else own[: np.searchsorted(own, limit)].copy())
        ends = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
        listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))
        columns = [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), listed]
        return pa.StructArray.from_arrays(columns, names=["key", "size", "ngrams"])

    return describe(text)


def most_alone(size: Column) -> Column:
    """How many n-grams of a linked set of this size may be missing in its partner."""
    return F.floor(size * (100 - LINK_PERCENT) / 100)


def sets_with_shared_ngrams(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``set_id``, ``size`` and ``ngrams`` of each distinct set that others may link to.

    An n-gram is alone if all documents that hold it have the same set.
    """
    counted = docs.select(ngram_set(F.col("text"), COUNTED).alias("x")).select(F.xxhash64("x.key").alias("owner"), F.explode("x.ngrams").alias("ngram"))
    holders = counted.groupBy("ngram").agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
    alone = holders.where("owner = other").groupBy("owner").agg(F.count("*").alias("alone"))
    sets = known.where("key IS NOT NULL").groupBy("key").agg(F.min("row_id").alias("set_id"), F.first("size").alias("size"))
    open_sets = sets.join(alone, F.xxhash64("key") == F.col("owner"), "left").where(F.coalesce("alone", F.lit(0)) <= most_alone(F.col("size")))
    texts = docs.select(row_id().alias("set_id"), packed(F.col("text")).alias("text")).join(open_sets.select("set_id", "size"), "set_id").dropDuplicates(["set_id"])
    return texts.select("set_id", "size", ngram_set(F.col("text"), 1.0, unpack=True)["ngrams"].alias("ngrams"))


def row_id() -> Column:
    """A document row's own number, made from its key and text."""
    return F.xxhash64("doc_id", "text")


def ordered_paths(sets: DataFrame) -> DataFrame:
    """``set_id``, ``size``, the shared n-grams from common to rare as ``path``, and how many of its last ones are ``rare``.

    A linked pair has an n-gram in common that is rare in both sets. Sets without rare ones are left out.
    """
    rows = sets.select("set_id", "size", F.explode("ngrams").alias("ngram"))
    counts = rows.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    steps = rows.join(counts, "ngram").groupBy("set_id", "size").agg(F.sort_array(F.collect_list(F.struct(-F.col("sets"), "ngram"))).alias("steps"))
    paths = steps.select("set_id", "size", F.col("steps.ngram").alias("path"))
    alone = F.col("size") - F.size("path")
    return materialise(paths.withColumn("rare", (most_alone(F.col("size")) + 1 - alone).cast("int")).where("rare > 0"))


def neighbourhoods(paths: DataFrame) -> DataFrame:
    """``set_id`` and ``area`` of the sets that are connected by rare n-grams."""
    rare = paths.select("set_id", F.explode(F.slice("path", -F.col("rare"), F.col("rare"))).alias("ngram"))
    first = rare.groupBy("ngram").agg(F.min("set_id").alias("first"))
    links = rare.join(first, "ngram").where("set_id <> first").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("area"))


def tree_links(paths: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that join exactly the sets which pairs of high similarity connect.

    ``paths`` hold the shared n-grams of each set in one global order, ``sizes``
    count all its n-grams. Sets with a common beginning share the nodes of the tree.
    """
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">i8").tobytes())
    paths, sizes = [paths[i] for i in order], sizes[order]
    lengths = np.array([len(path) for path in paths])
    known, places = np.unique(np.concatenate(paths), return_inverse=True)
    numbers = np.split(places, np.cumsum(lengths)[:-1])
    common = np.zeros(len(paths) + 1, np.int64)  # steps that a path shares with the one before
    for i in range(1, len(paths)):
        least = min(lengths[i - 1], lengths[i])
        differs = np.flatnonzero(numbers[i - 1][:least] != numbers[i][:least])
        common[i] = differs[0] if len(differs) else least

    links, group = [], np.arange(len(paths))
    width = max(1, TABLE_CELLS // len(known))
    for first in range(0, len(paths) - 1, width):
        members = range(first, min(first + width, len(paths) - 1))
        holds = np.zeros((len(known), len(members)), bool)
        for column, i in enumerate(members):
            holds[numbers[i], column] = True
        todo = [(first, len(paths), 0, np.arange(len(members)), np.zeros(len(members), np.int64))]
        while todo:
            low, high, depth, open_sets, shared = todo.pop()
            end = common[low + 1 : high].min() if high - low > 1 else lengths[low]
            shared = shared + holds[np.ix_(numbers[low][depth:end], open_sets)].sum(axis=0)
            most = shared + lengths[low:high].max() - end
            own = sizes[first + open_sets]
            able = (100 + LINK_PERCENT) * most >= LINK_PERCENT * (own + sizes[low:high].min())
            able &= first + open_sets < high - 1  # each pair once
            open_sets, shared, own = open_sets[able], shared[able], own[able]
            if not len(open_sets):
                continue
            while low < high and lengths[low] == end:
                near = (100 + LINK_PERCENT) * shared >= LINK_PERCENT * (own + sizes[low])
                groups = np.setdiff1d(group[first + open_sets[near & (first + open_sets < low)]], group[low])
                links += [(order[low], order[other]) for other in groups]
                group[np.isin(group, groups)] = group[low]
                low += 1
            starts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)), high] if low < high else []
            todo += [(a, b, end, open_sets, shared) for a, b in zip(starts, starts[1:])]
    return links


def area_links(table: pa.Table) -> pa.Table:
    """Links between the sets of one neighbourhood, or of two of its blocks."""
    ids, column = table["set_id"].to_numpy(), table["path"].combine_chunks()
    ends = column.offsets.to_numpy()
    paths = np.split(column.values.to_numpy(), ends[1:-1]) if len(ids) > 1 else []
    found = tree_links(paths, table["size"].to_numpy()) if paths else []
    return pa.table([pa.array([ids[pair[side]] for pair in found], pa.int64()) for side in (0, 1)], names=["a", "b"])


def similar_sets(paths: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of ``paths`` whose similarity is high enough."""
    placed = paths.select("set_id", F.size("path").alias("steps")).join(neighbourhoods(paths), "set_id")
    blocks = F.ceil(F.sum("steps") / TREE_SIZE).cast("int")
    placed = placed.join(placed.groupBy("area").agg(blocks.alias("blocks")), "area")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    cells = placed.withColumn("other", F.explode(others)).withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
    filled = cells.select("area", "low", "high", "set_id").join(paths.drop("rare"), "set_id")
    return filled.groupBy("area", "low", "high").applyInArrow(area_links, "a bigint, b bigint")


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. A null or
    empty text has no n-grams, links with nothing and keeps its own id. Rows
    without a key belong to components but do not name them.
    """
    described = docs.select("doc_id", row_id().alias("row_id"), ngram_set(F.col("text"), 0.0).alias("x"))
    known = materialise(described.select("doc_id", "row_id", "x.key", "x.size"))
    roots = connected_components(similar_sets(ordered_paths(sets_with_shared_ngrams(docs, known))))
    sets = known.where("key IS NOT NULL").groupBy("key").agg(F.min("row_id").alias("node"), F.min("doc_id").alias("first_id"))
    grouped = sets.join(roots, "node", "left").select("key", "first_id", F.coalesce("root", "node").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "root").select("key", "component_id")
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return known.join(names, "key", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose five-word n-grams agree to at least 80 %."""
    return linked_documents(read_columns(spark, root, "documents", "doc_id", "text"))
