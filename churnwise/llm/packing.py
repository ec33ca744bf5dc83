"""Pack tokenised documents into fixed-length training sequences.

Documents are cut every ``capacity`` ids, and the pieces are packed by their
lengths alone: shortest-pack-first over the length histogram places lengths
from the longest down, always into the shortest pack that has been begun. A
pattern is a list of lengths and the number of packs made by it. Patterns come
back to documents by rank: the i-th piece of a length takes the i-th place that
the patterns have for that length.
"""

from __future__ import annotations

import heapq
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, slices, struct
from churnwise.llm.tokens import ENCODED_CHARS, encoder, read_tokenizer

CAPACITY, END_ID = 4096, 2
TOKENIZER = "word_bpe_49k.json"
#: Pieces of one length are ranked in so many groups, so that a very common length is spread out.
RANK_GROUPS = 64


@dataclass
class Places:
    """Runs of equal places, sorted by length and first rank.

    Ranks ``first`` to ``first + packs * copies`` of ``length`` go to ``packs``
    sequences from number ``sequence`` on, ``copies`` to each, from ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the pieces with these lengths and ranks."""
        run = np.searchsorted(_joined(self.length, self.first), _joined(length, rank), side="right") - 1
        pack, copy = np.divmod(rank - self.first[run], self.copies[run])
        return self.sequence[run] + pack, self.offset[run] + copy * length


def _joined(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length.astype(np.int64) << 48) | rank.astype(np.int64)


def pack_histogram(histogram: dict[int, int], capacity: int = CAPACITY) -> Places:
    """Shortest-pack-first over ``{length: pieces}``; work and result depend on the distinct lengths."""
    packs: list[tuple[int, int, int, tuple]] = []  # -free ids, age, packs, ((length, copies), ...)
    age = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free, count, held = capacity, left, ()
            if packs and -packs[0][0] >= length:
                free, _, count, held = heapq.heappop(packs)
                free = -free
            copies = min(free // length, max(1, left // count)) if held else min(free // length, left)
            used = min(count, left // copies)
            if held and used < count:
                age += 1
                heapq.heappush(packs, (-free, age, count - used, held))
            age += 1
            heapq.heappush(packs, (copies * length - free, age, used, (*held, (length, copies))))
            left -= used * copies
    runs, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, _, count, held in sorted(packs, key=lambda pack: pack[1]):
        offset = 0
        for length, copies in held:
            runs.append((length, taken[length], copies, sequence, offset))
            taken[length] += count * copies
            offset += length * copies
        sequence += count
    return Places(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def cut_pieces(spark: SparkSession, text: Column, tokenizer_json: str, capacity: int, end_id: int) -> Column:
    """A text column's ids with ``end_id`` behind them, as an array of pieces of at most ``capacity`` ids."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(shared.value).encode
        whole = [x or "" for x in texts.to_pylist()]
        rows, ends, end = [], [0], end_id.to_bytes(4, "little")
        for first, last in slices(whole, ENCODED_CHARS):
            for own in encode(whole[first:last]):
                ids = memoryview(own + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                ends.append(len(rows))
        pieces = struct("start:int64 length:int64 ids_crc32:int64 doc_tokens:int64", *zip(*rows))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut(text)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` gives each piece's number of ids.

    The driver sees only the histogram: at most ``capacity`` lengths in
    ``RANK_GROUPS`` groups. Sequence numbers run from 0 without gaps.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))))
    counts = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    for length, group, count in pieces.groupBy("length", "_group").count().collect():
        counts[length, group] = count
    total = counts.sum(axis=1)
    places = pack_histogram({int(x): int(total[x]) for x in np.flatnonzero(total)}, capacity)
    shared = spark.sparkContext.broadcast((places, np.cumsum(counts, axis=1) - counts))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, groups: pa.Array, ranks: pa.Array) -> pa.Array:
        known, before = shared.value
        length, group, rank = (x.to_numpy(zero_copy_only=False) for x in (lengths, groups, ranks))
        return struct("sequence_id:int64 offset:int64", *known.find(length, before[length, group] + rank - 1))

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = pieces.withColumn("_rank", F.row_number().over(order))
    placed = ranked.withColumn("_place", place("length", "_group", "_rank"))
    return placed.select(*[x for x in pieces.columns if x != "_group"], "_place.*")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``) and their places in sequences.

    A null or empty text is its end id alone. Repeated rows are packed as
    often as they occur. An empty table gives no pieces.
    """
    pieces = cut_pieces(docs.sparkSession, F.col("text"), tokenizer_json, capacity, end_id)
    return place_pieces(docs.select("doc_id", F.inline(pieces)), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 ids."""
    return pack_documents(read_columns(spark, root, "documents", "doc_id", "text"), read_tokenizer(TOKENIZER))
