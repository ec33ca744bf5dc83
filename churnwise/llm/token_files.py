"""Token ids in compact files of 64-bit words (Simple-8b).

The top four bits of a word select how many ids it holds and how wide they
are, from sixty of one bit to one of sixty bits. An id of over sixty bits is an
escape: its word gives a place in the block's list of raw values. A table of
blocks holds the words, each block's first id in its shard, and the ids of its
documents with their sizes, so any block decodes on its own and all at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read_columns, slices
from churnwise.llm.tokens import ENCODED_CHARS, encoder, read_tokenizer
from churnwise.session import work_dir

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
#: Ids in a word for each selector; 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, *(60 // COUNTS[1:])])
#: Text that is encoded into one block, in characters, and rows that a task holds as Python text at once.
BLOCK_CHARS, BATCH_ROWS = 1 << 20, 1000
_BLOCK = (
    "shard int, block int, first_id bigint, n_ids bigint, words binary, escapes binary, "
    "doc_ids array<bigint>, doc_sizes array<bigint>"
)


def pack_words(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 64-bit ids as Simple-8b words and the raw values of escapes."""
    ids = ids.astype(np.uint64)
    choice = np.zeros(len(ids), np.int8)  # the selector of most ids that all fit from here on
    widest, reach = np.frexp(ids.astype(np.float64))[1].astype(np.uint8), 1  # bits of the widest of the next ``reach`` ids
    for selector in range(len(COUNTS) - 1, 0, -1):
        more = int(COUNTS[selector]) - reach
        if more:
            ahead = np.full(len(ids), 255, np.uint8)
            ahead[: max(len(ids) - more, 0)] = widest[more:]
            widest, reach = np.maximum(widest, ahead), reach + more
        choice[widest <= WIDTHS[selector]] = selector
    starts, at, steps = [], 0, COUNTS[choice].tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in range(1, len(COUNTS)):
        own = np.flatnonzero(chosen == selector)
        for place in range(COUNTS[selector]):
            words[own] |= ids[starts[own] + place] << np.uint64(place * WIDTHS[selector])
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words.astype("<u8").tobytes(), ids[starts[escaped]].astype("<u8").tobytes()


def unpack_words(words: bytes, escapes: bytes) -> np.ndarray:
    """The ids of a block."""
    packed = np.frombuffer(words, "<u8")
    chosen = (packed >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for selector in range(1, len(COUNTS)):
        own = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for place in range(COUNTS[selector]):
            ids[ends[own] - COUNTS[selector] + place] = (packed[own] >> np.uint64(place * WIDTHS[selector])) & mask
    escaped = np.flatnonzero(chosen == 0)
    ids[ends[escaped] - 1] = np.frombuffer(escapes, "<u8")[packed[escaped].astype(np.int64)]
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` in ascending order of ``doc_id`` into a new table of blocks at ``path``.

    Documents are dealt out by ranges of their keys; each range is a shard. A
    null text is its end id alone. Rows without a key come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value).encode, end_id.to_bytes(4, "little")
        shard, block, first_id = TaskContext.get().partitionId(), 0, 0
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
            keys, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            encoded = (ids + end for first, last in slices(texts, ENCODED_CHARS) for ids in encode(texts[first:last]))
            for first, last in slices(texts, BLOCK_CHARS):
                own = list(islice(encoded, last - first))
                ids = np.frombuffer(b"".join(own), "<u4")
                words, escapes = pack_words(ids)
                row = {"shard": shard, "block": block, "first_id": first_id, "n_ids": len(ids), "words": words, "escapes": escapes}
                row |= {"doc_ids": keys[first:last], "doc_sizes": [len(x) // 4 for x in own]}
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)
                block, first_id = block + 1, first_id + len(ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode_shard, _BLOCK).write.parquet(path)


_LONGS = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64())]
    + [("words", pa.binary()), ("escapes", pa.binary()), ("doc_ids", _LONGS), ("doc_sizes", _LONGS)]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian) from a table of blocks."""
    blocks = spark.read.parquet(path)
    sizes = sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect())
    before = np.cumsum([0, *(size for _, size in sizes)])
    starts = {shard: int(start) for (shard, _), start in zip(sizes, before, strict=False)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_words(row["words"], row["escapes"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_sizes"]).tolist()
                begins = [0, *ends[:-1]]
                first = starts[row["shard"]] + row["first_id"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([first + x for x in begins], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, ids binary")


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, size and checksum."""
    path = work_dir(spark, "tokens")
    write_token_files(read_columns(spark, root, "documents", "doc_id", "text"), path, read_tokenizer(TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
