"""Score texts with a bigram model smoothed by deleted interpolation.

A word's probability after another is a mixture of the bigram's
maximum-likelihood estimate and a smoothed unigram estimate. The weight of the
bigram depends on how often the context was seen: contexts of similar frequency
share a bucket. Weights are learned by expectation-maximisation on n-grams of a
part of the training documents, with counts of the other part only.

Documents are dealt into blocks. Each block asks for the counts of its distinct
n-grams, and the answers come back in the order of the question, so an n-gram
crosses the network once for each block that has it, and only counts return.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import fold, materialise, read_columns, utf8

BLOCK_DOCUMENTS = 2500
#: Buckets of context frequency, by powers of two, and steps of the estimates' ratio per unit of its logarithm.
BUCKETS, STEPS, LEVELS = 16, 64, 4096
ROUNDS = 60
#: Hashes keep 56 bits, so that neighbours in a sorted block differ by five bytes.
_HASH = np.uint64((1 << 56) - 1)
_END = np.uint64(xxhash.xxh64_intdigest(b"\n")) & _HASH  # no word has a line end
#: What a document's counts serve for: nothing, estimates, or estimates and the learning of weights.
UNSEEN, COUNTED, DELETED = 0, 1, 2


@dataclass
class Grams:
    """The n-grams of a block: distinct hashes in order, where each token's is among them, and their counts."""

    keys: np.ndarray
    at: np.ndarray
    counted: np.ndarray
    deleted: np.ndarray


def _distinct(hashes: np.ndarray, role: np.ndarray) -> Grams:
    keys, at = np.unique(hashes, return_inverse=True)
    counts = [np.bincount(at[role == x], minlength=len(keys)) for x in (COUNTED, DELETED)]
    return Grams(keys, at, *counts)


def block_grams(texts: list[bytes], roles: np.ndarray) -> tuple[Grams, Grams, np.ndarray]:
    """Unigrams and bigrams of the texts' words, each text followed by an end, and each text's number of tokens."""
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(own) + 1 for own in words], np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.full(sizes.sum(), _END, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[np.cumsum(sizes) - 1] = False
    hashes[inside] = np.fromiter((digest(word) for own in words for word in own), np.uint64, len(hashes) - len(sizes)) & _HASH
    context = np.concatenate([[_END], hashes[:-1]]) if len(hashes) else hashes
    pairs = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    role = np.repeat(roles, sizes)
    return _distinct(hashes, role), _distinct((pairs ^ (pairs >> np.uint64(32))) & _HASH, role), sizes


def _packed(*arrays: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate(arrays).astype("<u4").tobytes(), 1)


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<u4").reshape(rows, -1).astype(np.int64)


def _short(keys: np.ndarray) -> bytes:
    """Sorted hashes as differences of as few bytes as the largest needs."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _long(data: bytes) -> np.ndarray:
    width = data[0]
    steps = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64)


def _bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the ``2 ** bits`` equal ranges of hashes begins and ends in ``keys``."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(56 - bits)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _ask(bits: int):
    def ask(table: pa.Table) -> pa.Table:
        """A row for each order and range of hashes: the block's n-grams and their counts."""
        rows = []
        grams = block_grams(utf8(table["text"].combine_chunks()), table["role"].to_numpy())
        for order, own in enumerate(grams[:2], 1):
            bounds = _bounds(own.keys, bits)
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if a < b:
                    counts = _packed(own.counted[a:b], own.deleted[a:b])
                    rows.append((order << bits | part, table["block"][0].as_py(), _short(own.keys[a:b]), counts))
        return pa.table([pa.array(x) for x in zip(*rows)], names=["part", "block", "keys", "counts"]).cast(_ASKED)

    return ask


_ASKED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWERED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("counts", pa.binary())])


def _answer(table: pa.Table) -> pa.Table:
    """The other blocks' counts for every block that asked, and a mark at the first block that has a known n-gram."""
    keys = [_long(x) for x in table["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(x, 2) for x in table["counts"].to_pylist()], axis=1)
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.stack([np.bincount(at, weights=x, minlength=len(distinct)).astype(np.int64) for x in counts])
    mark = np.zeros(len(at), np.int64)
    mark[first] = total.sum(axis=0) > 0
    others = total[:, at] - counts
    ends = np.cumsum([len(x) for x in keys])
    answers = [_packed(*others[:, b - len(x) : b], mark[b - len(x) : b]) for x, b in zip(keys, ends, strict=True)]
    return pa.table([table["block"], table["part"], pa.array(answers, pa.binary())], schema=_ANSWERED)


def ratio_codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Bucket of the context and level of log(bigram estimate / (word count + 1)) as one number; level 0: no bigram."""
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(pair / context / (word + 1))
    level = np.where(pair > 0, np.clip(LEVELS - 1 + np.rint(ratio * STEPS), 1, LEVELS - 1), 0)
    return (bucket * LEVELS + level).astype("<u2")


def ratios(codes: np.ndarray, scale: float) -> np.ndarray:
    """The bigram estimate over the unigram estimate; ``scale`` is the sum of all word counts and ones."""
    level = codes % LEVELS
    return np.where(level > 0, np.exp((level - (LEVELS - 1)) / STEPS) * scale, 0.0)


_MEASURED = "doc_id bigint, role bigint, n_tokens bigint, n_known bigint, new_words bigint, log_counts double, codes binary, held binary"


def _measure(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """What each document's score needs besides the totals of the corpus and the weights."""
    roles = docs["role"].to_numpy()
    *grams, sizes = block_grams(utf8(docs["text"].combine_chunks()), roles)
    parts = sorted(zip(answers["part"].to_pylist(), answers["counts"].to_pylist(), strict=True))
    counts = np.concatenate([_unpacked(x, 3) for _, x in parts], axis=1)
    new_words = int(counts[2, : len(grams[0].keys)].sum())
    words, pairs = np.split(counts[:2], [len(grams[0].keys)], axis=1)
    words, pairs = (x + [own.counted, own.deleted] for x, own in zip((words, pairs), grams, strict=True))
    word, pair = words[:, grams[0].at], pairs[:, grams[1].at]
    end = words[:, np.searchsorted(grams[0].keys, _END)]
    context = np.concatenate([end[:, None], word[:, :-1]], axis=1)
    codes = ratio_codes(pair.sum(axis=0), context.sum(axis=0), word.sum(axis=0))
    held = ratio_codes(pair[0], context[0], word[0])
    known, rows = word.sum(axis=0), []
    logs = np.log10(known + 1)
    for at, (stop, size) in enumerate(zip(np.cumsum(sizes), sizes, strict=True)):
        own = slice(stop - size, stop)
        rows.append(
            {
                "doc_id": docs["doc_id"][at].as_py(), "role": int(roles[at]), "n_tokens": int(size),
                "n_known": int(np.count_nonzero(known[own])), "new_words": 0 if at else new_words,
                "log_counts": float(logs[own].sum()), "codes": zlib.compress(np.sort(codes[own]).tobytes(), 1),
                "held": zlib.compress(np.sort(held[own]).tobytes(), 1) if roles[at] == DELETED else None,
            }
        )
    return pa.Table.from_pylist(rows, schema=_MEASURED_SCHEMA)


_MEASURED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "role", "n_tokens", "n_known", "new_words")]
    + [("log_counts", pa.float64()), ("codes", pa.binary()), ("held", pa.binary())]
)


def measure_documents(docs: DataFrame) -> DataFrame:
    """The written measures of all rows of ``docs(doc_id, text, role)``."""
    blocks = 1 + docs.count() // BLOCK_DOCUMENTS
    bits = blocks.bit_length()
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_ask(bits), "part bigint, block bigint, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(_answer, "block bigint, part bigint, counts binary")
    return materialise(dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(_measure, _MEASURED))


def learn_weights(histogram: dict[int, int], scale: float, rounds: int = ROUNDS) -> np.ndarray:
    """The bigram's weight in each bucket, by expectation-maximisation over ``{code: held-out tokens}``."""
    codes = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[code] for code in codes.tolist()], float)
    bucket, ratio = codes // LEVELS, ratios(codes, scale)
    tokens = np.bincount(bucket, weights=counts, minlength=BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(rounds):
        share = weights[bucket] * ratio / (weights[bucket] * ratio + 1 - weights[bucket])
        weights = np.bincount(bucket, weights=counts * share, minlength=BUCKETS) / np.maximum(tokens, 1)
        weights = np.clip(weights, 0, 1 - 1e-6)
    return weights


def _held_histogram(measured: DataFrame) -> dict[int, int]:
    def count(batches):
        for batch in batches:
            codes = [np.frombuffer(zlib.decompress(x), "<u2") for x in batch.column(0).to_pylist()]
            found, counts = np.unique(np.concatenate(codes or [np.zeros(0, "<u2")]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts, pa.int64())], names=["code", "n"])

    held = measured.where("held IS NOT NULL").select("held").mapInArrow(count, "code int, n bigint")
    return dict(map(tuple, held.groupBy("code").agg(F.sum("n")).collect()))


def _mixed(codes: Column, weights: np.ndarray, scale: float) -> Column:
    """Sum of log10(mixture / unigram estimate) over a document's tokens."""
    every = np.arange(BUCKETS * LEVELS)
    own = weights[every // LEVELS]
    table = np.log10(own * ratios(every, scale) + 1 - own)

    @F.arrow_udf("double")
    def mixed(codes: pa.Array) -> pa.Array:
        return pa.array([float(table[np.frombuffer(zlib.decompress(x), "<u2")].sum()) for x in codes.to_pylist()], pa.float64())

    return mixed(codes)


def score_documents(docs: DataFrame) -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for ``docs(doc_id, text, role)``.

    ``base_score`` is the log10 probability of the text under the smoothed
    unigram estimate alone, ``score`` under the mixture. Estimates come from
    all documents with a role. A null text is its end alone.
    """
    measured = measure_documents(docs)
    trained = F.when(F.col("role") != UNSEEN, F.col("n_tokens"))
    tokens, learned, words = measured.agg(
        F.sum(trained), F.sum(F.when(F.col("role") == COUNTED, F.col("n_tokens"))), F.sum("new_words")
    ).first()
    scale = (tokens or 0) + (words or 0) + 1
    weights = learn_weights(_held_histogram(measured), (learned or 0) + (words or 0) + 1)
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(scale))
    return measured.select(
        "doc_id", "role", "n_tokens", "n_known", F.lit(tokens or 0).cast("bigint").alias("train_tokens"),
        base.alias("base_score"), (base + _mixed(F.col("codes"), weights, scale)).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fold (fold 2 of 7 by key).

    Fold 5 also teaches the weights. Rows without a key are scored, not learned from.
    """
    docs, own = read_columns(spark, root, "documents", "doc_id", "text"), fold("doc_id", 7)
    role = F.when(own == 5, DELETED).when(own != 2, COUNTED).otherwise(UNSEEN).cast("bigint")
    scored = score_documents(docs.select("doc_id", "text", role.alias("role")))
    held_out = F.coalesce(own == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
