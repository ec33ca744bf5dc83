"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to ``order`` bytes deep, with
the number of times each next byte followed. The code length of a text under
a language's frozen counts is the sum over its bytes of -log2 P(byte), where P
comes from the longest context that has seen the byte, times one escape
probability for each longer context that has not (method C). The language that
codes the text in the fewest bits is the prediction.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import fold, read_columns, struct, utf8

UNDETERMINED = "und"
ORDER = 4
#: Bounds of the training sample: documents of each language, and characters of each document taken.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 300, 50_000
#: Bytes scored at once.
BLOCK_BYTES = 1 << 19
#: Letters, and numbers such as superscripts, which ``str.isalpha`` tells apart.
_SIGN = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModels:
    """Frozen counts of all languages as code lengths in bits.

    For depth k, ``grams[k]`` holds the sorted (k+1)-byte strings seen in any
    language and ``hit[k]`` the bits of the last byte after the first k, NaN
    where the language never saw it; ``contexts[k]`` and ``escape[k]`` hold
    the k-byte contexts and the bits of an escape from them.
    """

    languages: list[str]
    grams: list[np.ndarray]
    hit: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    @property
    def order(self) -> int:
        return len(self.grams) - 1

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each (order+1)-byte string, a column for each language."""
        bits = np.zeros((len(codes), len(self.languages)), np.float32)
        coded = np.zeros(bits.shape, bool)
        for depth in range(self.order, -1, -1):
            hit = _rows(self.grams[depth], self.hit[depth], codes & _mask(depth + 1), np.nan)
            escape = _rows(self.contexts[depth], self.escape[depth], (codes >> np.uint64(8)) & _mask(depth), 0.0)
            found = ~np.isnan(hit)
            bits += np.where(coded, 0, np.where(found, hit, escape))
            coded |= found
        return bits + np.where(coded, 0, np.float32(8))


def _mask(count: int) -> np.uint64:
    return np.uint64((1 << (8 * count)) - 1)


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(default))


def _codes(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte from the ``order``-th on, it and the ``order`` bytes before it as one number."""
    codes = np.zeros(max(len(data) - order, 0), np.uint64)
    for back in range(order + 1):
        codes |= data[order - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return codes


def fit_language_models(texts: dict[str, list[str]], order: int = ORDER) -> LanguageModels:
    """Count the contexts of every language's texts. A text starts after line ends."""
    languages = sorted(texts)
    codes = []
    for language in languages:
        data = b"".join(b"\n" * order + text.encode() for text in texts[language])
        codes.append(np.unique(_codes(np.frombuffer(data, np.uint8), order), return_counts=True))
    grams, hit, contexts, escape = [], [], [], []
    for depth in range(order + 1):
        keys, at = np.unique(np.concatenate([x & _mask(depth + 1) for x, _ in codes] or [np.zeros(0, np.uint64)]), return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        start = 0
        for column, (own, times) in enumerate(codes):
            counts[:, column] = np.bincount(at[start : start + len(own)], times, len(keys))
            start += len(own)
        before, group = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = (np.zeros((len(before), len(languages))) for _ in range(2))
        np.add.at(total, group, counts)
        np.add.at(kinds, group, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit.append(np.where(counts > 0, np.log2((total + kinds)[group] / counts), np.nan).astype(np.float32))
            escape.append(np.where(total > 0, np.log2((total + kinds) / kinds), 0).astype(np.float32))
        grams.append(keys)
        contexts.append(before)
    return LanguageModels(languages, grams, hit, contexts, escape)


def text_bits(models: LanguageModels, texts: list[bytes]) -> np.ndarray:
    """Code length in bits of every whole text under every language."""
    order, total = models.order, np.zeros((len(texts), len(models.languages)))
    pad = b"\n" * order
    pieces, owners, size = [], [], 0

    def add_up() -> None:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        codes, at = np.unique(_codes(data, order), return_inverse=True)
        bits = models.code_lengths(codes)[at]
        ends = np.cumsum([len(p) for p in pieces])
        starts = ends - [len(p) for p in pieces]
        sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
        # a piece's first bytes are only context: they were scored with the piece before, or are padding
        np.add.at(total, owners, sums[ends - order] - sums[starts])

    for owner, text in enumerate(texts):
        data = pad + text
        for start in range(0, len(text), BLOCK_BYTES):
            piece = data[start : start + BLOCK_BYTES + order]
            pieces.append(piece)
            owners.append(owner)
            size += len(piece)
            if size >= BLOCK_BYTES:
                add_up()
                pieces, owners, size = [], [], 0
    if pieces:
        add_up()
    return total


def predict_language(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the probability of the language, all languages being equally
    likely beforehand. A null text or one without a letter, and any text when
    no language was learned, gives ``und`` with score 0. Equal code lengths go
    to the first language by name.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        data = utf8(texts)
        named = np.array([bool(known.languages) and any(sign[0].isalpha() for sign in _SIGN.finditer(x.decode())) for x in data], bool)
        languages, scores = np.full(len(data), UNDETERMINED, object), np.zeros(len(data))
        if named.any():
            bits = text_bits(known, [x for x, keep in zip(data, named, strict=True) if keep])
            best = bits.argmin(axis=1)
            languages[named] = np.array(known.languages, object)[best]
            scores[named] = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        return struct("lang_pred:string score:float64", languages, scores)

    return predict(text)


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def sample_texts(
    docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS, max_chars: int = SAMPLE_CHARS
) -> dict[str, list[str]]:
    """A bounded, repeatable sample of labelled texts: the ``per_language`` lowest key hashes of each language.

    Only keys and labels of rows with a letter are ranked; the texts of the
    chosen rows are fetched afterwards, each up to ``max_chars`` characters.
    """
    docs = docs.where(has_letter(F.col("text")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
        .select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("doc_id")
        .distinct()
    )
    rows = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.col("lang").isNotNull())
        .select("lang", "doc_id", F.left("text", F.lit(max_chars)).alias("text"))
        .orderBy("lang", "doc_id")
        .select("lang", "text")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for lang, text in rows:
        texts.setdefault(lang, []).append(text)
    return texts


def learned_models(docs: DataFrame) -> LanguageModels:
    """Models of the labelled documents outside the held-out fold (fold 1 of 3 by key)."""
    return fit_language_models(sample_texts(docs.where(fold("doc_id", 3) != 1)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that no model has seen; rows without a key
    are neither learned from nor held out.
    """
    docs = read_columns(spark, root, "documents", "doc_id", "text", "lang")
    found = predict_language(spark, learned_models(docs), F.col("text"))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, found.alias("found")).select("doc_id", "held_out", "found.*")
