"""Quality filtering with thresholds whose false rejections are bounded.

Every signal of poor text gets a cutoff in every language. A cutoff is used only
if labelled documents prove it: the share of good documents beyond it must lie
under the allowed risk by an exact binomial test. Cutoffs are tested from the
loosest to the strictest, up to the first that fails, which keeps the error
of one sequence of tests; the number of sequences divides the error (Bonferroni).
A language with too few good labels to prove anything loses no document this way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, struct, utf8

#: Share of a language's good documents that all cutoffs together may reject, and the chance of missing that bound.
RISK, ERROR = 0.05, 0.05
#: Cutoffs tried for each signal: 1, (STEPS - 1) / STEPS, and so on down to 1 / STEPS.
STEPS = 50
WINDOW_WORDS, LEAST_WORDS, MOST_REPEATED = 5, 10, 20
SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside any ``window``-word sequence that occurs more than once."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(count, np.uint64)
    for place in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + count]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts of a UTF-8 text, in the order of ``_COUNTS``."""
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = int(np.count_nonzero((np.frombuffer(letters, np.uint8) & 0xC0) != 0x80))
    symbols, capitals = (len(letters) - len(letters.translate(None, kind)) for kind in (SYMBOLS, _CAPITALS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines), capitals


def text_counts(text: Column) -> Column:
    """A struct of counts of a text column; a null text counts as empty."""

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in _COUNTS)}>")
    def count(texts: pa.Array) -> pa.Array:
        return struct(" ".join(f"{name}:int64" for name in _COUNTS), *zip(*map(count_text, utf8(texts))))

    return count(text)


def signals() -> dict[str, Column]:
    """Signs of poor text from 0 to 1, higher meaning worse."""
    chars, words, lines = (F.greatest(name, F.lit(1)) for name in ("word_chars", "n_words", "n_lines"))
    length = F.col("word_chars") / words
    return {
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_capitals") / chars,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "long_words": F.least(length / 50, F.lit(1.0)),
        "short_words": F.greatest(1 - length / 10, F.lit(0.0)),
    }


def chance_of_at_most(hits: int, trials: int, share: float) -> float:
    """P(X <= hits) for X binomial(trials, share), summed from the largest term down."""
    if hits >= trials:
        return 1.0
    if hits > trials * share:
        return 1.0 - _terms(range(hits + 1, trials + 1), trials, share)
    return _terms(range(hits, -1, -1), trials, share)


def _terms(counts: range, trials: int, share: float) -> float:
    total = 0.0
    for x in counts:
        ways = math.lgamma(trials + 1) - math.lgamma(x + 1) - math.lgamma(trials - x + 1)
        term = math.exp(ways + x * math.log(share) + (trials - x) * math.log1p(-share))
        total += term
        if term <= total * 1e-16:
            break
    return min(total, 1.0)


def prove_cutoffs(
    beyond: dict[tuple[str, str], np.ndarray], risk: float = RISK, error: float = ERROR
) -> dict[tuple[str, str], float]:
    """The strictest proven cutoff of each (stratum, signal).

    ``beyond`` counts the good documents by signal, in steps of ``1 / STEPS``.
    The risk is shared by the signals of a stratum, the error by all sequences of tests.
    """
    signals_of: dict[str, int] = {}
    for stratum, _ in beyond:
        signals_of[stratum] = signals_of.get(stratum, 0) + 1
    proven = {}
    for (stratum, signal), counts in beyond.items():
        rejected = np.cumsum(counts[::-1])[::-1]
        for step in range(len(counts) - 1, 0, -1):
            if chance_of_at_most(int(rejected[step]), int(rejected[0]), risk / signals_of[stratum]) > error / len(beyond):
                break
            proven[stratum, signal] = step / (len(counts) - 1)
    return proven


def fit_cutoffs(counted: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> dict:
    """Cutoffs from every labelled document that passes the basic checks.

    ``counted`` has ``doc_id``, ``stratum``, ``base_failed`` and the text
    counts; ``labels`` has ``doc_id`` and ``quality`` (1 is good). Only counts
    by stratum, signal and step reach the driver.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    steps = [F.floor(value * STEPS).cast("int").alias(name) for name, value in signals().items()]
    rows = counted.where("NOT base_failed").select("doc_id", "stratum", *steps).join(good, "doc_id")
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), F.col(name).alias("step")) for name in signals()]))
    beyond: dict[tuple[str, str], np.ndarray] = {}
    for stratum, signal, step, count in rows.select("stratum", pairs.alias("x")).groupBy("stratum", "x.signal", "x.step").count().collect():
        beyond.setdefault((stratum, signal), np.zeros(STEPS + 1, np.int64))[step] += count
    return prove_cutoffs(beyond, risk, error)


def judge(counted: DataFrame, cutoffs: dict[tuple[str, str], float]) -> Column:
    """True for rows whose every signal is below the cutoff of their stratum, or has none."""
    fine = F.lit(True)
    for name, value in signals().items():
        own = [x for (stratum, signal), cutoff in cutoffs.items() if signal == name for x in (F.lit(stratum), F.lit(cutoff))]
        if own:
            cutoff = F.try_element_at(F.create_map(*own), F.col("stratum"))
            fine &= F.coalesce(F.floor(value * STEPS) < F.round(cutoff * STEPS), F.lit(True))
    return fine


def filter_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs(doc_id, text, lang)``.

    Texts of under ten words, and texts with over a fifth of their words in
    repeated passages, fail outright. A null text has no words. Rows without a
    language form a stratum of their own.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_counts(F.col("text")).alias("x"))
    counted = materialise(counted.select("doc_id", "stratum", "x.*").withColumn("base_failed", failed))
    verdict = ~F.col("base_failed") & judge(counted, fit_cutoffs(counted, labels))
    return counted.select("doc_id", *_COUNTS[:5], "base_failed", verdict.alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs proven on the labelled ones."""
    docs = read_columns(spark, root, "documents", "doc_id", "text", "lang")
    return filter_quality(docs, read_columns(spark, root, "labels", "doc_id", "quality"))
