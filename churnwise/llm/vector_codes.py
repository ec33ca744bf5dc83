"""Short codes for embedding vectors, by product quantisation.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry in the codebook of its position. The nearest entry is found by
Orchard's search: every entry has a list of all entries by distance from it.
The search walks the list of the best entry so far, and jumps to another list
as soon as it meets a better entry. An entry more than twice as far from the
best one as the part itself cannot be nearer, so the walk ends there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, struct
from churnwise.llm.vectors import floor_means, is_finite, sum_over, whole_numbers

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the entry nearest to each point, the lower one of ties, and its squared distance."""
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, lists, axis=1)
    lists = np.pad(lists, ((0, 0), (0, 1)))
    gaps = np.pad(gaps, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max)  # ends every list

    best, centre, place = (np.zeros(len(points), np.int64) for _ in range(3))
    error = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    open_points = np.arange(len(points))
    while len(open_points):
        at = centre[open_points], place[open_points]
        near = gaps[at] <= 4 * error[open_points]  # squares: twice the distance
        open_points, met = open_points[near], lists[at][near]
        place[open_points] += 1
        fresh = ~visited[open_points, met]
        point, met = open_points[fresh], met[fresh]
        visited[point, met] = True
        found = ((points[point] - entries[met]) ** 2).sum(axis=1)
        tie = found == error[point]
        best[point[tie]] = np.minimum(best[point[tie]], met[tie])
        closer = found < error[point]
        point, met = point[closer], met[closer]
        best[point], centre[point], error[point], place[point] = met, met, found[closer], 0
    return best, error


def encode(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every point; ``books`` has axes part, entry and component."""
    parts = np.split(points, len(books), axis=1)
    codes, errors = zip(*(nearest_entries(part, book) for part, book in zip(parts, books, strict=True)))
    return np.stack(codes, axis=1), np.stack(errors, axis=1)


def part_sums(points: np.ndarray, books: np.ndarray) -> np.ndarray:
    """For each part and entry, the number of assigned parts and the sum of each of their components, in one row."""
    codes, _ = encode(points, books)
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for place, part in enumerate(np.split(points, len(books), axis=1)):
        np.add.at(sums[place], codes[:, place], np.pad(part, ((0, 0), (1, 0)), constant_values=1))
    return sums.ravel()


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks from all of ``vectors(vec_id, vector)``, starting from the vectors with the smallest ids."""
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = np.stack(np.split(whole_numbers(seeds, scale), parts, axis=1))
    for _ in range(rounds if len(seeds) else 0):
        sums = sum_over(vectors.select("vector"), scale, lambda points, books=books: part_sums(points, books), books.size + books[:, :, 0].size)
        sums = sums.reshape(*books.shape[:2], -1)
        books = np.stack([floor_means(own, book) for own, book in zip(sums, books, strict=True)])
    return books


def vector_code(vector: Column, books: np.ndarray, scale: int = SCALE) -> Column:
    """A struct of ``code``, two hex digits for each part, and ``error``, the squared distance to the coded vector."""

    @F.arrow_udf("struct<code:string,error:bigint>")
    def code(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return struct("code:string error:int64", [], [])
        codes, errors = encode(whole_numbers(vectors, scale), books)
        return struct("code:string error:int64", [bytes(row).hex() for row in codes.astype(np.uint8)], errors.sum(axis=1))

    return code(vector)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of the rows of ``vectors(vec_id, vector, label)``, with the error summed by label.

    Left out are null vectors, those with null or non-finite components, those
    that can't be cut into equal parts, and those of another length than the
    first one. Rows without an id are coded but come last in the choice of
    first entries; repeated rows are coded each. At most 256 entries fit a code.
    """
    usable = vectors.where(is_finite(F.col("vector")) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector")).first()
    usable = usable.where(F.size("vector") == (first[0] if first else 0))
    books = fit_codebooks(usable.select("vec_id", "vector"), parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = materialise(usable.select("vec_id", "label", vector_code(F.col("vector"), books).alias("x")).select("vec_id", "label", "x.*"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings: 16 parts, 64 entries each, two rounds of fitting."""
    rows = read_columns(spark, root, "embeddings", "vec_id", "embedding", "label")
    return compress_vectors(rows.withColumnRenamed("embedding", "vector"))
