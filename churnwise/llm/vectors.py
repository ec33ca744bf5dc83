"""Embedding vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of ``floor(scale * x)`` for each vector; all have the same length.

    Fails if a component is so large that squared distances could leave 64 bits.
    """
    if not len(vectors):
        return np.zeros((0, 0), np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(vectors), -1)
    if values.size and 4 * values.shape[1] * np.abs(values).max() ** 2 >= 2.0**62:
        raise OverflowError("a vector component is too large for exact squared distances")
    return values.astype(np.int64)


def sum_over(vectors: DataFrame, scale: int, totals: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``totals(points)``, ``size`` whole numbers, over all batches of the only column of ``vectors``.

    Each task adds up its own batches, so a task sends at most ``size`` rows.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += totals(whole_numbers(batch.column(0), scale))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(total[slots])], names=["slot", "total"])

    sums = np.zeros(size, object)
    rows = vectors.mapInArrow(add_up, "slot bigint, total bigint").groupBy("slot")
    for slot, total in rows.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[slot] = int(total)
    return sums


def floor_means(sums: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """New entries from rows of ``(count, sum of each component)``; an entry without members stays."""
    return np.array([[x // row[0] for x in row[1:]] if row[0] else old for row, old in zip(sums, entries, strict=True)], np.int64).reshape(entries.shape)
