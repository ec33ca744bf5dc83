"""Steps that the text operators share: reading tables, held-out folds, byte views, materialising."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root


def read_columns(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a table that reads it from there.

    Later steps start from the written rows, so they survive the loss of an
    executor and do not repeat the work before them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text counts as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def struct(schema: str, *columns) -> pa.StructArray:
    """Arrow rows of named columns; ``schema`` lists ``name:type`` pairs as Arrow spells the types."""
    pairs = [x.split(":") for x in schema.split()]
    arrays = [pa.array(values, type=getattr(pa, kind)()) for (_, kind), values in zip(pairs, columns, strict=True)]
    return pa.StructArray.from_arrays(arrays, names=[name for name, _ in pairs])


def chars_before(data: bytes, offsets: list[int]) -> dict[int, int]:
    """Code points before each byte offset of a UTF-8 text."""
    found, chars, at = {}, 0, 0
    for offset in sorted(set(offsets)):
        part = np.frombuffer(data, np.uint8, offset - at, at)
        chars += int(np.count_nonzero((part & 0xC0) != 0x80))
        at = offset
        found[offset] = chars
    return found


def slices(items: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring items whose sizes sum to about ``limit`` bytes; one item at least."""
    first, size = 0, 0
    for at, item in enumerate(items):
        if size and size + len(item) > limit:
            yield first, at
            first, size = at, 0
        size += len(item)
    if first < len(items):
        yield first, len(items)
