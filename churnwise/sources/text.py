"""Text files as numbered lines, without giving up file splitting.

Spark's text reader splits large files into blocks and keeps no line
numbers. Within one block the rows arrive in file order, so a row's line
number is its position inside the block plus the number of lines in the
file's earlier blocks. Both parts are computed in parallel: a window per
block, and an offsets table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_null_safe


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """(file_path, line_number from 1, value) for every line, blank lines included.

    Partition columns of a ``key=value`` folder layout are kept after these.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    text = reader.text(path)
    extra = [c for c in text.columns if c != "value"]
    raw = text.select(
        *extra,
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    in_block = Window.partitionBy("file_path", "_block").orderBy("_pos")
    local = raw.withColumn("_local", F.row_number().over(in_block))
    sizes = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = join_null_safe(local, offsets, ["file_path", "_block"], "left")
    return numbered.select(
        "file_path", (F.col("_off") + F.col("_local")).cast("long").alias("line_number"), "value", *extra
    )


def is_blank(value) -> "F.Column":
    """Empty or white-space-only text."""
    return F.trim(F.regexp_replace(value, r"\s", " ")) == ""
