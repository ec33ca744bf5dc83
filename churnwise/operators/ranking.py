"""Running totals and row numbers over a global order without a single-task window.

A window ordered over a whole table (or over a two-valued group such as a
binary label) runs in one or two tasks. These helpers split the order into
buckets that respect it: running sums are computed inside each bucket in
parallel, and each bucket's offset comes from a small table holding one row
per bucket, joined back on the bucket key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_null_safe

# Buckets per quarter turn of atan: probabilities in [0, 1] spread over ~4k buckets.
_ATAN_BUCKETS = 16384


def order_bucket(value: str | Column, resolution: int = _ATAN_BUCKETS) -> Column:
    """A bucket number that never decreases as ``value`` grows, for any double.

    ``atan`` maps every real number monotonically into (-pi/2, pi/2), so
    equal values always share a bucket and larger values never get a smaller
    one; there are at most ``2 * resolution`` buckets whatever the data.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.floor(F.atan(v.cast("double")) * F.lit(resolution / (math.pi / 2))).cast("long")


def sum_before(
    df: DataFrame,
    by: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Adds ``<v>_before``: the sum of ``v`` over earlier rows of the same ``by`` group.

    "Earlier" is (bucket, order) ascending with rows unique in that order,
    and the bucket must respect the order. Each (group, bucket) is one window
    partition; offsets come from per-bucket totals, one row per bucket.
    """
    by = list(by)
    totals = df.groupBy(*by, bucket).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    across = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        bucket,
        *[F.coalesce(F.sum(f"_tot_{v}").over(across), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    inside = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_loc_{v}") for v in values]
    )
    joined = join_null_safe(local, offsets, [*by, bucket], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{v}_before") for v in values],
    )


def row_number_in_group(
    df: DataFrame,
    by: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    name: str = "row_index",
) -> DataFrame:
    """Adds a 0-based row number within each ``by`` group along (bucket, order).

    Ties in ``order`` get distinct numbers in an arbitrary order among the
    tied rows, as ``row_number`` does.
    """
    by = list(by)
    counts = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, bucket, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, bucket).orderBy(*order)
    local = df.withColumn("_loc", F.row_number().over(inside) - 1)
    return join_null_safe(local, offsets, [*by, bucket], "left").select(
        *df.columns, (F.col("_off") + F.col("_loc")).cast("long").alias(name)
    )
