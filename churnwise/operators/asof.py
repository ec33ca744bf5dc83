"""Forward as-of lookup: for each left row, the earliest right row of the same key at or after it.

Spark has no as-of join, and an equi-join on the key followed by a time
filter emits every (left, right) pair of a key, which explodes for a hot
customer. This lookup instead works on a sorted union of both sides:

1. Within each (key, time bucket), a window ordered by time *descending*
   carries the most recent right row forward with a running ``last``
   (a growing frame, linear in the partition). A hot key is split across
   its buckets, so no task holds all of its rows.
2. Left rows with nothing later in their own bucket take the first right
   row of the nearest later bucket. That comes from a second, much smaller
   union of one row per (key, bucket) on each side, with the same running
   window per key, joined back on (key, bucket).

No pair is ever formed, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_at_or_after(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_value: str,
    *,
    bucket_unit: str = "hour",
    max_delay: str | None = None,
    matched_time: str = "matched_at",
    matched_value: str = "matched_value",
    distinct: bool = False,
) -> DataFrame:
    """Adds ``matched_value`` and ``matched_at`` from the earliest right row at or after ``left_time``.

    With ``distinct``, exact repeated left rows are kept once; the
    de-duplication runs inside the (key, bucket) partitioning that the
    lookup needs anyway, so it costs no extra shuffle.

    On a time tie between right rows the larger ``right_value`` wins.
    ``max_delay`` (an interval such as ``"90 days"``) leaves rows unmatched
    when the earliest right row is later than that. Left rows with a NULL key
    or time stay unmatched. Every left row is kept once, in no defined order.
    """
    left_cols: Sequence[str] = left.columns

    def bucket(c: str):
        return F.date_trunc(bucket_unit, F.col(c))

    lhs = left.select(
        *[F.col(c) for c in left_cols],
        F.col(key).alias("_k"),
        F.col(left_time).alias("_t"),
        bucket(left_time).alias("_b"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(right.schema[right_value].dataType).alias("_v"),
    )
    rhs_base = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(right_time).alias("_t"),
        bucket(right_time).alias("_b"),
        F.col(right_value).alias("_v"),
    )
    rhs = rhs_base.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
        "_k",
        "_t",
        "_b",
        F.lit(1).alias("_side"),
        "_v",
    )

    # Step 1: nearest right row later in the same bucket. Descending time puts
    # later rows first; at equal time right rows come before left rows (so an
    # equal time matches), ordered by ascending value so the larger is last.
    within = Window.partitionBy("_k", "_b").orderBy(
        F.col("_t").desc(), F.col("_side").desc(), F.col("_v").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last(F.when(F.col("_side") == 1, F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))), True)
    both = lhs.unionByName(rhs).repartition("_k", "_b")
    if distinct:
        both = both.dropDuplicates()
    step1 = (
        both
        .withColumn("_m", found.over(within))
        .where(F.col("_side") == 0)
        .drop("_side", "_v")
    )

    # Step 2: first right row of the nearest later bucket, per (key, bucket).
    first_in_bucket = rhs_base.groupBy("_k", "_b").agg(
        F.min(F.struct(F.col("_t").alias("t"), (-F.col("_v")).alias("nv"))).alias("_f")
    )
    left_buckets = lhs.where(F.col("_k").isNotNull() & F.col("_b").isNotNull()).select("_k", "_b").distinct()
    later = Window.partitionBy("_k").orderBy(F.col("_b").desc(), F.col("_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    f_type = first_in_bucket.schema["_f"].dataType
    next_bucket = (
        left_buckets.select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(f_type).alias("_f"))
        .unionByName(first_in_bucket.select("_k", "_b", F.lit(1).alias("_side"), "_f"))
        .withColumn("_n", F.last("_f", True).over(later))
        .where(F.col("_side") == 0)
        .select(
            "_k",
            "_b",
            F.when(
                F.col("_n").isNotNull(),
                F.struct(F.col("_n.t").alias("t"), (-F.col("_n.nv")).alias("v")),
            ).alias("_n"),
        )
    )

    joined = step1.join(next_bucket, ["_k", "_b"], "left")
    match = F.coalesce(F.col("_m"), F.col("_n"))
    result = joined.withColumn("_match", match)
    if max_delay is not None:
        in_time = F.col("_match.t") <= F.col("_t") + F.expr(f"INTERVAL {max_delay}")
        result = result.withColumn("_match", F.when(in_time, F.col("_match")))
    return result.select(
        *[F.col(c) for c in left_cols],
        F.col("_match.v").alias(matched_value),
        F.col("_match.t").alias(matched_time),
    )
