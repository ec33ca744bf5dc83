"""Customer segments (plan, region, company size) for sliced performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ("plan_type", "region", "company_size")
UNKNOWN = "unknown"


def customer_segments(customers: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """One row per customer id: each segment column's most frequent non-null value.

    Ties go to the smallest text. Values are taken as given (no trimming or
    case folding). A column with no value for the customer is NULL here.
    """
    long = customers.where(F.col("customer_id").isNotNull()).unpivot(
        "customer_id", list(columns), "segment_column", "segment_value"
    )
    counts = long.where(F.col("segment_value").isNotNull()).groupBy(
        "customer_id", "segment_column", "segment_value"
    ).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id", "segment_column").orderBy(F.col("_n").desc(), F.col("segment_value").asc())
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("segment_column") == c, F.col("segment_value"))).alias(c) for c in columns]
    )


def attach_segments(
    rows: DataFrame, customers: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Repeats each row once per segment column with ``segment_column`` and ``segment_value``.

    Customers without a value (or unknown to the CRM) get ``unknown``. The
    segment table holds one row per customer, so the join never multiplies
    rows beyond the one-per-column expansion.
    """
    seg = customer_segments(customers, columns).select(
        "customer_id", *[F.col(c).alias(f"_seg_{c}") for c in columns]
    )
    joined = rows.join(seg, "customer_id", "left")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("segment_column"),
                F.coalesce(F.col(f"_seg_{c}"), F.lit(UNKNOWN)).alias("segment_value"),
            )
            for c in columns
        ]
    )
    return joined.select(*rows.columns, F.inline(pairs))
