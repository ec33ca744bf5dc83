"""Who to contact: likely churners by the revenue at stake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import date_lit, is_present_number
from churnwise.operators.evaluation import THRESHOLD


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds the place of each row in ``order``: 1, 2, 3 and so on over the whole table.

    Rows are sorted by ranges, so each task numbers its own range, and a range
    starts where the ones before it end. ``order`` must leave no ties. The
    sorted rows are written to the checkpoint folder first, as the ranges of
    a second sort could differ.
    """
    placed = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(task).count().collect())  # one row for each task
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = df.sparkSession.createDataFrame(starts, "_task bigint, _before bigint")
    joined = placed.join(F.broadcast(offsets), task == F.col("_task"))
    return joined.select((F.col("_before") + place + 1).alias(name), *df.columns)


def retention_campaign_list(snapshots: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Flagged customers of the latest snapshot who are not known as churned, most revenue at risk first.

    The latest label up to the end of the snapshot's day decides who is known.
    """
    day = snapshots.agg(F.max("snapshot_date")).first()[0]
    if day is None:
        day = "1970-01-01"  # an empty table lists nobody
    score, revenue = F.col("churn_probability"), F.col("monthly_recurring_revenue")
    flagged = snapshots.where((F.col("snapshot_date") == date_lit(day)) & is_present_number(score) & (score >= threshold)).dropDuplicates(["customer_id"])
    seen = labels.where(F.to_date("label_observed_at") <= date_lit(day)).groupBy("customer_id")
    churned = seen.agg(F.max(F.struct("label_observed_at", "churned")).alias("last")).where("last.churned = 1")
    left = flagged.join(churned, "customer_id", "left_anti").select(
        "customer_id", "plan_type", "churn_probability", "monthly_recurring_revenue",
        F.when(is_present_number(revenue), score * revenue).alias("revenue_at_risk"),
    )
    return number_rows(left, [F.desc_nulls_last("revenue_at_risk"), F.asc("customer_id")], "priority")
