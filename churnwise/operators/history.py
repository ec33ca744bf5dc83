"""Features and labels as they were known at past times.

An event is known at a cut-off if it happened and was loaded before it. Each
event is counted once, at the first cut-off that knows it; the counts of later
cut-offs are running sums. So the work does not grow with cut-offs times events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import timestamp_ntz
from churnwise.operators.features import guarded_ratios
from churnwise.operators.store import KEY, STORE_COLUMNS, _one_row_per_key_and_batch

_COUNTS = ("total_events", "support_ticket", "payment_failed", "active_days")


def known_activity(events: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """New events, tickets, payment failures and active days of each customer at the first cut-off that knows them."""
    known_from = F.greatest("event_timestamp", "loaded_at")
    times = F.array(*[timestamp_ntz(cutoff) for cutoff in sorted(cutoffs)])
    first = F.get(F.filter(times, lambda cutoff: cutoff > known_from), F.lit(0))
    counted = F.col("event_id").isNotNull()
    days = (
        events.where(F.col(KEY).isNotNull())
        .select("*", first.alias("cutoff"), F.to_date("event_timestamp").alias("day"))
        .where("cutoff IS NOT NULL")
        .groupBy(KEY, "day", "cutoff")
        .agg(
            F.count("event_id").alias("total_events"),
            F.count_if(counted & (F.col("event_type") == "support_ticket")).alias("support_ticket"),
            F.count_if(counted & (F.col("event_type") == "payment_failed")).alias("payment_failed"),
        )
    )
    # A day whose events became known at several cut-offs is new at the first of them only.
    earlier = F.row_number().over(Window.partitionBy(KEY, "day").orderBy("cutoff"))
    new_days = days.withColumn("active_days", (earlier == 1).cast("bigint"))
    return new_days.groupBy(KEY, "cutoff").agg(*[F.sum(name).alias(name) for name in _COUNTS])


def feature_history(customers: DataFrame, events: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Store features of every customer at every cut-off, from what was known then.

    ``customers`` has one row per id. A customer has no row before the day
    after signup; one without a signup date has all rows.
    """
    times = F.array(*[timestamp_ntz(cutoff) for cutoff in sorted(cutoffs)])
    activity = known_activity(events, cutoffs)
    grid = customers.select(KEY, F.explode(times).alias("cutoff"), *[F.lit(0).cast("bigint").alias(name) for name in _COUNTS])
    so_far = Window.partitionBy(KEY).orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = grid.unionByName(activity).groupBy(KEY, "cutoff").agg(*[F.sum(name).alias(name) for name in _COUNTS])
    sums = steps.select(KEY, "cutoff", *[F.sum(name).over(so_far).alias(name) for name in _COUNTS])
    rows = customers.select(KEY, "signup_date", "monthly_recurring_revenue").join(sums, KEY)
    known = rows.where(F.col("signup_date").isNull() | (F.col("signup_date") < F.to_date("cutoff")))
    dated = known.withColumn("days_since_signup", F.datediff("cutoff", "signup_date")).withColumnRenamed("cutoff", "feature_created_at")
    return guarded_ratios(dated).select(*STORE_COLUMNS)


def first_labels(labels: DataFrame) -> DataFrame:
    """Each customer's earliest label, the larger one of a tie, and the first day of its month."""
    first = labels.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(F.struct("label_observed_at", -F.col("churned"))).alias("first"))
    month = F.trunc(F.to_date("first.label_observed_at"), "month")
    return first.select(KEY, (-F.col("first.col2")).alias("churned"), month.alias("month"))


def features_before_labels(writes: DataFrame, labels: DataFrame) -> DataFrame:
    """Each customer's first label with the store features that held at the start of the label's month.

    Customers whose features were written later only are left out.
    """
    known = _one_row_per_key_and_batch(writes, KEY).join(first_labels(labels), KEY)
    known = known.where(F.col("_row.feature_created_at") <= F.col("month").cast("timestamp_ntz"))
    held = known.groupBy(KEY, "month", "churned").agg(F.max_by("_row", F.struct("_row.feature_created_at", "write_batch")).alias("held"))
    return held.select(KEY, "month", "churned", "held.*")
