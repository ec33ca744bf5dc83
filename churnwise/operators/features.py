"""Per-customer churn features from customers, subscriptions and product events.

The flagship plan is one lazy DataFrame: a single grouped aggregate over the
events (type counts and engagement fused, so events are scanned once), one
top-1 window over subscriptions, two left joins onto the customer rows and a
final projection. Event aggregation runs map-side before the shuffle, so a
customer holding a large share of all events costs one partial row per map
task, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import date_lit, guarded_ratio, timestamp_ntz

# Event types that get their own count column, in output column order.
DECLARED_EVENT_TYPES = ("feature_use", "login", "payment_failed", "support_ticket")

CUSTOMER_COLUMNS = (
    "customer_id",
    "signup_date",
    "plan_type",
    "monthly_recurring_revenue",
    "region",
    "company_size",
    "churned",
)
SUBSCRIPTION_COLUMNS = ("billing_interval", "auto_renew", "subscription_status")
ENGAGEMENT_COLUMNS = ("total_events", "active_days", "last_event_at")

DEFAULT_AS_OF = "2024-07-01 00:00:00"


def _type_counts(event_types) -> list:
    counted = F.col("event_id").isNotNull()
    return [
        F.count_if(counted & (F.col("event_type") == F.lit(t))).cast("long").alias(t)
        for t in event_types
    ]


def _engagement_aggs() -> list:
    return [
        F.count("event_id").alias("total_events"),
        F.count_distinct(F.to_date("event_timestamp")).alias("active_days"),
        F.max("event_timestamp").alias("last_event_at"),
    ]


def event_pivot(events: DataFrame, event_types=DECLARED_EVENT_TYPES) -> DataFrame:
    """One row per non-null customer id: a count column per declared event type.

    Types compare exactly; rows with a NULL ``event_id`` or an undeclared type
    add to no column. The declared list fixes the columns, so no discovery
    job runs and an absent type still gets an all-zero column.
    """
    return (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_type_counts(event_types))
    )


def engagement(events: DataFrame) -> DataFrame:
    """Per customer: counted events (non-null id), distinct active dates, latest event time."""
    return (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_engagement_aggs())
    )


def event_activity(events: DataFrame, event_types=DECLARED_EVENT_TYPES) -> DataFrame:
    """``event_pivot`` and ``engagement`` fused into one aggregate over one scan."""
    return (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_type_counts(event_types), *_engagement_aggs())
    )


def latest_per_key(subscriptions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Exactly one latest subscription per customer.

    Greatest ``subscription_start`` wins, a NULL start ranks below any date,
    and ties go to the greatest ``subscription_id``. The top-1 filter over a
    ``row_number`` window is planned as a group limit that runs before the
    shuffle as well as after it.
    """
    w = Window.partitionBy(key).orderBy(
        F.col("subscription_start").desc_nulls_last(), F.col("subscription_id").desc_nulls_last()
    )
    return (
        subscriptions.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            key,
            "subscription_id",
            "subscription_start",
            "billing_interval",
            "auto_renew",
            "subscription_status",
        )
    )


def latest_with_ties(subscriptions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every subscription row on its customer's latest non-null start, ties and repeats kept."""
    w = Window.partitionBy(key).orderBy(F.col("subscription_start").desc())
    return (
        subscriptions.where(F.col("subscription_start").isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select(
            key,
            "subscription_id",
            "subscription_start",
            "billing_interval",
            "auto_renew",
            "subscription_status",
        )
    )


def enrich_customers(
    customers: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    event_types=DECLARED_EVENT_TYPES,
) -> DataFrame:
    """Every customer row with its latest subscription, event counts and engagement.

    Left joins keep every customer row (NULL ids included, which match
    nothing); subscriptions and events of unknown customers drop out. Both
    right sides hold one row per key, so a repeated customer id only repeats
    its own row.
    """
    latest = latest_per_key(subscriptions).select("customer_id", *SUBSCRIPTION_COLUMNS)
    activity = event_activity(events, event_types)
    return (
        customers.select(*CUSTOMER_COLUMNS)
        .join(latest, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .select(*CUSTOMER_COLUMNS, *SUBSCRIPTION_COLUMNS, *event_types, *ENGAGEMENT_COLUMNS)
    )


def fill_defaults(enriched: DataFrame, event_types=DECLARED_EVENT_TYPES) -> DataFrame:
    """Zero counts, ``unknown`` interval and status, ``auto_renew`` false; other columns untouched."""
    zero = {c: 0 for c in (*event_types, "total_events", "active_days")}
    return enriched.fillna(zero).fillna(
        {"billing_interval": "unknown", "subscription_status": "unknown"}
    ).fillna({"auto_renew": False})


def tenure_days(df: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Adds ``days_since_signup``: days from ``signup_date`` to the date of ``as_of``."""
    return df.withColumn("days_since_signup", F.datediff(date_lit(as_of), F.col("signup_date")))


def guarded_ratios(df: DataFrame) -> DataFrame:
    """Adds the ticket rate, payment-failure rate and revenue per active day.

    Denominators are floored at one, so a customer without events gets rates
    of 0 and the full revenue per day.
    """
    return (
        df.withColumn("support_ticket_rate", guarded_ratio(F.col("support_ticket"), F.col("total_events")))
        .withColumn("payment_failure_rate", guarded_ratio(F.col("payment_failed"), F.col("total_events")))
        .withColumn(
            "mrr_per_active_day",
            F.col("monthly_recurring_revenue").cast("double")
            / F.greatest(F.col("active_days"), F.lit(1)).cast("double"),
        )
    )


FEATURE_COLUMNS = (
    *CUSTOMER_COLUMNS,
    *SUBSCRIPTION_COLUMNS,
    *DECLARED_EVENT_TYPES,
    *ENGAGEMENT_COLUMNS,
    "days_since_signup",
    "support_ticket_rate",
    "payment_failure_rate",
    "mrr_per_active_day",
    "feature_created_at",
)


def build_churn_features(
    customers: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One wide feature row per customer row, stamped with ``as_of``.

    ``as_of`` dates the features and filters nothing: the same inputs and
    ``as_of`` always give the same rows, whatever the wall clock says.
    """
    filled = fill_defaults(enrich_customers(customers, subscriptions, events))
    features = guarded_ratios(tenure_days(filled, as_of)).withColumn(
        "feature_created_at", timestamp_ntz(as_of)
    )
    return features.select(*FEATURE_COLUMNS)


MODEL_FRAME_COLUMNS = (
    "customer_id",
    "monthly_recurring_revenue",
    "days_since_signup",
    "support_ticket_rate",
    "payment_failure_rate",
    "mrr_per_active_day",
    "total_events",
    "active_days",
    "plan_type",
    "billing_interval",
    "subscription_status",
    "churned",
)


def model_frame(features: DataFrame) -> DataFrame:
    """The entity key, the ten model inputs and the integer target."""
    return features.select(
        *[c for c in MODEL_FRAME_COLUMNS if c != "churned"],
        F.col("churned").cast("int").alias("churned"),
    )


# Event types as the feature builder declares them, for the census flag.
CENSUS_DECLARED_TYPES = ("login", "feature_use", "support_ticket", "payment_failed")


def event_type_census(events: DataFrame, declared=CENSUS_DECLARED_TYPES) -> DataFrame:
    """Rows, counted rows and distinct customers per exact event type (NULL is one type).

    Checks the declared pivot values against what the tracker really sends.
    """
    return (
        events.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("event_id").alias("counted_events"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn(
            "declared",
            F.coalesce(F.col("event_type").isin(*declared), F.lit(False)),
        )
    )
