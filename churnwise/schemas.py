"""Declared schemas of the churn platform's tables.

Every reader uses these instead of inferring types, so a scan never runs an
extra job and a malformed file fails instead of silently changing type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("signup_date", DateType()),
    ("plan_type", StringType()),
    ("monthly_recurring_revenue", DoubleType()),
    ("region", StringType()),
    ("company_size", StringType()),
    ("churned", IntegerType()),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", StringType()),
    ("customer_id", StringType()),
    ("subscription_start", DateType()),
    ("subscription_end", DateType()),
    ("billing_interval", StringType()),
    ("auto_renew", BooleanType()),
    ("subscription_status", StringType()),
)

PRODUCT_EVENTS = _schema(
    ("event_id", StringType()),
    ("customer_id", StringType()),
    ("event_timestamp", TimestampNTZType()),
    ("event_type", StringType()),
    ("event_value", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

RAW_LANDINGS = _schema(
    ("source_file", StringType()),
    ("line_number", LongType()),
    ("raw", StringType()),
    ("loaded_at", TimestampNTZType()),
)

INGEST_MANIFESTS = _schema(
    ("source_name", StringType()),
    ("records", LongType()),
    ("destination_uri", StringType()),
    ("checksum", StringType()),
    ("loaded_at_utc", StringType()),
)

FEATURE_STORE = _schema(
    ("customer_id", StringType()),
    ("monthly_recurring_revenue", DoubleType()),
    ("days_since_signup", IntegerType()),
    ("support_ticket_rate", DoubleType()),
    ("payment_failure_rate", DoubleType()),
    ("mrr_per_active_day", DoubleType()),
    ("feature_created_at", TimestampNTZType()),
)

FEATURE_STORE_WRITES = StructType(FEATURE_STORE.fields + [StructField("write_batch", LongType(), True)])

SCORED_SNAPSHOTS = _schema(
    ("snapshot_date", DateType()),
    ("customer_id", StringType()),
    ("plan_type", StringType()),
    ("monthly_recurring_revenue", DoubleType()),
    ("days_since_signup", IntegerType()),
    ("support_ticket_rate", DoubleType()),
    ("payment_failure_rate", DoubleType()),
    ("mrr_per_active_day", DoubleType()),
    ("total_events", LongType()),
    ("active_days", LongType()),
    ("churn_probability", DoubleType()),
)

PREDICTION_LOGS = _schema(
    ("request_id", StringType()),
    ("customer_id", StringType()),
    ("churn_probability", DoubleType()),
    ("model_name", StringType()),
    ("model_version", StringType()),
    ("scored_at", TimestampNTZType()),
)

SHADOW_SCORES = _schema(
    ("request_id", StringType()),
    ("churn_probability", DoubleType()),
    ("model_name", StringType()),
    ("model_version", StringType()),
    ("scored_at", TimestampNTZType()),
)

CHURN_LABELS = _schema(
    ("customer_id", StringType()),
    ("churned", IntegerType()),
    ("label_observed_at", TimestampNTZType()),
)

MODEL_RUNS = _schema(
    ("run_id", LongType()),
    ("experiment_id", StringType()),
    ("candidate_order", IntegerType()),
    ("model_name", StringType()),
    ("metrics", MapType(StringType(), DoubleType())),
    ("params", MapType(StringType(), StringType())),
    ("logged_at", TimestampNTZType()),
)

TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "product_events": PRODUCT_EVENTS,
    "raw_landings": RAW_LANDINGS,
    "ingest_manifests": INGEST_MANIFESTS,
    "feature_store_writes": FEATURE_STORE_WRITES,
    "scored_snapshots": SCORED_SNAPSHOTS,
    "prediction_logs": PREDICTION_LOGS,
    "shadow_scores": SHADOW_SCORES,
    "churn_labels": CHURN_LABELS,
    "model_runs": MODEL_RUNS,
}

# Numeric and categorical model inputs, in model order.
NUMERIC_FEATURES = (
    "monthly_recurring_revenue",
    "days_since_signup",
    "support_ticket_rate",
    "payment_failure_rate",
    "mrr_per_active_day",
    "total_events",
    "active_days",
)
CATEGORICAL_FEATURES = ("plan_type", "billing_interval", "subscription_status")
LABEL = "churned"
ENTITY_KEY = "customer_id"
