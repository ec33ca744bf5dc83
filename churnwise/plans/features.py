"""Feature queries over a folder of churn tables.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over views named after the tables; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import features as ops
from churnwise.sources.tables import read_table

AS_OF = ops.DEFAULT_AS_OF


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "customers"),
        read_table(spark, root, "subscriptions"),
        read_table(spark, root, "product_events"),
    )


def churn_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship: one wide churn-feature row per customer row."""
    return ops.build_churn_features(*_inputs(spark, root), as_of=as_of)


def event_pivot(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_pivot(read_table(spark, root, "product_events"))


def engagement(spark: SparkSession, root: str) -> DataFrame:
    return ops.engagement(read_table(spark, root, "product_events"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_per_key(read_table(spark, root, "subscriptions"))


def latest_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_with_ties(read_table(spark, root, "subscriptions"))


def enrich_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich_customers(*_inputs(spark, root))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return ops.fill_defaults(ops.enrich_customers(*_inputs(spark, root)))


def tenure_days(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    customers = read_table(spark, root, "customers")
    return ops.tenure_days(customers, as_of).select("customer_id", "signup_date", "days_since_signup")


def guarded_ratios(spark: SparkSession, root: str) -> DataFrame:
    filled = ops.fill_defaults(ops.enrich_customers(*_inputs(spark, root)))
    return ops.guarded_ratios(filled).select(
        "customer_id", "support_ticket_rate", "payment_failure_rate", "mrr_per_active_day"
    )


def model_frame(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.model_frame(churn_features(spark, root, as_of))


def event_type_census(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_type_census(read_table(spark, root, "product_events"))


# ---------------------------------------------------------------------------
# The same results in SQL.

_TYPE_COUNTS_SQL = ",\n".join(
    f"    count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = '{t}') AS {t}"
    for t in ops.DECLARED_EVENT_TYPES
)

EVENT_PIVOT_SQL = f"""
SELECT customer_id,
{_TYPE_COUNTS_SQL}
FROM product_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

ENGAGEMENT_SQL = """
SELECT customer_id,
    count(event_id) AS total_events,
    count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
    max(event_timestamp) AS last_event_at
FROM product_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

LATEST_PER_KEY_SQL = """
SELECT customer_id, subscription_id, subscription_start, billing_interval, auto_renew, subscription_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY subscription_start DESC NULLS LAST, subscription_id DESC) AS rn
    FROM subscriptions)
WHERE rn = 1
"""

LATEST_WITH_TIES_SQL = """
SELECT customer_id, subscription_id, subscription_start, billing_interval, auto_renew, subscription_status
FROM (
    SELECT *, max(subscription_start) OVER (PARTITION BY customer_id) AS latest_start
    FROM subscriptions)
WHERE subscription_start = latest_start
"""

_ENRICHED_CTE_SQL = f"""
WITH latest AS ({LATEST_PER_KEY_SQL}),
activity AS (
    SELECT customer_id,
{_TYPE_COUNTS_SQL},
        count(event_id) AS total_events,
        count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
        max(event_timestamp) AS last_event_at
    FROM product_events
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id),
enriched AS (
    SELECT c.customer_id, c.signup_date, c.plan_type, c.monthly_recurring_revenue, c.region,
        c.company_size, c.churned, l.billing_interval, l.auto_renew, l.subscription_status,
        a.feature_use, a.login, a.payment_failed, a.support_ticket,
        a.total_events, a.active_days, a.last_event_at
    FROM customers c
    LEFT JOIN latest l ON c.customer_id = l.customer_id
    LEFT JOIN activity a ON c.customer_id = a.customer_id),
filled AS (
    SELECT customer_id, signup_date, plan_type, monthly_recurring_revenue, region, company_size, churned,
        coalesce(billing_interval, 'unknown') AS billing_interval,
        coalesce(auto_renew, false) AS auto_renew,
        coalesce(subscription_status, 'unknown') AS subscription_status,
        coalesce(feature_use, 0) AS feature_use,
        coalesce(login, 0) AS login,
        coalesce(payment_failed, 0) AS payment_failed,
        coalesce(support_ticket, 0) AS support_ticket,
        coalesce(total_events, 0) AS total_events,
        coalesce(active_days, 0) AS active_days,
        last_event_at
    FROM enriched),
features AS (
    SELECT *,
        CAST(datediff('day', signup_date, DATE '2024-07-01') AS INTEGER) AS days_since_signup,
        CAST(support_ticket AS DOUBLE) / CAST(greatest(total_events, 1) AS DOUBLE) AS support_ticket_rate,
        CAST(payment_failed AS DOUBLE) / CAST(greatest(total_events, 1) AS DOUBLE) AS payment_failure_rate,
        monthly_recurring_revenue / CAST(greatest(active_days, 1) AS DOUBLE) AS mrr_per_active_day,
        TIMESTAMP '2024-07-01 00:00:00' AS feature_created_at
    FROM filled)
"""

ENRICH_CUSTOMERS_SQL = _ENRICHED_CTE_SQL + "SELECT * FROM enriched"
FILL_DEFAULTS_SQL = _ENRICHED_CTE_SQL + "SELECT * FROM filled"
CHURN_FEATURES_SQL = _ENRICHED_CTE_SQL + "SELECT * FROM features"
GUARDED_RATIOS_SQL = (
    _ENRICHED_CTE_SQL
    + "SELECT customer_id, support_ticket_rate, payment_failure_rate, mrr_per_active_day FROM features"
)
MODEL_FRAME_SQL = _ENRICHED_CTE_SQL + """
SELECT customer_id, monthly_recurring_revenue, days_since_signup, support_ticket_rate,
    payment_failure_rate, mrr_per_active_day, total_events, active_days,
    plan_type, billing_interval, subscription_status, CAST(churned AS INTEGER) AS churned
FROM features
"""

TENURE_DAYS_SQL = """
SELECT customer_id, signup_date,
    CAST(datediff('day', signup_date, DATE '2024-07-01') AS INTEGER) AS days_since_signup
FROM customers
"""

EVENT_TYPE_CENSUS_SQL = """
SELECT event_type,
    count(*) AS events,
    count(event_id) AS counted_events,
    count(DISTINCT customer_id) AS customers,
    coalesce(event_type IN ('login', 'feature_use', 'support_ticket', 'payment_failed'), false) AS declared
FROM product_events
GROUP BY event_type
"""
