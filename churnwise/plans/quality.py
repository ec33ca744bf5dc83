"""Data-quality queries over a folder of churn tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import quality as ops
from churnwise.sources.tables import read_table


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return ops.not_null(read_table(spark, root, "customers"))


def dq_unique_key(spark: SparkSession, root: str) -> DataFrame:
    return ops.unique_key(read_table(spark, root, "customers"))


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return ops.accepted_values(read_table(spark, root, "customers"))


def dq_numeric_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.numeric_range(read_table(spark, root, "customers"))


def dq_customer_suite(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_suite(read_table(spark, root, "customers"))


def dq_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    return ops.gate(ops.customer_suite(read_table(spark, root, "customers")), enforce_checks=enforce)


def dq_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.primary_keys(
        [
            ("customers", read_table(spark, root, "customers"), "customer_id"),
            ("subscriptions", read_table(spark, root, "subscriptions"), "subscription_id"),
            ("product_events", read_table(spark, root, "product_events"), "event_id"),
        ]
    )


# ---------------------------------------------------------------------------
# The same results in SQL.

DQ_NOT_NULL_SQL = """
SELECT 'not_null' AS check_name, column_name, missing, missing = 0 AS passed
FROM (
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM customers
    UNION ALL
    SELECT 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM customers
    UNION ALL
    SELECT 'plan_type', count(*) FILTER (WHERE plan_type IS NULL) FROM customers
    UNION ALL
    SELECT 'monthly_recurring_revenue',
        count(*) FILTER (WHERE monthly_recurring_revenue IS NULL OR NOT (isfinite(monthly_recurring_revenue) OR isinf(monthly_recurring_revenue)))
    FROM customers)
"""

DQ_UNIQUE_KEY_SQL = """
SELECT 'unique_key' AS check_name, 'customer_id' AS column_name, duplicate_count, duplicate_count = 0 AS passed
FROM (
    SELECT count(*) - count(DISTINCT customer_id)
        - CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_count
    FROM customers)
"""

DQ_ACCEPTED_VALUES_SQL = """
SELECT 'accepted_values' AS check_name, 'plan_type' AS column_name,
    coalesce(list_sort(list(DISTINCT plan_type)), []) AS unexpected_values,
    count(plan_type) = 0 AS passed
FROM customers
WHERE plan_type IS NOT NULL AND plan_type NOT IN ('basic', 'pro', 'enterprise')
"""

DQ_NUMERIC_RANGE_SQL = """
SELECT 'numeric_range' AS check_name, 'monthly_recurring_revenue' AS column_name,
    below_minimum, above_maximum, below_minimum = 0 AND above_maximum = 0 AS passed
FROM (
    SELECT count(*) FILTER (WHERE monthly_recurring_revenue < 0 AND (isfinite(monthly_recurring_revenue) OR isinf(monthly_recurring_revenue)))
            AS below_minimum,
        CAST(0 AS BIGINT) AS above_maximum
    FROM customers)
"""

_SUITE_CORE_SQL = """
WITH s AS (
    SELECT
        count(*) FILTER (WHERE customer_id IS NULL) AS m_id,
        count(*) FILTER (WHERE signup_date IS NULL) AS m_signup,
        count(*) FILTER (WHERE plan_type IS NULL) AS m_plan,
        count(*) FILTER (WHERE monthly_recurring_revenue IS NULL OR NOT (isfinite(monthly_recurring_revenue) OR isinf(monthly_recurring_revenue))) AS m_mrr,
        count(*) - count(DISTINCT customer_id)
            - CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END AS dups,
        count(DISTINCT plan_type) FILTER (WHERE plan_type NOT IN ('basic', 'pro', 'enterprise')) AS unexpected,
        count(*) FILTER (WHERE monthly_recurring_revenue < 0 AND (isfinite(monthly_recurring_revenue) OR isinf(monthly_recurring_revenue))) AS below
    FROM customers),
r AS (
    SELECT 'not_null' AS check_name, 'customer_id' AS column_name, m_id AS failures,
        printf('%d missing values in %s', m_id, 'customer_id') AS details FROM s
    UNION ALL SELECT 'not_null', 'signup_date', m_signup,
        printf('%d missing values in %s', m_signup, 'signup_date') FROM s
    UNION ALL SELECT 'not_null', 'plan_type', m_plan,
        printf('%d missing values in %s', m_plan, 'plan_type') FROM s
    UNION ALL SELECT 'not_null', 'monthly_recurring_revenue', m_mrr,
        printf('%d missing values in %s', m_mrr, 'monthly_recurring_revenue') FROM s
    UNION ALL SELECT 'unique_key', 'customer_id', dups,
        printf('%d duplicate rows on key %s', dups, 'customer_id') FROM s
    UNION ALL SELECT 'accepted_values', 'plan_type', unexpected,
        printf('%d distinct values of %s outside [%s]', unexpected, 'plan_type', 'basic, pro, enterprise') FROM s
    UNION ALL SELECT 'numeric_range', 'monthly_recurring_revenue', below,
        printf('%d values of %s below %s and %d above %s', below, 'monthly_recurring_revenue', '0.0', 0, 'None')
    FROM s)
"""

DQ_CUSTOMER_SUITE_SQL = (
    _SUITE_CORE_SQL + "SELECT check_name, column_name, failures, failures = 0 AS passed, details FROM r"
)
DQ_GATE_SQL = (
    _SUITE_CORE_SQL
    + "SELECT check_name, column_name, failures, failures = 0 AS passed, details FROM r WHERE failures > 0"
)

DQ_PRIMARY_KEYS_SQL = """
SELECT 'customers' AS source_name, 'customer_id' AS key_column, count(*) AS records,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
    count(*) - count(DISTINCT customer_id)
        - CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_count
FROM customers
UNION ALL
SELECT 'subscriptions', 'subscription_id', count(*),
    count(*) FILTER (WHERE subscription_id IS NULL),
    count(*) - count(DISTINCT subscription_id)
        - CASE WHEN count(*) FILTER (WHERE subscription_id IS NULL) > 0 THEN 1 ELSE 0 END
FROM subscriptions
UNION ALL
SELECT 'product_events', 'event_id', count(*),
    count(*) FILTER (WHERE event_id IS NULL),
    count(*) - count(DISTINCT event_id)
        - CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END
FROM product_events
"""
DQ_PRIMARY_KEYS_SQL = (
    "SELECT *, null_keys = 0 AND duplicate_count = 0 AS passed FROM (" + DQ_PRIMARY_KEYS_SQL + ")"
)
