"""Customer records: sorted by quality, followed over time, and their subscriptions' survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import date_lit
from churnwise.operators import landed, quality, segments
from churnwise.plans.features import AS_OF
from churnwise.plans.raw_zone import _LINES_SQL
from churnwise.session import work_dir
from churnwise.sources.tables import read_table, replace_table


def customer_quarantine_job(spark: SparkSession, root: str, clean: str = "clean_customers", quarantine: str | None = None) -> DataFrame:
    """Every distinct customer row with the checks that it fails.

    Rows that fail none become the table ``clean``, which then has to pass the
    enforced quality gate. The others go to the folder ``quarantine``.
    """
    folder = quarantine or work_dir(spark, "customer-quarantine")
    quality.row_failures(read_table(spark, root, "customers")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    passed = F.size("failed_checks") == 0
    judged.where(~passed).write.parquet(f"{folder}/failed")
    quality.enforce(quality.customer_suite(replace_table(judged.where(passed).drop("failed_checks"), clean)))
    return judged


def customer_history_job(spark: SparkSession, root: str, table: str = "customer_history", quarantine: str | None = None) -> DataFrame:
    """The periods of every customer's record over all landed loads; they replace ``table``."""
    records = landed.read_records(landed.first_loads(landed.distinct_lines(read_table(spark, root, "raw_landings"))))
    records = records.where("source_name = 'customers'")
    invalid = records.where(F.col("record").isNull()).select("source_file", "line_number", "raw")
    invalid.write.parquet(quarantine or work_dir(spark, "rejected-lines"))
    return replace_table(landed.record_periods(records, "customers"), table)


def subscription_survival(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Kaplan-Meier survival of subscriptions by billing interval and by the customer's plan."""
    rows, today = read_table(spark, root, "subscriptions").distinct(), date_lit(as_of)
    ended = F.coalesce(F.col("subscription_end") < today, F.lit(False))
    lasted = rows.select("customer_id", "billing_interval", ended.alias("ended"), F.datediff(F.when(ended, F.col("subscription_end")).otherwise(today), "subscription_start").alias("days"))
    plans = segments.customer_segments(read_table(spark, root, "customers"), ["plan_type"])
    groups = F.array(*[F.struct(F.lit(name).alias("segment_column"), F.coalesce(name, F.lit(segments.UNKNOWN)).alias("segment_value")) for name in ("billing_interval", "plan_type")])
    long = lasted.where("days >= 0").join(plans, "customer_id", "left").select(F.inline(groups), "days", "ended")
    counts = long.groupBy("segment_column", "segment_value", "days").agg(F.count("*").alias("leave"), F.count_if("ended").alias("ended"))
    segment = Window.partitionBy("segment_column", "segment_value")
    at_risk = counts.withColumn("at_risk", F.sum("leave").over(segment.orderBy(F.desc("days"))))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(segment.orderBy("days"))
    return at_risk.where("ended > 0").select("segment_column", "segment_value", "days", "at_risk", "ended", survival.alias("survival"))


# ---------------------------------------------------------------------------
# The same results in SQL.

CUSTOMER_QUARANTINE_JOB_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AND customer_id IS NOT NULL AS repeated,
        NOT (isfinite(monthly_recurring_revenue) OR isinf(monthly_recurring_revenue)) AS not_a_number
    FROM c)
SELECT * EXCLUDE (repeated, not_a_number), list_filter([
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN signup_date IS NULL THEN 'not_null:signup_date' END,
    CASE WHEN plan_type IS NULL THEN 'not_null:plan_type' END,
    CASE WHEN monthly_recurring_revenue IS NULL OR not_a_number THEN 'not_null:monthly_recurring_revenue' END,
    CASE WHEN repeated THEN 'unique_key:customer_id' END,
    CASE WHEN plan_type NOT IN ('basic', 'pro', 'enterprise') THEN 'accepted_values:plan_type' END,
    CASE WHEN monthly_recurring_revenue < 0 AND NOT not_a_number THEN 'numeric_range:monthly_recurring_revenue' END
], lambda x: x IS NOT NULL) AS failed_checks
FROM marked
"""

_FIELDS = [field for field in landed.SOURCES["customers"][0] if field.name != "customer_id"]
_TYPED_SQL = ", ".join(
    f"TRY_CAST(nullif(json_extract_string(raw, '$.{field.name}'), '') AS {field.dataType.simpleString().replace('string', 'VARCHAR')}) AS {field.name}"
    for field in _FIELDS
)
_SAME_SQL = " AND ".join(f"{field.name} IS NOT DISTINCT FROM lag({field.name}) OVER w" for field in _FIELDS)

CUSTOMER_HISTORY_JOB_SQL = f"""
WITH {_LINES_SQL},
records AS (
    SELECT key AS customer_id, loaded_at AS valid_from, {_TYPED_SQL} FROM read r
    WHERE source_name = 'customers' AND ok AND key IS NOT NULL
        AND loaded_at = (SELECT min(loaded_at) FROM lines l WHERE l.source_file = r.source_file)
    QUALIFY row_number() OVER (PARTITION BY key, loaded_at ORDER BY source_file DESC, line_number DESC) = 1),
changes AS (
    SELECT *, row_number() OVER w > 1 AND {_SAME_SQL} AS same FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    {", ".join(field.name for field in _FIELDS)}
FROM changes WHERE NOT same
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH plans AS (
    SELECT customer_id, plan_type FROM customers WHERE customer_id IS NOT NULL AND plan_type IS NOT NULL
    GROUP BY customer_id, plan_type QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, plan_type) = 1),
s AS (
    SELECT *, coalesce(subscription_end < DATE '2024-07-01', false) AS done,
        CASE WHEN subscription_end < DATE '2024-07-01' THEN subscription_end ELSE DATE '2024-07-01' END - subscription_start AS days
    FROM (SELECT DISTINCT * FROM subscriptions)),
long AS (
    SELECT 'billing_interval' AS segment_column, coalesce(billing_interval, 'unknown') AS segment_value, days, done FROM s WHERE days >= 0
    UNION ALL
    SELECT 'plan_type', coalesce(plan_type, 'unknown'), days, done FROM s LEFT JOIN plans USING (customer_id) WHERE days >= 0),
steps AS (
    SELECT segment_column, segment_value, CAST(days AS INTEGER) AS days, count(*) FILTER (WHERE done) AS ended, (
        SELECT count(*) FROM long o WHERE o.segment_column = l.segment_column AND o.segment_value = l.segment_value AND o.days >= l.days) AS at_risk
    FROM long l GROUP BY ALL HAVING count(*) FILTER (WHERE done) > 0)
SELECT segment_column, segment_value, days, at_risk, ended, (
    SELECT product(1 - b.ended / b.at_risk) FROM steps b
    WHERE b.segment_column = a.segment_column AND b.segment_value = a.segment_value AND b.days <= a.days) AS survival
FROM steps a
"""
