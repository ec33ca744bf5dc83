"""Leak-free history: features at past month starts, and models tested month by month."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation, history, modeling, store
from churnwise.plans.models import score
from churnwise.session import checkpoint_root, work_dir
from churnwise.sources.tables import read_table

MONTH_STARTS = tuple(f"2024-{month:02d}-01 00:00:00" for month in range(2, 8))
#: Store features that the monthly models read.
STORE_INPUTS = ("monthly_recurring_revenue", "days_since_signup", "support_ticket_rate", "payment_failure_rate", "mrr_per_active_day")


def feature_backfill_job(spark: SparkSession, root: str, cutoffs: Sequence[str] = MONTH_STARTS, store_root: str | None = None) -> DataFrame:
    """The feature history at ``cutoffs``, written as a new version of the offline store and read back.

    Customer rows without an id, and ids with several rows, are written to
    ``<store>/rejected`` with the reason.
    """
    target = store.FeatureStore(spark, store_root or work_dir(spark, "feature-history"))
    target.ensure_tables()
    accepted, rejected = store.split_batch(read_table(spark, root, "customers"))
    rejected.write.mode("append").parquet(f"{target.root}/rejected")
    rows = history.feature_history(accepted, read_table(spark, root, "product_events"), cutoffs)
    return target.read(target.add_offline_version(rows))


def temporal_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """For each month of first labels: the ROC AUC of a logistic model trained on all months before it."""
    checkpoint_root(spark)
    rows = history.features_before_labels(read_table(spark, root, "feature_store_writes"), read_table(spark, root, "churn_labels"))
    rows = rows.where("churned IS NOT NULL").checkpoint()
    counts = rows.groupBy("month").agg(F.count("*").alias("rows"), F.sum("churned").alias("churners")).orderBy("month").collect()
    scored, results = [], []
    trained, churners = (0, 0)
    for own in counts:
        if trained:
            results.append((own.month, trained, own.rows, own.churners))
        if 0 < churners < trained:
            preprocessor = modeling.ChurnPreprocessor(numericCols=list(STORE_INPUTS), categoricalCols=[])
            model = Pipeline(stages=[preprocessor, modeling.BalancedLogisticRegression(C=1.0)]).fit(rows.where(F.col("month") < own.month))
            scored.append(score(model, rows.where(F.col("month") == own.month)))
        trained, churners = trained + own.rows, churners + own.churners
    tested = spark.createDataFrame(results, "test_month date, train_rows bigint, test_rows bigint, test_churners bigint")
    if not scored:
        return tested.withColumn("roc_auc", F.lit(None).cast("double"))
    measured = evaluation.roc_auc(functools.reduce(DataFrame.unionByName, scored), by=["month"])
    return tested.join(measured.select(F.col("month").alias("test_month"), "roc_auc"), "test_month", "left")


# ---------------------------------------------------------------------------
# The same results in SQL.

FEATURE_BACKFILL_JOB_SQL = """
WITH cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS t),
once AS (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1),
grid AS (
    SELECT c.*, t FROM customers c JOIN once USING (customer_id), cutoffs
    WHERE signup_date IS NULL OR signup_date < CAST(t AS DATE)),
known AS (
    SELECT g.customer_id, g.t, count(e.event_id) AS total,
        count(e.event_id) FILTER (WHERE event_type = 'support_ticket') AS tickets,
        count(e.event_id) FILTER (WHERE event_type = 'payment_failed') AS failures,
        count(DISTINCT CAST(event_timestamp AS DATE)) AS days
    FROM grid g LEFT JOIN product_events e
        ON e.customer_id = g.customer_id AND e.event_timestamp < g.t AND e.loaded_at < g.t
    GROUP BY g.customer_id, g.t)
SELECT customer_id, monthly_recurring_revenue, date_diff('day', signup_date, CAST(t AS DATE)) AS days_since_signup,
    tickets / greatest(total, 1) AS support_ticket_rate, failures / greatest(total, 1) AS payment_failure_rate,
    monthly_recurring_revenue / greatest(days, 1) AS mrr_per_active_day, t AS feature_created_at
FROM grid JOIN known USING (customer_id, t)
"""
