"""The retention campaign's contact list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import campaign
from churnwise.session import checkpoint_root
from churnwise.sources.tables import read_table


def retention_campaign_list(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return campaign.retention_campaign_list(read_table(spark, root, "scored_snapshots"), read_table(spark, root, "churn_labels"))


# The same result in SQL.
RETENTION_CAMPAIGN_LIST_SQL = """
WITH latest AS (SELECT DISTINCT * FROM scored_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM scored_snapshots)),
known AS (
    SELECT customer_id, churned, row_number() OVER (PARTITION BY customer_id ORDER BY label_observed_at DESC, churned DESC) AS place
    FROM churn_labels WHERE CAST(label_observed_at AS DATE) <= (SELECT max(snapshot_date) FROM scored_snapshots)),
listed AS (
    SELECT customer_id, plan_type, churn_probability, monthly_recurring_revenue,
        CASE WHEN isfinite(monthly_recurring_revenue) THEN churn_probability * monthly_recurring_revenue END AS revenue_at_risk
    FROM latest WHERE churn_probability >= 0.5 AND isfinite(churn_probability)
        AND customer_id NOT IN (SELECT customer_id FROM known WHERE place = 1 AND churned = 1 AND customer_id IS NOT NULL))
SELECT row_number() OVER (ORDER BY revenue_at_risk DESC NULLS LAST, customer_id) AS priority, * FROM listed
"""
