"""Model-selection queries over the runs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import champion
from churnwise.sources.tables import read_table


def select_champion(spark: SparkSession, root: str) -> DataFrame:
    return champion.select_champion(read_table(spark, root, "model_runs"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return champion.leaderboard(read_table(spark, root, "model_runs"))


# ---------------------------------------------------------------------------
# The same results in SQL.

SELECT_CHAMPION_SQL = """
WITH r AS (
    SELECT *, metrics['roc_auc'] AS m,
        metrics['roc_auc'] IS NOT NULL AND (isfinite(metrics['roc_auc']) OR isinf(metrics['roc_auc'])) AS usable
    FROM model_runs),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment_id ORDER BY usable DESC, m DESC, candidate_order ASC, run_id ASC) AS rn
    FROM r)
SELECT experiment_id,
    CASE WHEN usable THEN run_id END AS run_id,
    CASE WHEN usable THEN model_name END AS model_name,
    CASE WHEN usable THEN m END AS roc_auc,
    coalesce(usable AND m >= 0.78, false) AS passed_gate
FROM ranked WHERE rn = 1
"""

_METRIC_NAMES = (
    "roc_auc", "accuracy", "precision", "recall", "f1", "customers_flagged_for_retention",
    "true_churners_captured", "false_positive_outreach", "missed_churners", "estimated_retention_spend",
)

MODEL_LEADERBOARD_SQL = f"""
WITH r AS (
    SELECT *, metrics['roc_auc'] IS NOT NULL AND (isfinite(metrics['roc_auc']) OR isinf(metrics['roc_auc'])) AS usable FROM model_runs)
SELECT experiment_id,
    CAST(row_number() OVER (
        PARTITION BY experiment_id
        ORDER BY usable DESC, CASE WHEN usable THEN metrics['roc_auc'] END DESC NULLS LAST,
            candidate_order ASC, run_id ASC) AS INTEGER) AS rank,
    run_id, model_name,
    {", ".join(f"metrics['{m}'] AS {m}" for m in _METRIC_NAMES)}
FROM r
"""
