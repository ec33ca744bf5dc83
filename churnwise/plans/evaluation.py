"""Model-performance queries: logged predictions scored against delayed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators import segments
from churnwise.sources.tables import read_table

# Accuracy windows on scored_at: [start, end).
REFERENCE_WINDOW = ("2024-04-01 00:00:00", "2024-05-01 00:00:00")
CURRENT_WINDOW = ("2024-06-01 00:00:00", "2024-07-01 00:00:00")
APPROX_AUC_MAX_ERROR = 0.002


def labelled_rows(spark: SparkSession, root: str, keep_unlabelled: bool = False) -> DataFrame:
    return ev.labelled_predictions(
        read_table(spark, root, "prediction_logs"),
        read_table(spark, root, "churn_labels"),
        keep_unlabelled=keep_unlabelled,
    )


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_metrics(labelled_rows(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc(labelled_rows(spark, root))


def approx_roc_auc(spark: SparkSession, root: str, max_error: float = APPROX_AUC_MAX_ERROR) -> DataFrame:
    """The AUC from score bins, at most ``max_error`` away from the exact one.

    Scores that share a bin count as ties. If so many do that the error could
    be larger, the result fails instead of being less exact than promised.
    """
    approx, bound = ev.binned_roc_auc(labelled_rows(spark, root))
    missed = F.raise_error(F.lit(f"score bins are too coarse for an error of {max_error}"))
    worst = F.coalesce(bound.select("error_bound").scalar(), F.lit(0.0))
    return approx.withColumn("roc_auc", F.when(worst <= max_error, F.col("roc_auc")).otherwise(missed.cast("double")))


def business_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ev.business_kpis(labelled_rows(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    return ev.scorecard(labelled_rows(spark, root))


def scorecard_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    return ev.scorecard(labelled_rows(spark, root), by=["model_name", "model_version"])


def segment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    labelled = labelled_rows(spark, root)
    customers = read_table(spark, root, "customers")
    long = segments.attach_segments(labelled, customers, segments.SEGMENT_COLUMNS)
    return ev.scorecard(long, by=["segment_column", "segment_value"])


def delayed_label_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return ev.delayed_label_accuracy(labelled_rows(spark, root, keep_unlabelled=True))


def accuracy_degradation(spark: SparkSession, root: str) -> DataFrame:
    return ev.accuracy_degradation(labelled_rows(spark, root), REFERENCE_WINDOW, CURRENT_WINDOW)


def threshold_predictions(spark: SparkSession, root: str) -> DataFrame:
    snapshots = read_table(spark, root, "scored_snapshots")
    p = F.col("churn_probability")
    return snapshots.select(
        "snapshot_date",
        "customer_id",
        "churn_probability",
        F.when(p.isNotNull(), (p >= F.lit(ev.THRESHOLD)).cast("int")).alias("churn_prediction"),
    )


# ---------------------------------------------------------------------------
# The same results in SQL.

_LABELLED_SQL = """
WITH preds AS (
    SELECT DISTINCT * FROM prediction_logs WHERE churn_probability IS NOT NULL),
lab AS (
    SELECT customer_id, label_observed_at, max(churned) AS churned
    FROM churn_labels GROUP BY customer_id, label_observed_at),
ranked AS (
    SELECT p.*, l.churned, l.label_observed_at,
        row_number() OVER (
            PARTITION BY p.request_id, p.customer_id, p.churn_probability, p.model_name,
                p.model_version, p.scored_at
            ORDER BY l.label_observed_at) AS rn
    FROM preds p
    LEFT JOIN lab l ON p.customer_id = l.customer_id AND l.label_observed_at >= p.scored_at),
matched AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
labelled AS (SELECT * FROM matched WHERE churned IS NOT NULL)
"""


def _confusion_sql(source: str, group: str = "") -> str:
    select_group = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return f"""
    SELECT {select_group}count(*) AS rows,
        count(*) FILTER (WHERE churn_probability >= 0.5 AND churned = 1) AS tp,
        count(*) FILTER (WHERE churn_probability >= 0.5 AND churned = 0) AS fp,
        count(*) FILTER (WHERE churn_probability < 0.5 AND churned = 1) AS fn,
        count(*) FILTER (WHERE churn_probability < 0.5 AND churned = 0) AS tn
    FROM {source} {group_by}"""


def _auc_sql(source: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return f"""
    SELECT {g}CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (nb + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS roc_auc
    FROM (
        SELECT *, coalesce(sum(neg) OVER ({part} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM (
            SELECT {g}churn_probability AS s,
                count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg
            FROM {source} GROUP BY {g}churn_probability))
    {group_by}"""


_METRICS_SQL = """
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1"""

_KPIS_SQL = """
    CAST(tp + fp AS DOUBLE) AS customers_flagged_for_retention,
    CAST(tp AS DOUBLE) AS true_churners_captured,
    CAST(fp AS DOUBLE) AS false_positive_outreach,
    CAST(fn AS DOUBLE) AS missed_churners,
    CAST(tp + fp AS DOUBLE) * 25.0 AS estimated_retention_spend"""

CLASSIFICATION_METRICS_SQL = (
    _LABELLED_SQL + f", c AS ({_confusion_sql('labelled')})\nSELECT tp, fp, fn, tn, {_METRICS_SQL} FROM c"
)
ROC_AUC_SQL = _LABELLED_SQL + _auc_sql("labelled")
BUSINESS_KPIS_SQL = _LABELLED_SQL + f", c AS ({_confusion_sql('labelled')})\nSELECT {_KPIS_SQL} FROM c"


def _scorecard_sql(source: str, group: str = "") -> str:
    if group:
        cols = [c.strip() for c in group.split(",")]
        on = " AND ".join(f"c.{c} IS NOT DISTINCT FROM a.{c}" for c in cols)
        select_group = ", ".join(f"c.{c}" for c in cols) + ", "
        join = f"LEFT JOIN a ON {on}"
    else:
        select_group = ""
        join = "CROSS JOIN a"
    return f""", c AS ({_confusion_sql(source, group)}),
a AS ({_auc_sql(source, group)}),
m AS (
    SELECT {select_group}c.rows, c.tp, c.fp, c.fn, c.tn, a.roc_auc FROM c {join})
SELECT {group + ', ' if group else ''}rows,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    roc_auc,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
    {_KPIS_SQL}
FROM m"""


SCORECARD_SQL = _LABELLED_SQL + _scorecard_sql("labelled")
SCORECARD_BY_MODEL_VERSION_SQL = _LABELLED_SQL + _scorecard_sql("labelled", "model_name, model_version")

SEGMENT_SCORECARD_SQL = (
    _LABELLED_SQL
    + """,
seg_long AS (
    SELECT customer_id, 'plan_type' AS segment_column, plan_type AS v FROM customers
    UNION ALL SELECT customer_id, 'region', region FROM customers
    UNION ALL SELECT customer_id, 'company_size', company_size FROM customers),
seg_counts AS (
    SELECT customer_id, segment_column, v, count(*) AS n
    FROM seg_long WHERE customer_id IS NOT NULL AND v IS NOT NULL
    GROUP BY customer_id, segment_column, v),
seg AS (
    SELECT customer_id, segment_column, v FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, segment_column ORDER BY n DESC, v ASC) AS rn
        FROM seg_counts) WHERE rn = 1),
cols AS (SELECT * FROM (VALUES ('plan_type'), ('region'), ('company_size')) t(segment_column)),
seg_rows AS (
    SELECT l.*, cols.segment_column, coalesce(seg.v, 'unknown') AS segment_value
    FROM labelled l CROSS JOIN cols
    LEFT JOIN seg ON seg.customer_id = l.customer_id AND seg.segment_column = cols.segment_column)"""
    + _scorecard_sql("seg_rows", "segment_column, segment_value")
)

DELAYED_LABEL_ACCURACY_SQL = (
    _LABELLED_SQL
    + """
SELECT CAST(scored_at AS DATE) AS scored_date,
    count(*) AS predictions,
    count(churned) AS labelled,
    count(churned) / count(*) AS label_coverage,
    avg(CASE WHEN churned IS NULL THEN NULL
             WHEN CAST(churn_probability >= 0.5 AS INTEGER) = churned THEN 1.0 ELSE 0.0 END) AS accuracy
FROM matched
GROUP BY CAST(scored_at AS DATE)
"""
)

ACCURACY_DEGRADATION_SQL = (
    _LABELLED_SQL
    + """,
w AS (
    SELECT model_name,
        CASE WHEN scored_at >= TIMESTAMP '2024-04-01' AND scored_at < TIMESTAMP '2024-05-01' THEN 'r'
             WHEN scored_at >= TIMESTAMP '2024-06-01' AND scored_at < TIMESTAMP '2024-07-01' THEN 'c' END AS win,
        CASE WHEN CAST(churn_probability >= 0.5 AS INTEGER) = churned THEN 1.0 ELSE 0.0 END AS ok
    FROM labelled),
acc AS (
    SELECT 'all' AS model_name,
        avg(ok) FILTER (WHERE win = 'r') AS reference_accuracy,
        avg(ok) FILTER (WHERE win = 'c') AS current_accuracy
    FROM w WHERE win IS NOT NULL
    UNION ALL
    SELECT model_name, avg(ok) FILTER (WHERE win = 'r'), avg(ok) FILTER (WHERE win = 'c')
    FROM w WHERE win IS NOT NULL GROUP BY model_name)
SELECT model_name, reference_accuracy, current_accuracy,
    reference_accuracy - current_accuracy AS absolute_drop,
    reference_accuracy - current_accuracy >= 0.05 AS degraded
FROM acc
"""
)

THRESHOLD_PREDICTIONS_SQL = """
SELECT snapshot_date, customer_id, churn_probability,
    CAST(churn_probability >= 0.5 AS INTEGER) AS churn_prediction
FROM scored_snapshots
"""
