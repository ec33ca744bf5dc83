"""After an alert: what a drop in accuracy comes from, and when other thresholds would have fired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import date_lit, timestamp_ntz
from churnwise.operators import drift as drift_ops
from churnwise.operators import monitoring, segments
from churnwise.operators.evaluation import correct
from churnwise.plans import drift
from churnwise.plans.evaluation import _LABELLED_SQL, CURRENT_WINDOW, REFERENCE_WINDOW, labelled_rows
from churnwise.schemas import NUMERIC_FEATURES
from churnwise.session import work_dir
from churnwise.sources.tables import read_table

STRICTNESSES = (1, 2, 4)
ACCURACY_DROP = 0.05


def accuracy_by_segment(rows: DataFrame) -> DataFrame:
    """Label coverage, accuracy and share of the accuracy drop of every segment.

    ``rows`` has ``segment_column``, ``segment_value``, ``current`` (false in the
    reference window) and ``ok``, null without a label. A segment's drop has
    two parts: it performs worse (``performance_effect``), or rows moved to or
    from it (``mix_effect``). Over a segment column they add up to the whole drop.
    """
    sides = {"reference": ~F.col("current"), "current": F.col("current")}
    counts = rows.groupBy("segment_column", "segment_value").agg(
        *[F.count_if(side).alias(f"{name}_rows") for name, side in sides.items()],
        *[F.count(F.when(side, F.col("ok"))).alias(f"{name}_labelled") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("ok"))).alias(f"{name}_right") for name, side in sides.items()],
    )
    column = Window.partitionBy("segment_column")

    def rate(part, whole):
        return F.try_divide(F.col(part), F.col(whole))

    r, c = rate("reference_right", "reference_labelled"), rate("current_right", "current_labelled")
    v, w = (F.try_divide(F.col(f"{name}_labelled"), F.sum(f"{name}_labelled").over(column)) for name in sides)
    overall = F.try_divide(F.sum("reference_right").over(column), F.sum("reference_labelled").over(column))
    known = F.coalesce(r, overall)
    return counts.select(
        "segment_column",
        "segment_value",
        rate("reference_labelled", "reference_rows").alias("reference_coverage"),
        rate("current_labelled", "current_rows").alias("current_coverage"),
        r.alias("reference_accuracy"),
        c.alias("current_accuracy"),
        F.when(v.isNotNull() & w.isNotNull(), F.when(w == 0, 0.0).otherwise(w * (known - c))).alias("performance_effect"),
        ((v - w) * (known - overall)).alias("mix_effect"),
    )


def accuracy_incident_job(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Each segment's part in the accuracy drop; written to ``report`` with the feature drift and the retraining decision."""
    folder = report or work_dir(spark, "accuracy-incident")
    t = F.col("scored_at")
    reference, current = ((t >= timestamp_ntz(start)) & (t < timestamp_ntz(end)) for start, end in (REFERENCE_WINDOW, CURRENT_WINDOW))
    rows = labelled_rows(spark, root, keep_unlabelled=True).where(reference | current)
    rows = rows.select("customer_id", current.alias("current"), F.when(F.col("churned").isNotNull(), correct()).alias("ok"))
    accuracy_by_segment(segments.attach_segments(rows, read_table(spark, root, "customers"))).write.parquet(f"{folder}/segments")
    drift.feature_drift(spark, root).write.parquet(f"{folder}/feature_drift")
    drift.retraining_decision(spark, root).write.parquet(f"{folder}/retraining_decision")
    return spark.read.parquet(f"{folder}/segments")


def retraining_replay_job(spark: SparkSession, root: str, strictnesses: Sequence[int] = STRICTNESSES) -> DataFrame:
    """What the retraining policy would have decided at each snapshot, with its thresholds divided by each strictness.

    After a retraining, its snapshot becomes the baseline. Drift is measured
    once for each baseline that occurs, against all later snapshots.
    """
    snapshots = read_table(spark, root, "scored_snapshots")
    scores = {row[0]: row for row in snapshots.groupBy("snapshot_date").agg(F.avg("churn_probability").alias("mean"), F.count("*").alias("rows")).collect()}
    dates = sorted(scores)
    if len(dates) < 2:
        return spark.createDataFrame([], _REPLAY)
    day, ok = F.to_date("label_observed_at"), correct()
    within = [(day >= F.trunc(date_lit(date), "month")) & (day <= date_lit(date)) for date in dates]
    accuracy = dict(zip(dates, labelled_rows(spark, root).agg(*[F.avg(F.when(own, ok)) for own in within]).first(), strict=True))
    drifts: dict = {}

    def drift_from(baseline):
        if baseline not in drifts:
            found = drift_ops.drift_over_time(snapshots, NUMERIC_FEATURES, "snapshot_date", baseline).orderBy("ordinal")
            drifts[baseline] = found.select("snapshot_date", "feature", "psi").collect()
        return drifts[baseline]

    def fires(value, threshold):
        return value is not None and value >= threshold

    rows = []
    for strictness in strictnesses:
        baseline = dates[0]
        for date in dates[1:]:
            drifted = [row.feature for row in drift_from(baseline) if row.snapshot_date == date and fires(row.psi, drift_ops.PSI_THRESHOLD / strictness)]
            means, rates = (scores[baseline].mean, scores[date].mean), (accuracy[baseline], accuracy[date])
            shifted = None not in means and fires(abs(means[1] - means[0]), drift.SHIFT_THRESHOLD / strictness)
            degraded = None not in rates and fires(rates[0] - rates[1], ACCURACY_DROP / strictness)
            signals = (F.array(*map(F.lit, drifted)).cast("array<string>"), F.lit(degraded), F.lit(shifted), F.lit(scores[date].rows >= monitoring.MIN_RECORDS))
            decision = spark.range(1).select(monitoring.decide(*signals).alias("x")).first().x
            rows.append((strictness, date, baseline, decision.should_retrain, decision.reasons))
            baseline = date if decision.should_retrain else baseline
    return spark.createDataFrame(rows, _REPLAY)


_REPLAY = "strictness int, snapshot_date date, baseline_date date, should_retrain boolean, reasons array<string>"

# ---------------------------------------------------------------------------
# The same result in SQL.

ACCURACY_INCIDENT_JOB_SQL = (
    _LABELLED_SQL
    + """,
seg_long AS (
    SELECT customer_id, 'plan_type' AS segment_column, plan_type AS v FROM customers
    UNION ALL SELECT customer_id, 'region', region FROM customers
    UNION ALL SELECT customer_id, 'company_size', company_size FROM customers),
seg AS (
    SELECT customer_id, segment_column, v FROM seg_long WHERE customer_id IS NOT NULL AND v IS NOT NULL
    GROUP BY customer_id, segment_column, v
    QUALIFY row_number() OVER (PARTITION BY customer_id, segment_column ORDER BY count(*) DESC, v) = 1),
rows AS (
    SELECT c.segment_column, coalesce(seg.v, 'unknown') AS segment_value, m.scored_at >= TIMESTAMP '2024-06-01' AS cur,
        CASE WHEN churned IS NOT NULL THEN CAST(CAST(churn_probability >= 0.5 AS INTEGER) = churned AS INTEGER) END AS ok
    FROM matched m CROSS JOIN (VALUES ('plan_type'), ('region'), ('company_size')) c(segment_column)
    LEFT JOIN seg ON seg.customer_id = m.customer_id AND seg.segment_column = c.segment_column
    WHERE (m.scored_at >= TIMESTAMP '2024-04-01' AND m.scored_at < TIMESTAMP '2024-05-01')
        OR (m.scored_at >= TIMESTAMP '2024-06-01' AND m.scored_at < TIMESTAMP '2024-07-01')),
t AS (
    SELECT segment_column, avg(ok) FILTER (WHERE NOT cur) AS R, count(ok) FILTER (WHERE NOT cur) AS nr, count(ok) FILTER (WHERE cur) AS nc
    FROM rows GROUP BY segment_column),
s AS (
    SELECT segment_column, segment_value, count(ok) FILTER (WHERE NOT cur) / nullif(count(*) FILTER (WHERE NOT cur), 0) AS cov_r,
        count(ok) FILTER (WHERE cur) / nullif(count(*) FILTER (WHERE cur), 0) AS cov_c,
        avg(ok) FILTER (WHERE NOT cur) AS acc_r, avg(ok) FILTER (WHERE cur) AS acc_c,
        count(ok) FILTER (WHERE NOT cur) AS lr, count(ok) FILTER (WHERE cur) AS lc
    FROM rows GROUP BY ALL)
SELECT segment_column, segment_value, cov_r AS reference_coverage, cov_c AS current_coverage, acc_r AS reference_accuracy, acc_c AS current_accuracy,
    CASE WHEN nr > 0 AND nc > 0 THEN coalesce(lc / nc * (coalesce(acc_r, R) - acc_c), 0) END AS performance_effect,
    CASE WHEN nr > 0 AND nc > 0 THEN (lr / nr - lc / nc) * (coalesce(acc_r, R) - R) END AS mix_effect
FROM s JOIN t USING (segment_column)
"""
)
