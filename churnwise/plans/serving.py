"""Serving models compared and measured by their labels: shadow models, label delay, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import is_present_number
from churnwise.operators import evaluation as ev
from churnwise.plans.evaluation import _LABELLED_SQL, _scorecard_sql, labelled_rows
from churnwise.plans.store import DAY_MICROSECONDS
from churnwise.sources.tables import read_table

MODELS = ("champion", "shadow")
BANDS = 10


def champion_shadow_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring day, the scorecards of the serving and the shadow model over the requests that both answered.

    Each labelled request gives one row for either model, so one aggregate
    measures both over the same customers.
    """
    served = read_table(spark, root, "prediction_logs").dropDuplicates(["request_id"])
    shadow = read_table(spark, root, "shadow_scores").dropDuplicates(["request_id"])
    both = served.join(shadow.select("request_id", F.col("churn_probability").alias("shadow_score")), "request_id")
    both = both.where(is_present_number("churn_probability") & is_present_number("shadow_score"))
    labelled = ev.labelled_predictions(both, read_table(spark, root, "churn_labels"))
    scores = zip(MODELS, ("churn_probability", "shadow_score"), strict=True)
    pairs = F.array(*[F.struct(F.lit(model).alias("model"), F.col(score).alias("churn_probability")) for model, score in scores])
    long = labelled.select(F.to_date("scored_at").alias("scored_date"), "churned", F.inline(pairs))
    cards = ev.scorecard(long, by=["scored_date", "model"])
    metrics = [name for name in ev.SCORECARD_COLUMNS if name != "rows"]
    own = [F.max(F.when(F.col("model") == model, F.col(name))).alias(f"{model}_{name}") for model in MODELS for name in metrics]
    return cards.groupBy("scored_date").agg(F.max("rows").alias("rows"), *own)


def label_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per model version, how many predictions got their first label within each number of days.

    ``cumulative_share`` is of all predictions of the version, those without a label included.
    """
    waited = F.expr("timestampdiff(MICROSECOND, scored_at, label_observed_at)")
    days = F.ceil(waited / DAY_MICROSECONDS).cast("int")
    counts = labelled_rows(spark, root, keep_unlabelled=True).groupBy("model_name", "model_version", days.alias("days")).agg(F.count("*").alias("labelled"))
    version = Window.partitionBy("model_name", "model_version")
    so_far = version.orderBy(F.asc_nulls_last("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("labelled").over(so_far) / F.sum("labelled").over(version)
    return counts.withColumn("cumulative_share", share).where("days IS NOT NULL")


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and tenth of the score range, the mean score and the share that churned."""
    score = F.col("churn_probability")
    band = sum((score >= F.lit(edge / BANDS)).cast("int") for edge in range(1, BANDS))
    rows = labelled_rows(spark, root).where((score >= 0.0) & (score <= 1.0))
    return rows.groupBy("model_name", "model_version", band.alias("band")).agg(
        F.count("*").alias("rows"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg((F.col("churned") == 1).cast("int")).alias("observed_rate"),
    )


# ---------------------------------------------------------------------------
# The same results in SQL.


def _side_sql(model: str, score: str) -> tuple[str, str]:
    source = f"(SELECT scored_date, churned, {score} AS churn_probability FROM pairs)"
    names = ", ".join(f"{name} AS {model}_{name}" for name in ev.SCORECARD_COLUMNS if name != "rows")
    return f"(WITH one AS (SELECT 1){_scorecard_sql(source, 'scored_date')}) AS {model}", names


_CHAMPION_SQL, _CHAMPION_NAMES = _side_sql("champion", "churn_probability")
_SHADOW_SQL, _SHADOW_NAMES = _side_sql("shadow", "shadow_score")

CHAMPION_SHADOW_LIFT_SQL = (
    _LABELLED_SQL
    + f""",
pairs AS (
    SELECT CAST(l.scored_at AS DATE) AS scored_date, l.churned, l.churn_probability, s.churn_probability AS shadow_score
    FROM labelled l JOIN (SELECT DISTINCT * FROM shadow_scores) s USING (request_id)
    WHERE isfinite(l.churn_probability) AND isfinite(s.churn_probability))
SELECT * FROM (SELECT scored_date, rows, {_CHAMPION_NAMES} FROM {_CHAMPION_SQL})
JOIN (SELECT scored_date, {_SHADOW_NAMES} FROM {_SHADOW_SQL}) USING (scored_date)
"""
)

LABEL_LATENCY_SQL = (
    _LABELLED_SQL
    + """,
days AS (
    SELECT model_name, model_version, count(*) AS n,
        CAST(ceil(epoch_us(label_observed_at - scored_at) / 86400000000) AS INTEGER) AS days
    FROM matched GROUP BY ALL)
SELECT model_name, model_version, days, n AS labelled, (
    SELECT sum(n) FILTER (WHERE e.days <= d.days) / sum(n) FROM days e
    WHERE e.model_name = d.model_name AND e.model_version = d.model_version) AS cumulative_share
FROM days d WHERE days IS NOT NULL
"""
)

SCORE_CALIBRATION_SQL = (
    _LABELLED_SQL
    + """,
bands AS (SELECT b, b / 10 AS low, CASE b WHEN 9 THEN 1.1 ELSE (b + 1) / 10 END AS high FROM range(10) t(b))
SELECT model_name, model_version, CAST(b AS INTEGER) AS band, count(*) AS rows,
    avg(churn_probability) AS mean_probability, avg(churned) AS observed_rate
FROM labelled JOIN bands ON churn_probability >= low AND churn_probability < high AND churn_probability <= 1
GROUP BY model_name, model_version, b
"""
)
