"""Classification metrics, exact and binned ROC AUC, business KPIs and scorecards.

Every metric is an aggregate over a scored, labelled DataFrame, optionally
per ``by`` group. A prediction is 1 when the score is at least the threshold
(so exactly 0.5 flags). Zero denominators give 0; AUC is NULL when a class
is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import ratio_or_zero
from churnwise.operators.asof import next_at_or_after
from churnwise.operators.ranking import order_bucket, sum_before

THRESHOLD = 0.5
OFFER_COST = 25.0

MODEL_METRICS = ("precision", "recall", "f1", "roc_auc", "accuracy")
BUSINESS_KPIS = (
    "customers_flagged_for_retention",
    "true_churners_captured",
    "false_positive_outreach",
    "missed_churners",
    "estimated_retention_spend",
)
SCORECARD_COLUMNS = ("rows", *MODEL_METRICS, *BUSINESS_KPIS)

def labelled_predictions(
    logs: DataFrame,
    labels: DataFrame,
    *,
    max_delay: str | None = None,
    keep_unlabelled: bool = False,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Logged predictions joined to the earliest label observed at or after scoring.

    Exact repeated log rows count once and NULL scores are dropped. On a
    label time tie the larger label wins. Adds ``churned`` and
    ``label_observed_at``; unlabelled rows are dropped unless
    ``keep_unlabelled``.
    """
    preds = logs.where(F.col("churn_probability").isNotNull())
    matched = next_at_or_after(
        preds,
        labels,
        "customer_id",
        "scored_at",
        "label_observed_at",
        "churned",
        bucket_unit=bucket_unit,
        max_delay=max_delay,
        matched_value="churned",
        matched_time="label_observed_at",
        distinct=True,
    )
    return matched if keep_unlabelled else matched.where(F.col("churned").isNotNull())


def confusion(
    df: DataFrame,
    label: str = "churned",
    score: str = "churn_probability",
    threshold: float = THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """tp, fp, fn, tn and row counts per group, in one partial aggregate."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label) == 1
    n = F.col(label) == 0
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & n).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & n).alias("tn"),
    )


def _metric_columns() -> dict:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        "precision": ratio_or_zero(tp, tp + fp).alias("precision"),
        "recall": ratio_or_zero(tp, tp + fn).alias("recall"),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    }


def _kpi_columns(cost: float) -> dict:
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return {
        "customers_flagged_for_retention": (tp + fp).alias("customers_flagged_for_retention"),
        "true_churners_captured": tp.alias("true_churners_captured"),
        "false_positive_outreach": fp.alias("false_positive_outreach"),
        "missed_churners": fn.alias("missed_churners"),
        "estimated_retention_spend": ((tp + fp) * F.lit(float(cost))).alias("estimated_retention_spend"),
    }


def classification_metrics(
    df: DataFrame, label: str = "churned", score: str = "churn_probability", threshold: float = THRESHOLD
) -> DataFrame:
    """One row: confusion counts with accuracy, precision, recall and F1 of class 1."""
    m = _metric_columns()
    return confusion(df, label, score, threshold).select(
        "tp", "fp", "fn", "tn", m["accuracy"], m["precision"], m["recall"], m["f1"]
    )


def business_kpis(
    df: DataFrame,
    label: str = "churned",
    score: str = "churn_probability",
    threshold: float = THRESHOLD,
    cost: float = OFFER_COST,
) -> DataFrame:
    """One row of retention-campaign figures, all doubles."""
    return confusion(df, label, score, threshold).select(*_kpi_columns(cost).values())


def _per_score(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """One row per group and distinct score: positives, negatives and all rows.

    Every metric derives from this partial aggregate, so the scored rows are
    read once. Negatives strictly below each score come from a bucketed
    running sum (``ranking.sum_before``), so no window spans a whole group.
    """
    s = F.col(score)
    per = df.groupBy(*by, s.alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    scored = per.where(F.col("_s").isNotNull()).withColumn("_bucket", order_bucket("_s"))
    ranked = sum_before(scored, list(by), "_bucket", [F.col("_s")], ["_neg"])
    unscored = per.where(F.col("_s").isNull()).select(
        *ranked.columns[: len(by)], "_s", "_n", "_pos", "_neg",
        F.lit(None).cast("long").alias("_bucket"), F.lit(0).cast("long").alias("_neg_before"),
    )
    return ranked.unionByName(unscored)


def _auc_column() -> Column:
    pairs = F.sum(
        F.when(F.col("_s").isNotNull(), F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0))
    )
    pos = F.sum(F.when(F.col("_s").isNotNull(), F.col("_pos")))
    neg = F.sum(F.when(F.col("_s").isNotNull(), F.col("_neg")))
    return F.when((pos > 0) & (neg > 0), pairs / (pos.cast("double") * neg.cast("double")))


def roc_auc(
    df: DataFrame, label: str = "churned", score: str = "churn_probability", by: Sequence[str] = ()
) -> DataFrame:
    """Exact ROC AUC per group: positives, negatives and the tie-aware pair share.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2),
    divided by P * N; NULL when a class is absent. Rows without a score or
    label take no part.
    """
    groups = list(by)
    data = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per = _per_score(data, label, score, groups)
    return per.groupBy(*groups).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
        _auc_column().alias("roc_auc"),
    )


def binned_roc_auc(
    df: DataFrame,
    label: str = "churned",
    score: str = "churn_probability",
    resolution: int = 1 << 17,
) -> tuple[DataFrame, DataFrame]:
    """ROC AUC from order-preserving score bins; scores sharing a bin count as ties.

    There are at most ``2 * resolution`` bins whatever the data, so the
    running sum over bins is small. Returns the one-row result and a one-row
    table with ``error_bound`` = sum over bins of pos * neg / (2 P N), the
    largest possible distance from the exact AUC.
    """
    data = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_bin = data.groupBy(order_bucket(score, resolution).alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    summed = per_bin.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(before), F.lit(0))).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_pairs"),
        F.sum(F.col("_pos").cast("double") * F.col("_neg")).alias("_tied"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    valid = (F.col("positives") > 0) & (F.col("negatives") > 0)
    result = summed.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when(valid, F.col("_pairs") / pn).alias("roc_auc"),
    )
    bound = summed.select(F.when(valid, F.col("_tied") / (2.0 * pn)).alias("error_bound"))
    return result, bound


def scorecard(
    df: DataFrame,
    label: str = "churned",
    score: str = "churn_probability",
    threshold: float = THRESHOLD,
    cost: float = OFFER_COST,
    by: Sequence[str] = (),
) -> DataFrame:
    """The ten dashboard metrics (and the row count) per group, from one per-score aggregate."""
    groups = list(by)
    per = _per_score(df, label, score, groups)
    flagged = F.col("_s") >= F.lit(float(threshold))
    below = F.col("_s") < F.lit(float(threshold))
    counts = per.groupBy(*groups).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(flagged, F.col("_pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(flagged, F.col("_neg"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(below, F.col("_pos"))), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when(below, F.col("_neg"))), F.lit(0)).alias("tn"),
        _auc_column().alias("roc_auc"),
    )
    m = _metric_columns()
    return counts.select(
        *groups,
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        *[F.col("roc_auc") if name == "roc_auc" else m[name] for name in MODEL_METRICS],
        *_kpi_columns(cost).values(),
    )


def correct(label: str = "churned", score: str = "churn_probability", threshold: float = THRESHOLD):
    """1.0 when the thresholded prediction equals the label, else 0.0."""
    return ((F.col(score) >= F.lit(float(threshold))).cast("int") == F.col(label)).cast("double")


def delayed_label_accuracy(matched: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per scoring date: predictions, how many have a label yet, coverage and accuracy on those."""
    labelled = F.col("churned").isNotNull()
    return matched.groupBy(F.to_date("scored_at").alias("scored_date")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(labelled).alias("labelled"),
        F.avg(F.when(labelled, correct(threshold=threshold))).alias("accuracy"),
    ).select(
        "scored_date",
        "predictions",
        "labelled",
        (F.col("labelled") / F.col("predictions")).cast("double").alias("label_coverage"),
        "accuracy",
    )


def accuracy_degradation(
    labelled: DataFrame,
    reference_window: tuple[str, str],
    current_window: tuple[str, str],
    threshold: float = 0.05,
    by: str = "model_name",
    all_label: str = "all",
) -> DataFrame:
    """Accuracy in a reference and a current scoring window, overall and per ``by`` value.

    Windows are [start, end) on ``scored_at``. ``absolute_drop`` is reference
    minus current (signed); ``degraded`` compares it with the threshold as
    doubles and is NULL when either accuracy is missing.
    """
    t = F.col("scored_at")

    def within(w):
        return (t >= F.lit(w[0]).cast("timestamp_ntz")) & (t < F.lit(w[1]).cast("timestamp_ntz"))

    windowed = labelled.select(
        F.col(by).alias("_group"),
        F.when(within(reference_window), F.lit("r")).when(within(current_window), F.lit("c")).alias("_w"),
        correct().alias("_ok"),
    ).where(F.col("_w").isNotNull())
    aggs = [
        F.avg(F.when(F.col("_w") == "r", F.col("_ok"))).alias("reference_accuracy"),
        F.avg(F.when(F.col("_w") == "c", F.col("_ok"))).alias("current_accuracy"),
    ]
    per_group = windowed.groupBy(F.col("_group").alias(by)).agg(*aggs)
    overall = windowed.agg(*aggs).select(F.lit(all_label).alias(by), "reference_accuracy", "current_accuracy")
    both = overall.unionByName(per_group)
    drop = F.col("reference_accuracy") - F.col("current_accuracy")
    return both.select(
        by,
        "reference_accuracy",
        "current_accuracy",
        drop.alias("absolute_drop"),
        (drop >= F.lit(float(threshold))).alias("degraded"),
    )
