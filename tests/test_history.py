"""Features and models of past months, against SQL, their laws and a plain minimiser."""

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators import history as ops
from churnwise.plans import history
from churnwise.sources.tables import read_table
from tests.oracle import assert_same


def test_backfill_matches_sql(spark, sf001, odd, data_root, tmp_dir):
    for root in (sf001, odd, f"{data_root}/sf0.01"):
        assert_same(history.feature_backfill_job(spark, root), root, history.FEATURE_BACKFILL_JOB_SQL)
    history.feature_backfill_job(spark, odd, store_root=tmp_dir)
    reasons = {row.reason for row in spark.read.parquet(f"{tmp_dir}/rejected").collect()}
    assert reasons == {"null key", "key repeated in batch"}


def test_later_events_and_other_cutoffs_change_nothing(spark, sf001):
    customers = read_table(spark, sf001, "customers").where("customer_id IS NOT NULL").dropDuplicates(["customer_id"])
    events = read_table(spark, sf001, "product_events")
    cutoff = "2024-04-01 00:00:00"
    whole = ops.feature_history(customers, events, history.MONTH_STARTS).where(F.col("feature_created_at") == cutoff)
    known = events.where((F.col("event_timestamp") < cutoff) & (F.col("loaded_at") < cutoff))
    alone = ops.feature_history(customers, known, [cutoff])
    assert sorted(map(str, whole.collect())) == sorted(map(str, alone.collect()))


def minimiser(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of the balanced logistic regression with C = 1, by Newton steps."""
    weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    x, penalty = np.column_stack([np.ones(len(x)), x]), np.diag([0.0] + [1.0] * x.shape[1])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        slope = x.T @ (weights * (p - y)) + penalty @ b
        b -= np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + penalty, slope)
    return b


def test_backtest_trains_on_earlier_months_only(spark, data_root):
    root = f"{data_root}/sf0.01"
    found = sorted(history.temporal_backtest_job(spark, root).collect())
    rows = ops.features_before_labels(read_table(spark, root, "feature_store_writes"), read_table(spark, root, "churn_labels")).toPandas()
    months = sorted(rows["month"].unique())
    assert [row.test_month for row in found] == months[1:] and len(months) > 3
    for row in found:
        train, test = rows[rows["month"] < row.test_month], rows[rows["month"] == row.test_month]
        assert (row.train_rows, row.test_rows, row.test_churners) == (len(train), len(test), test["churned"].sum())
        own = list(history.STORE_INPUTS)
        filled = [part[own].astype(float).fillna(train[own].astype(float).median()) for part in (train, test)]
        mean, sd = filled[0].mean(), filled[0].std(ddof=0)
        b = minimiser(((filled[0] - mean) / sd).to_numpy(), train["churned"].to_numpy())
        scores = b[0] + ((filled[1] - mean) / sd).to_numpy() @ b[1:]
        good, bad = scores[test["churned"] == 1], scores[test["churned"] == 0]
        pairs = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
        assert abs(row.roc_auc - pairs) < 2e-3


def test_backtest_without_features_is_empty(spark, sf001, tmp_dir):
    for name in ("feature_store_writes", "churn_labels"):
        read_table(spark, sf001, name).where("false").write.parquet(f"{tmp_dir}/{name}.parquet")
    assert history.temporal_backtest_job(spark, tmp_dir).collect() == []
