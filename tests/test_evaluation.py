import datetime as dt
import itertools
import random

import pytest

from churnwise.operators import evaluation as ev
from churnwise.operators.asof import next_at_or_after
from churnwise.plans import evaluation as plans
from tests.oracle import assert_same

CASES = [
    ("classification_metrics", plans.classification_metrics, plans.CLASSIFICATION_METRICS_SQL),
    ("roc_auc", plans.roc_auc, plans.ROC_AUC_SQL),
    ("business_kpis", plans.business_kpis, plans.BUSINESS_KPIS_SQL),
    ("scorecard", plans.scorecard, plans.SCORECARD_SQL),
    ("scorecard_by_model_version", plans.scorecard_by_model_version, plans.SCORECARD_BY_MODEL_VERSION_SQL),
    ("segment_scorecard", plans.segment_scorecard, plans.SEGMENT_SCORECARD_SQL),
    ("delayed_label_accuracy", plans.delayed_label_accuracy, plans.DELAYED_LABEL_ACCURACY_SQL),
    ("accuracy_degradation", plans.accuracy_degradation, plans.ACCURACY_DEGRADATION_SQL),
    ("threshold_predictions", plans.threshold_predictions, plans.THRESHOLD_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


def test_approx_auc_within_bound(spark, odd):
    exact = plans.roc_auc(spark, odd).first()
    approx = plans.approx_roc_auc(spark, odd).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.002


def _scored(spark, rows):
    return spark.createDataFrame(rows, "churned int, churn_probability double")


def test_scorecard_hand_case(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (1, 0.3), (0, 0.1)]
    card = ev.scorecard(_scored(spark, rows)).first()
    assert card.rows == 6
    for name in ("accuracy", "precision", "recall", "f1"):
        assert card[name] == pytest.approx(2 / 3)
    assert card.roc_auc == pytest.approx(7.5 / 9)
    assert card.estimated_retention_spend == 75.0
    assert (card.true_churners_captured, card.false_positive_outreach, card.missed_churners) == (2.0, 1.0, 1.0)


def test_auc_matches_pairwise_definition(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), rnd.choice([0.1, 0.25, 0.5, 0.75, rnd.random(), -3.0, 40.0])) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    got = ev.roc_auc(_scored(spark, rows)).first()
    assert got.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)


def test_auc_null_when_a_class_is_missing(spark):
    got = ev.roc_auc(_scored(spark, [(1, 0.2), (1, 0.7)])).first()
    assert got.roc_auc is None and got.positives == 2 and got.negatives == 0


def test_metrics_on_empty_input(spark):
    got = ev.classification_metrics(_scored(spark, [])).first()
    assert (got.tp, got.accuracy, got.f1) == (0, 0.0, 0.0)


def test_next_label_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 4, 1)
    preds = [(f"r{i}", rnd.choice("abc"), base + dt.timedelta(minutes=rnd.randint(0, 6000))) for i in range(200)]
    labels = [(rnd.choice("abcd"), rnd.randint(0, 1), base + dt.timedelta(minutes=rnd.randint(0, 7000))) for _ in range(40)]
    labels += [(c, 1 - v, t) for c, v, t in labels[:5]]  # same time, other value
    labels += [("a", 1, preds[0][2])]  # exactly at scoring time
    left = spark.createDataFrame(preds, "request_id string, customer_id string, scored_at timestamp_ntz")
    right = spark.createDataFrame(labels, "customer_id string, churned int, label_observed_at timestamp_ntz")
    got = {
        r.request_id: (r.matched_value, r.matched_at)
        for r in next_at_or_after(left, right, "customer_id", "scored_at", "label_observed_at", "churned").collect()
    }
    assert len(got) == len(preds)
    for rid, cid, t in preds:
        later = [(lt, v) for c, v, lt in labels if c == cid and lt >= t]
        if not later:
            assert got[rid] == (None, None)
            continue
        first = min(lt for lt, _ in later)
        value = max(v for lt, v in later if lt == first)
        assert got[rid] == (value, first)
