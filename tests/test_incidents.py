"""Reasons of single predictions and of accuracy drops, and the replayed retraining policy."""

import numpy as np
import pytest
from churnwise.plans import evaluation, incidents, models, reasons
from churnwise.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.oracle import assert_same


def test_effects_add_up_to_the_log_odds(spark, sf001):
    rows = reasons.churn_reasons(spark, sf001).toPandas()
    names = [f"{name}_effect" for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)]
    effects = rows[names].to_numpy()
    odds = np.log(rows["churn_probability"] / (1 - rows["churn_probability"]))
    assert np.ptp(odds - effects.sum(axis=1)) < 1e-9
    assert np.abs(effects.mean(axis=0)).max() < 1e-9
    best = np.array([name.removesuffix("_effect") for name in names])[effects.argmax(axis=1)]
    assert (rows["main_reason"] == best).all()
    terms = dict(models.train_logistic(spark, sf001).collect())
    inputs = np.array([row.features for row in models.preprocess(spark, sf001).collect()])
    plain = 1 / (1 + np.exp(-terms.pop("intercept") - inputs @ np.array(list(terms.values()))))
    assert np.sort(plain) == pytest.approx(np.sort(rows["churn_probability"]), abs=1e-6)


def test_segment_effects_match_sql_and_add_up(spark, sf001, odd, tmp_dir):
    for i, root in enumerate((sf001, odd)):
        found = incidents.accuracy_incident_job(spark, root, f"{tmp_dir}/{i}")
        assert_same(found, root, incidents.ACCURACY_INCIDENT_JOB_SQL, digits=6)
        drop = evaluation.accuracy_degradation(spark, root).where("model_name = 'all'").first().absolute_drop
        for row in found.groupBy("segment_column").agg({"performance_effect": "sum", "mix_effect": "sum"}).collect():
            assert row[1] + row[2] == pytest.approx(drop, abs=1e-12)
        assert spark.read.parquet(f"{tmp_dir}/{i}/feature_drift").count() == 7
