import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline

from churnwise.operators import modeling
from churnwise.plans import models
from tests.oracle import assert_same

CASES = [
    ("impute_median", models.impute_median, models.IMPUTE_MEDIAN_SQL),
    ("impute_mode", models.impute_mode, models.IMPUTE_MODE_SQL),
    ("class_weights", models.class_weights, models.CLASS_WEIGHTS_SQL),
    ("standardize", models.standardize, models.STANDARDIZE_SQL),
    ("one_hot", models.one_hot, models.ONE_HOT_SQL),
    ("preprocess", models.preprocess, models.PREPROCESS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql, digits=8)
    assert_same(query(spark, odd), odd, sql, digits=8)


def test_approx_median_within_rank_error(spark, odd):
    exact = {r.feature: r.fill_value for r in models.impute_median(spark, odd).collect()}
    approx = {r.feature: r.fill_value for r in models.approx_median_impute(spark, odd).collect()}
    frame = models.model_frame(spark, odd)
    for feature, value in approx.items():
        xs = sorted(
            float(r[0])
            for r in frame.select(feature).collect()
            if r[0] is not None and not math.isnan(float(r[0]))
        )
        m = len(xs)
        ranks = [i for i, x in enumerate(xs) if x == value]
        assert ranks, feature
        assert min(abs(i - m / 2) for i in ranks) <= 0.001 * m + 1, (feature, value, exact[feature])


def test_median_mode_and_onehot_cases(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (4.0, "b"), (10.0, "a"), (None, None)], "x double, c string"
    )
    model = modeling.ChurnPreprocessor(numericCols=["x"], categoricalCols=["c"]).fit(df)
    stats = model.fitted()
    assert stats["medians"] == [3.0]
    assert stats["modes"] == ["a"] and stats["categories"] == [["a", "b"]]
    other = spark.createDataFrame([(None, None), (5.0, "z")], "x double, c string")
    got = [r.c_onehot for r in other.select(*model.onehot_columns()).collect()]
    assert got == [[1, 0], [0, 0]]


def _newton_logistic(x, y, w, c):
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(x1.shape[1])
    penalty = np.eye(x1.shape[1]) / c
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x1 @ beta))
        grad = x1.T @ (w * (p - y)) + penalty @ beta
        hess = (x1 * (w * p * (1 - p))[:, None]).T @ x1 + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_solution(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] + rnd.normal(size=300) > 0.8).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, churned int")
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = modeling.BalancedLogisticRegression(C=1.0).fit(data)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    want = _newton_logistic(x, y, w, 1.0)
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.allclose(got, want, rtol=1e-5, atol=1e-6), (got, want)


def test_forest_scores_are_repeatable(spark, sf001):
    rows = models._prepared(spark, sf001)
    est = modeling.BalancedRandomForest(numTrees=10, maxDepth=4)
    m1 = Pipeline(stages=[est]).fit(rows)
    m2 = Pipeline(stages=[est]).fit(rows)
    p1 = [r[0] for r in m1.transform(rows).select(modeling.positive_score(m1.transform(rows))).collect()]
    p2 = [r[0] for r in m2.transform(rows).select(modeling.positive_score(m2.transform(rows))).collect()]
    assert p1 == p2


def test_first_rounds_of_a_boosted_model_equal_a_shorter_fit(spark, sf001):
    rows = models._prepared(spark, sf001)
    long, short = (modeling.BoostedTrees(maxDepth=3, maxIter=n).fit(rows) for n in (12, 5))
    scores = [
        {r.customer_id: r.p for r in m.transform(rows).select("customer_id", modeling.positive_score(m.transform(rows)).alias("p")).collect()}
        for m in (modeling.first_trees(long, 5), short, long)
    ]
    assert scores[0] == scores[1] != scores[2]


def test_grid_search_scores_every_point(spark, sf001):
    grids = {
        "logistic_regression": [("C", ["0.1", "1"])],
        "random_forest": [("trees", ["3", "9"]), ("depth", ["3"])],
        "boosted_trees": [("depth", ["2"]), ("rate", ["0.1", "0.3"]), ("rounds", ["2", "6"])],
    }
    rows = models.grid_search(spark, sf001, list(grids), grids).collect()
    assert [(r.model_name, r.grid_index) for r in rows] == [(n, i) for n, k in zip(grids, (2, 2, 4)) for i in range(k)]
    for name in grids:
        own = [r for r in rows if r.model_name == name]
        assert [r.chosen for r in own] == [r is max(own, key=lambda r: r.mean_roc_auc) for r in own]
        assert all(0.5 < r.mean_roc_auc <= 1 for r in own)
