import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from churnwise.operators import modeling


@pytest.fixture(scope="module")
def rows(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(1600, 4))
    y = (x[:, 0] * x[:, 1] + x[:, 2] + 0.7 * rnd.normal(size=1600) > 0.3).astype(int)
    made = [(i, [*map(float, own), float(own[3] > 0)], int(label)) for i, (own, label) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(made, "id int, x array<double>, churned int")
    return frame.select("id", "churned", array_to_vector("x").alias("features")).cache()


def _sorted(scored, point):
    return np.sort([r.churn_probability for r in scored if r.point == point])


def test_scores_are_those_of_mllib_forests(rows):
    train, valid = rows.where("id < 1100"), rows.where("id >= 1100")
    scored = modeling.forest_scores(train, valid, [(150, 3), (50, 3), (150, 0)]).collect()
    assert len(scored) == 3 * 500
    for point, depth in ((0, 3), (2, 0)):
        known = modeling.BalancedRandomForest(numTrees=150, maxDepth=depth).fit(train).transform(valid)
        want = np.sort([r[0] for r in known.select(modeling.positive_score(known)).collect()])
        assert np.abs(_sorted(scored, point) - want).mean() < 0.02
    assert 0 < np.abs(_sorted(scored, 0) - _sorted(scored, 1)).mean() < 0.05


def test_deeper_forests_take_no_more_jobs(spark, rows):
    jobs = []
    for depth in (2, 0):
        spark.sparkContext.setJobGroup(f"forests-{depth}", "")
        modeling.forest_scores(rows.where("id < 900"), rows.where("id >= 900"), [(10, depth)]).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forests-{depth}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]
