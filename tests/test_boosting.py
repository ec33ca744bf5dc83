import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnwise.operators import modeling


@pytest.fixture(scope="module")
def rows(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(900, 3))
    y = (x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + rnd.normal(size=900) > 0.4).astype(int)
    made = [(i, [*map(float, own), float(own[0] > 1)], int(label)) for i, (own, label) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(made, "id int, x array<double>, churned int")
    return frame.select("id", "churned", array_to_vector("x").alias("features")).cache()


def _scores(model, rows):
    scored = model.transform(rows).orderBy("id")
    return np.array([r[0] for r in scored.select(modeling.positive_score(scored)).collect()])


def test_equals_mllib(spark, rows):
    own = modeling.BoostedTrees(maxDepth=3, maxIter=6).fit(rows)
    known = GBTClassifier(labelCol="churned", maxDepth=3, maxIter=6, maxBins=256).fit(rows)
    assert np.allclose(_scores(own, rows), _scores(known, rows), rtol=0, atol=1e-9)


def test_more_rounds_take_no_more_jobs(spark, rows):
    jobs = []
    for rounds in (2, 20):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "")
        modeling.BoostedTrees(maxDepth=2, maxIter=rounds).fit(rows)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]


def test_refuses_other_labels_and_no_rows(spark, rows):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        modeling.BoostedTrees(maxIter=2).fit(rows.withColumn("churned", F.col("churned") * 2))
    with pytest.raises(ValueError, match="no rows"):
        modeling.BoostedTrees(maxIter=2).fit(rows.where("id < 0"))
