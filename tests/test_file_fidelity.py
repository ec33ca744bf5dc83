"""Files give back exactly what was written to them, and invalid lines are told apart."""

import glob

import pytest
from pyspark.sql import functions as F
from churnwise.operators.modeling import BalancedRandomForest, BoostedTrees
from churnwise.sources.csv import read_csv_raw, write_csv
from churnwise.sources.raw_audit import RawAuditLoader


def test_csv_keeps_padding(spark, tmp_dir):
    rows = spark.createDataFrame([(" pro ", "a"), ("\tbasic", " "), ("x", "é ")], "plan string, note string")
    write_csv(rows, f"{tmp_dir}/csv")
    back = read_csv_raw(spark, f"{tmp_dir}/csv").select("plan", "note")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_two_loads_in_one_second_are_both_kept(spark, tmp_dir):
    loader = RawAuditLoader(spark, f"{tmp_dir}/audit")
    for name in ("a", "b", "a"):
        with open(f"{tmp_dir}/{name}.jsonl", "w") as file:
            file.write(f'{{"id":"{name}"}}\n')
        loader.load_arrival(f"{tmp_dir}/{name}.jsonl", "2024-01-01 00:00:00")
    assert sorted(row.raw for row in loader.table().collect()) == ['{"id":"a"}', '{"id":"b"}']


@pytest.mark.parametrize("estimator", [BalancedRandomForest(numTrees=5, maxDepth=4), BoostedTrees(maxIter=5)])
def test_fits_do_not_depend_on_partitions(spark, estimator):
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(400).select(
        F.col("id"), (F.hash("id") % 100 / 10.0).alias("x"), (F.hash("id", F.lit(1)) % 50 / 7.0).alias("y"),
        (F.hash("id", F.lit(2)) % 3 == 0).cast("int").alias("churned"),
    )
    frame = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows).select("id", "features", "churned")
    scores = [
        {r.id: r.probability for r in estimator.fit(frame.repartition(n)).transform(frame).select("id", "probability").collect()}
        for n in (3, 8)
    ]
    assert scores[0] == scores[1]
