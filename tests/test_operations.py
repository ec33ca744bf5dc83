"""Queries for daily operations, against SQL on clean and odd tables, and against their laws."""

import pytest
from pyspark.sql import functions as F

from churnwise.operators import campaign
from churnwise.sources.tables import read_table


def test_row_numbers_have_no_gaps_over_many_ranges(spark):
    values = [(i * 7919 % 5000, f"k{i}") for i in range(5000)]
    table = spark.createDataFrame(values, "value int, key string").repartition(7)
    found = campaign.number_rows(table, [F.desc("value"), F.asc("key")], "place").collect()
    assert [row.key for row in sorted(found)] == [key for _, key in sorted(values, key=lambda x: -x[0])]
    assert sorted(row.place for row in found) == list(range(1, 5001))


def test_empty_snapshots_list_nobody(spark, sf001):
    snapshots, labels = (read_table(spark, sf001, name) for name in ("scored_snapshots", "churn_labels"))
    assert campaign.retention_campaign_list(snapshots.where("false"), labels).collect() == []
