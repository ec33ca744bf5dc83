"""Customer records, subscriptions and event features over time, against SQL and their laws."""

import pytest
from pyspark.sql import functions as F

from churnwise.operators import features
from churnwise.plans import customers, refresh
from churnwise.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (customers.customer_quarantine_job, customers.CUSTOMER_QUARANTINE_JOB_SQL),
    (customers.customer_history_job, customers.CUSTOMER_HISTORY_JOB_SQL),
    (customers.subscription_survival, customers.SUBSCRIPTION_SURVIVAL_SQL),
    (refresh.daily_feature_refresh_job, refresh.DAILY_FEATURE_REFRESH_JOB_SQL),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), root, sql)


def test_clean_and_failed_rows_are_all_rows(spark, odd, tmp_dir):
    customers.customer_quarantine_job(spark, odd, "tested_customers", tmp_dir)
    counts = [spark.table("tested_customers").count(), spark.read.parquet(f"{tmp_dir}/failed").count()]
    assert sum(counts) == read_table(spark, odd, "customers").distinct().count() and all(counts)


def test_runs_that_stop_and_restart_add_each_load_once(spark, sf001, tmp_dir):
    events = read_table(spark, sf001, "product_events")
    for month in ("2024-03-01", "2024-05-01", "2024-05-01", "2030-01-01"):
        refresh.EventFeatureRefresh(spark, tmp_dir).apply(events.where(F.col("loaded_at") < F.lit(month).cast("timestamp_ntz")))
    tables = refresh.EventFeatureRefresh(spark, tmp_dir)
    assert_same(tables.read("steps", refresh.STEPS).drop("batch_id"), sf001, refresh.DAILY_FEATURE_REFRESH_JOB_SQL)
    whole = features.event_activity(events)
    assert sorted(map(str, tables.online().select(whole.columns).collect())) == sorted(map(str, whole.collect()))
