"""Jobs over landed lines, against their statement in SQL and against their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.plans import raw_zone
from churnwise.schemas import RAW_LANDINGS
from tests.oracle import assert_same

# Landings made up for the test: reloads, broken lines, missing and repeated keys.
DAY = dt.datetime(2024, 3, 1)
LINES = [
    ("x/customers/a", 1, '{"customer_id":"C1","monthly_recurring_revenue":"10","signup_date":"2024-01-05"}', 0),
    ("x/customers/a", 1, '{"customer_id":"C1","monthly_recurring_revenue":"10","signup_date":"2024-01-05"}', 0),
    ("x/customers/a", 2, '{"customer_id":" C2 ","monthly_recurring_revenue":"ten"}', 0),
    ("x/customers/a", 1, '{"customer_id":"C1","monthly_recurring_revenue":"99"}', 9),
    ("x/customers/b", 1, '{"customer_id":"C1","monthly_recurring_revenue":"20"}', 3),
    ("x/customers/b", 2, '{"customer_id":"C1","monthly_recurring_revenue":"30"}', 3),
    ("x/customers/b", 3, '{"customer_id":"C3"}] junk', 3),
    ("x/customers/b", 4, " \t", 3),
    ("x/customers/b", 5, '{"customer_id":""}', 3),
    ("x/customers/b", 6, '["customer_id"]', 3),
    ("x/customers/c", 1, "  ", 4),
    ("x/customers/d", 1, '{"customer_id":"C4"}', 5),
    ("x/subscriptions/a", 1, '{"subscription_id":"S1","customer_id":"C1","auto_renew":"true","subscription_start":"2024-01-01"}', 1),
    ("x/product_events/a", 1, '{"event_id":"E1","customer_id":"C1","event_type":"login","event_timestamp":"2024-02-01 10:00:00"}', 1),
    ("x/product_events/a", 2, '{"event_id":"E1","customer_id":"C1","event_type":"support_ticket","event_timestamp":"2024-02-02 10:00:00"}', 1),
    ("x/other/a", 1, '{"customer_id":"C9"}', 1),
]


@pytest.fixture(scope="module")
def landings(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landings"))
    rows = [(file, line, raw, DAY + dt.timedelta(days=day)) for file, line, raw, day in LINES]
    spark.createDataFrame(rows, RAW_LANDINGS).repartition(3).write.parquet(f"{folder}/raw_landings.parquet")
    return folder


def test_features_match_sql(spark, sf001, odd, data_root):
    for root in (sf001, odd, f"{data_root}/sf0.1"):
        assert_same(raw_zone.raw_to_features_job(spark, root), root, raw_zone.RAW_TO_FEATURES_JOB_SQL)


def test_latest_record_of_each_key_counts(spark, landings, tmp_dir):
    found = {row.customer_id: row for row in raw_zone.raw_to_features_job(spark, landings, "from_lines", f"{tmp_dir}/bad").collect()}
    assert set(found) == {"C1", " C2 ", "C4"}
    first = found["C1"]
    assert (first.monthly_recurring_revenue, first.signup_date, first.auto_renew) == (30.0, None, True)
    assert (first.total_events, first.support_ticket, first.login) == (1, 1, 0)
    assert found[" C2 "].monthly_recurring_revenue is None
    assert spark.table("from_lines").count() == 3
    rejected = {(row.source_file, row.line_number, row.reason) for row in spark.read.parquet(f"{tmp_dir}/bad").collect()}
    assert rejected == {
        ("x/customers/b", 3, "not one JSON object"),
        ("x/customers/b", 5, "missing primary key"),
        ("x/customers/b", 6, "not one JSON object"),
        ("x/other/a", 1, "unknown source"),
    }


def test_verdicts_match_sql(spark, sf001, odd, data_root):
    for root in (sf001, odd, f"{data_root}/sf0.1"):
        assert_same(raw_zone.snapshot_quarantine_job(spark, root), root, raw_zone.SNAPSHOT_QUARANTINE_JOB_SQL)


def test_landings_go_whole_to_one_zone(spark, landings, tmp_dir):
    verdicts = {(row.source_file, row.loaded_at.day): row for row in raw_zone.snapshot_quarantine_job(spark, landings, tmp_dir).collect()}
    bad = verdicts["x/customers/b", 4]
    assert (bad.records, bad.invalid_lines, bad.null_keys, bad.duplicate_keys, bad.passed, bad.last_good_records) == (3, 2, 1, 1, False, 2)
    assert verdicts["x/customers/c", 5].passed and verdicts["x/customers/d", 6].last_good_records == 0
    assert verdicts["x/customers/a", 10].last_good_records == 1 and verdicts["x/customers/a", 1].last_good_records is None
    assert not verdicts["x/other/a", 2].passed
    zones = [spark.read.parquet(f"{tmp_dir}/{zone}") for zone in ("accepted", "quarantine")]
    assert [zone.where(F.col("source_file") == "x/customers/b").count() for zone in zones] == [0, 6]
    assert sum(zone.count() for zone in zones) == len(set(LINES))
