import datetime as dt

import pytest
from churnwise.plans import ingest as ingest_plans


def test_content_checksum_query(spark, sf001):
    rows = {r.table_name: r for r in ingest_plans.content_checksum(spark, sf001).collect()}
    assert set(rows) == {"customers", "subscriptions", "product_events"}
    assert all(len(r.checksum) == 64 for r in rows.values())
