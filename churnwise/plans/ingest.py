"""Load bookkeeping queries: content checksums of the sources and manifest comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import ingest as ops
from churnwise.sources.tables import read_table

SOURCE_TABLES = ("customers", "subscriptions", "product_events")


def content_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Row count and multiset digest of each source table."""
    parts = [
        ops.content_checksum(read_table(spark, root, name)).select(
            F.lit(name).alias("table_name"), "records", "checksum"
        )
        for name in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest_diff(spark: SparkSession, root: str) -> DataFrame:
    return ops.manifest_diff(read_table(spark, root, "ingest_manifests"))


def manifest_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ops.manifest_anomalies(read_table(spark, root, "ingest_manifests"))


# ---------------------------------------------------------------------------
# The same results in SQL.

MANIFEST_DIFF_SQL = """
WITH m AS (SELECT DISTINCT * FROM ingest_manifests)
SELECT source_name, loaded_at_utc, destination_uri, checksum, records,
    lag(records) OVER w AS previous_records,
    records - lag(records) OVER w AS record_change,
    CASE WHEN lag(checksum) OVER w IS NOT NULL THEN checksum <> lag(checksum) OVER w END AS checksum_changed,
    count(*) OVER (PARTITION BY source_name, loaded_at_utc) > 1 AS same_second
FROM m
WINDOW w AS (PARTITION BY source_name ORDER BY loaded_at_utc, checksum)
"""

MANIFEST_ANOMALIES_SQL = """
WITH m AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY loaded_at_utc, checksum, destination_uri) AS place
    FROM (SELECT DISTINCT * FROM ingest_manifests)),
medians AS (
    SELECT *, (SELECT median(records) FROM (
        SELECT e.records FROM m e WHERE e.source_name = m.source_name AND e.place < m.place AND e.records <> 0
        ORDER BY e.place DESC LIMIT 7)) AS trailing_median
    FROM m)
SELECT source_name, loaded_at_utc, destination_uri, checksum, records, trailing_median,
    records = 0 AS empty_load, coalesce(records <> 0 AND records < trailing_median / 2, false) AS sudden_drop,
    count(*) OVER (PARTITION BY source_name, loaded_at_utc) > 1 AS same_second_reload
FROM medians
"""
