"""Jobs over the raw zone: features from landed lines, and landings accepted or quarantined whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import landed
from churnwise.operators.features import build_churn_features
from churnwise.plans.features import AS_OF, CHURN_FEATURES_SQL
from churnwise.plans.jobs import CURATED_FEATURES
from churnwise.session import work_dir
from churnwise.sources.tables import read_table, replace_table


def raw_to_features_job(
    spark: SparkSession, root: str, curated: str = CURATED_FEATURES, quarantine: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Churn features from the landed lines, one row per customer; they replace the table ``curated``.

    Each file counts once, and each primary key with its latest record.
    Rejected lines go to the folder ``quarantine`` with path, line number and reason.
    """
    lines = landed.first_loads(landed.distinct_lines(read_table(spark, root, "raw_landings")))
    records = landed.read_records(lines)
    rejected = records.where("problem IS NOT NULL").select("source_file", "line_number", F.col("problem").alias("reason"), "raw")
    rejected.write.parquet(quarantine or work_dir(spark, "rejected-lines"))
    tables = [landed.latest_records(records, name) for name in ("customers", "subscriptions", "product_events")]
    return replace_table(build_churn_features(*tables, as_of), curated)


def snapshot_quarantine_job(spark: SparkSession, root: str, zones: str | None = None) -> DataFrame:
    """Verdict on every landing; its lines go unchanged to ``<zones>/accepted`` or ``<zones>/quarantine``."""
    zones = zones or work_dir(spark, "landing-zones")
    lines = landed.distinct_lines(read_table(spark, root, "raw_landings"))
    landed.landing_verdicts(lines).write.parquet(f"{zones}/verdicts")
    verdicts = spark.read.parquet(f"{zones}/verdicts")
    for zone, passed in (("accepted", True), ("quarantine", False)):
        chosen = verdicts.where(F.col("passed") == passed).select("source_file", "loaded_at")
        lines.join(chosen, ["source_file", "loaded_at"], "left_semi").write.parquet(f"{zones}/{zone}")
    return verdicts


# ---------------------------------------------------------------------------
# The same results in SQL.

_LINES_SQL = """
lines AS (
    SELECT DISTINCT ON (source_file, loaded_at, line_number) *,
        nullif(regexp_extract(source_file, '/(customers|subscriptions|product_events)/', 1), '') AS source_name
    FROM raw_landings),
read AS (
    SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok,
        nullif(CASE WHEN json_valid(raw) THEN json_extract_string(raw, CASE source_name
            WHEN 'customers' THEN '$.customer_id' WHEN 'subscriptions' THEN '$.subscription_id'
            WHEN 'product_events' THEN '$.event_id' END) END, '') AS key
    FROM lines WHERE trim(regexp_replace(raw, '\\s', ' ', 'g')) <> '')
"""


def _latest_sql(source: str) -> str:
    schema, _ = landed.SOURCES[source]
    kinds = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
    columns = ", ".join(
        f"TRY_CAST(nullif(json_extract_string(raw, '$.{field.name}'), '') AS {kinds.get(kind := field.dataType.simpleString(), kind)}) AS {field.name}"
        for field in schema
    )
    return f"""(SELECT {columns} FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, source_file DESC, line_number DESC) AS place
        FROM first_read WHERE source_name = '{source}' AND ok AND key IS NOT NULL) WHERE place = 1)"""


RAW_TO_FEATURES_JOB_SQL = (
    f"WITH {_LINES_SQL}, first_read AS (SELECT * FROM read r WHERE loaded_at = (SELECT min(loaded_at) FROM lines l WHERE l.source_file = r.source_file)), "
    + ", ".join(f"{name} AS {_latest_sql(name)}" for name in landed.SOURCES)
    + f" SELECT * FROM ({CHURN_FEATURES_SQL})"
)

SNAPSHOT_QUARANTINE_JOB_SQL = f"""
WITH {_LINES_SQL},
counts AS (
    SELECT source_file, loaded_at, count(*) FILTER (WHERE ok) AS records, count(*) FILTER (WHERE NOT ok) AS invalid_lines,
        count(*) FILTER (WHERE ok AND key IS NULL) AS null_keys,
        count(key) FILTER (WHERE ok) - count(DISTINCT key) FILTER (WHERE ok) AS duplicate_keys
    FROM read GROUP BY source_file, loaded_at),
judged AS (
    SELECT DISTINCT l.source_name, l.source_file, l.loaded_at, coalesce(records, 0) AS records, coalesce(invalid_lines, 0) AS invalid_lines,
        coalesce(null_keys, 0) AS null_keys, coalesce(duplicate_keys, 0) AS duplicate_keys,
        coalesce(invalid_lines + null_keys + duplicate_keys, 0) = 0 AS passed
    FROM lines l LEFT JOIN counts c ON l.source_file = c.source_file AND l.loaded_at = c.loaded_at)
SELECT *, (
    SELECT g.records FROM judged g
    WHERE g.passed AND g.source_name = j.source_name AND g.loaded_at < j.loaded_at
    ORDER BY g.loaded_at DESC, g.source_file DESC LIMIT 1) AS last_good_records
FROM judged j
"""
