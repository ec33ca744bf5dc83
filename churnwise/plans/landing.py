"""Landing queries that work straight from the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.schemas import SUBSCRIPTIONS
from churnwise.session import work_dir
from churnwise.sources import landing
from churnwise.sources.jsonl import parse_lines
from churnwise.sources.tables import read_table

LOAD_TIME = "2024-07-01 02:00:00"

# Keys of a landed customer record, in record order.
CUSTOMER_RECORD_KEYS = (
    "customer_id",
    "signup_date",
    "plan_type",
    "monthly_recurring_revenue",
    "region",
    "company_size",
    "churned",
    "notes",
)


def land_snapshot(
    spark: SparkSession, root: str, landing_root: str | None = None, loaded_at: str = LOAD_TIME
) -> DataFrame:
    """Land the subscriptions table as a JSON-lines snapshot and return it as read back."""
    target = landing_root or work_dir(spark, "landing")
    path = landing.land_snapshot(read_table(spark, root, "subscriptions"), target, "subscriptions", loaded_at)
    return landing.read_snapshot(spark, path, SUBSCRIPTIONS)


def parse_landed_customers(raw_landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed customer rows, quarantined lines) from landed customer JSON lines.

    Copies of a (file, load, line) count once; each path is taken from its
    earliest load only; blank lines are skipped; lines that are not a JSON
    object are quarantined with path, line number and text. Text fields keep
    their value (empty text becomes NULL); dates, numbers and labels that do
    not parse become NULL.
    """
    landed = raw_landings.where(F.col("source_file").contains("/customers/")).dropDuplicates(
        ["source_file", "loaded_at", "line_number"]
    )
    first_load = landed.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    lines = landed.join(first_load, ["source_file", "loaded_at"], "inner").select(
        "source_file", "line_number", "raw"
    )
    records, invalid = parse_lines(lines, "raw", CUSTOMER_RECORD_KEYS)

    def text(c):
        return F.nullif(F.col(c), F.lit(""))

    typed = records.select(
        "source_file",
        "line_number",
        text("customer_id").alias("customer_id"),
        F.try_to_date(text("signup_date"), "yyyy-MM-dd").alias("signup_date"),
        text("plan_type").alias("plan_type"),
        text("monthly_recurring_revenue").try_cast("double").alias("monthly_recurring_revenue"),
        text("region").alias("region"),
        text("company_size").alias("company_size"),
        text("churned").try_cast("int").alias("churned"),
    )
    return typed, invalid


def raw_landing_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed customer rows from the landed lines; invalid lines go to a quarantine table."""
    typed, invalid = parse_landed_customers(read_table(spark, root, "raw_landings"))
    invalid.write.mode("errorifexists").parquet(quarantine or work_dir(spark, "quarantine"))
    return typed


# ---------------------------------------------------------------------------
# The same results in SQL.

LAND_SNAPSHOT_SQL = f"""
SELECT {", ".join(sorted(f.name for f in SUBSCRIPTIONS.fields))} FROM subscriptions
"""

RAW_LANDING_PARSE_SQL = """
WITH landed AS (
    SELECT DISTINCT ON (source_file, loaded_at, line_number) *
    FROM raw_landings WHERE source_file LIKE '%/customers/%'),
first_load AS (SELECT source_file, min(loaded_at) AS loaded_at FROM landed GROUP BY source_file),
lines AS (
    SELECT l.source_file, l.line_number, l.raw FROM landed l
    JOIN first_load f ON l.source_file = f.source_file AND l.loaded_at = f.loaded_at
    WHERE trim(regexp_replace(l.raw, '\\s', ' ', 'g')) <> ''),
ok AS (SELECT * FROM lines WHERE CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END)
SELECT source_file, line_number,
    nullif(json_extract_string(raw, '$.customer_id'), '') AS customer_id,
    TRY_CAST(nullif(json_extract_string(raw, '$.signup_date'), '') AS DATE) AS signup_date,
    nullif(json_extract_string(raw, '$.plan_type'), '') AS plan_type,
    TRY_CAST(nullif(json_extract_string(raw, '$.monthly_recurring_revenue'), '') AS DOUBLE)
        AS monthly_recurring_revenue,
    nullif(json_extract_string(raw, '$.region'), '') AS region,
    nullif(json_extract_string(raw, '$.company_size'), '') AS company_size,
    TRY_CAST(nullif(json_extract_string(raw, '$.churned'), '') AS INTEGER) AS churned
FROM ok
"""
