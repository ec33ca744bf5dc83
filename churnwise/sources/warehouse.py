"""Warehouse tables or queries read through a JDBC connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of ``query`` if given, else every row of ``table``, with lower-cased column names.

    A numeric or date ``partition_column`` with bounds splits a table read
    into ``num_partitions`` parallel range queries. An unreachable database
    fails the read.
    """
    if not table and not query:
        raise ValueError("a table name or a query is required")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions or 8)
            )
    df = reader.load()
    return df.toDF(*[c.lower() for c in df.columns])
