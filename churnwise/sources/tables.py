"""Parquet tables of the churn platform, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnwise.schemas import TABLES
from churnwise.session import work_dir


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because its path has no data yet; any other fault must surface."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet dataset, such as a scored snapshot or a store version."""
    return spark.read.parquet(path)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Make the catalog table ``table`` hold exactly the rows of ``df``, and return them as stored.

    The rows go to a new folder, and the table is pointed there once they are
    written. So readers never see half a table, a failed write changes nothing,
    and no file is deleted: folders of earlier contents stay until someone
    clears them. The columns must stay the same.
    """
    spark = df.sparkSession
    folder = work_dir(spark, table)
    df.write.parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
    return spark.read.schema(df.schema).parquet(folder)
