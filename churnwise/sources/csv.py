"""CSV readers: raw text records, object-store objects and typed tables."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnwise.functions.columns import TIMESTAMP_NTZ_FORMAT

# Object-store schemes accepted by the object reader, and the Hadoop scheme each maps to.
OBJECT_SCHEMES = {"s3": "s3a", "s3a": "s3a", "file": "file"}


class UnsupportedSourceError(ValueError):
    """A URI scheme or source type the readers do not handle."""


def read_csv_raw(
    spark: SparkSession, path: str | list[str], multi_line: bool = False, encoding: str = "utf-8"
) -> DataFrame:
    """Header CSV as raw text: every column a string, an empty field as empty text.

    Case, padding, Unicode and the text ``NA`` are kept. ``multi_line``
    allows quoted line breaks but stops files from being split, so it is
    opt-in. A missing path is an error.
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.fillna("")


def object_uri(uri: str) -> str:
    """Check an object-store URI and map it to the Hadoop file-system scheme."""
    scheme = urlparse(uri).scheme
    if scheme not in OBJECT_SCHEMES:
        raise UnsupportedSourceError(f"unsupported object-store URI scheme {scheme!r} in {uri!r}")
    return OBJECT_SCHEMES[scheme] + uri[len(scheme):]


def read_object_csv(
    spark: SparkSession, uri: str, encoding: str = "utf-8", multi_line: bool = False
) -> DataFrame:
    """Header CSV objects under an ``s3://`` (or, for tests, ``file://``) URI, as raw text records."""
    return read_csv_raw(spark, object_uri(uri), multi_line=multi_line, encoding=encoding)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Header CSV with a declared schema; only an empty field is NULL; a bad value fails the read.

    Timestamps without zone are ISO text (``yyyy-mm-ddThh:mm:ss.ffffff``).
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("enforceSchema", "false")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV the readers above read back unchanged (NULL as an empty field, "" quoted)."""
    (
        df.write.option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .mode("errorifexists")
        .csv(path)
    )
