"""Append landed JSON-lines files to a raw audit table, each path exactly once.

The loader keeps three tables under its root:

    raw/            (source_file, line_number, raw, loaded_at), keyed by arrival
    rejected/       invalid lines with path, line number and text, keyed by arrival
    loaded_paths/   the paths loaded so far, with the arrival that loaded them

Each is an append-only table of committed attempts (``sources.attempts``).
An arrival's rows are committed first and its paths after. A run stopped at
any point therefore either left the arrival's paths unrecorded (readers skip
its rows, and a rerun commits them again) or fully loaded; nothing is deleted or
rewritten, and a later arrival of a recorded path adds nothing.

Arrivals that wait together are best loaded together: the work of a call is a
fixed number of passes over its files, however many arrivals they came in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from churnwise.functions.columns import timestamp_ntz
from churnwise.sources.attempts import AttemptTable
from churnwise.sources.jsonl import is_object
from churnwise.sources.landing import load_stamp
from churnwise.sources.text import is_blank, read_lines

DEFAULT_PATTERN = r".*[.]jsonl"

RAW_AUDIT = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", LongType()),
        StructField("raw", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("arrival", StringType()),
    ]
)
REJECTED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", LongType()),
        StructField("text", StringType()),
        StructField("arrival", StringType()),
    ]
)
LOADED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("arrival", StringType()),
    ]
)


class RawAuditLoader:
    def __init__(self, spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pattern = pattern

    def _attempts(self, name: str) -> AttemptTable:
        return AttemptTable(self.spark, f"{self.root}/{name}", ["arrival"])

    def _table(self, name: str, schema: StructType) -> DataFrame:
        data = StructType([f for f in schema.fields if f.name != "arrival"])
        return self._attempts(name).read(data)

    def loaded_paths(self) -> DataFrame:
        return self._table("loaded_paths", LOADED)

    def _recorded(self, name: str, schema: StructType) -> DataFrame:
        """Rows whose paths are recorded; a stopped load may have left others."""
        known = self.loaded_paths().select("arrival").distinct()
        return self._table(name, schema).join(known, "arrival", "left_semi").drop("arrival")

    def table(self) -> DataFrame:
        return self._recorded("raw", RAW_AUDIT)

    def rejected(self) -> DataFrame:
        return self._recorded("rejected", REJECTED)

    def load_arrival(
        self, files: str, loaded_at: dt.datetime | str, source_column: str | None = None
    ) -> None:
        """Load one arrival: the files under ``files`` that landed at ``loaded_at``.

        ``source_column`` names a partition column of the folder layout that
        holds each file's logical path; without it the file path itself is
        used. Only whole-path matches of the pattern are loaded, and only
        paths not recorded before. They name the arrival together with its
        time: a stopped call leaves the same paths to load and replaces its own
        rows, while another call within the second adds to them.
        """
        self._load(read_lines(self.spark, files).withColumn("loaded_at", timestamp_ntz(loaded_at)), source_column)

    def load_arrivals(self, files: str, arrivals: DataFrame, source_column: str | None = None) -> None:
        """Load all arrivals under ``files`` at once, with the result of loading them one by one in load order.

        The files lie in one folder ``arrival=<value>`` for each arrival, and
        ``arrivals`` tells the ``loaded_at`` of each ``arrival``.
        """
        times = arrivals.groupBy("arrival").agg(F.min("loaded_at").alias("loaded_at"))
        lines = read_lines(self.spark, files)
        self._load(lines.withColumn("arrival", F.col("arrival").cast("string")).join(times, "arrival"), source_column)

    def _load(self, lines: DataFrame, source_column: str | None) -> None:
        path = F.col(source_column) if source_column else F.col("file_path")
        lines = lines.select(path.alias("source_file"), "line_number", "value", "loaded_at")
        matching = lines.where(F.col("source_file").rlike(f"^(?:{self.pattern})$"))
        unseen = matching.join(self.loaded_paths().select("source_file").distinct(), "source_file", "left_anti")
        paths = unseen.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
        digest = F.sum(F.xxhash64("source_file").cast("decimal(38,0)"))
        count, digest, first = paths.agg(F.count("*"), digest, F.min("loaded_at")).first()
        if not count:
            return
        arrival = f"{load_stamp(first)}-{count}-{digest}"
        fresh = unseen.join(paths, ["source_file", "loaded_at"], "left_semi")
        parsed = F.when(is_object(F.col("value")), F.try_parse_json("value"))
        content = fresh.where(~is_blank(F.col("value"))).withColumn("_v", parsed)
        rows = content.where(F.col("_v").isNotNull()).select("source_file", "line_number", F.to_json("_v").alias("raw"), "loaded_at")
        bad = content.where(F.col("_v").isNull()).select("source_file", "line_number", F.col("value").alias("text"))
        self._attempts("raw").write(rows, {"arrival": arrival})
        self._attempts("rejected").write(bad, {"arrival": arrival})
        self._attempts("loaded_paths").write(paths, {"arrival": arrival})
