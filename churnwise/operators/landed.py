"""Landed JSON lines of the three sources: which records hold, and which landings are sound.

A line belongs to the source named by a folder of its file's path. It is a
record if it is exactly one JSON object. Copies of a line count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from churnwise.schemas import CUSTOMERS, PRODUCT_EVENTS, SUBSCRIPTIONS
from churnwise.sources.jsonl import is_object, text_schema
from churnwise.sources.text import is_blank

#: Declared columns and primary key of each landed source.
SOURCES: dict[str, tuple[StructType, str]] = {
    "customers": (CUSTOMERS, "customer_id"),
    "subscriptions": (SUBSCRIPTIONS, "subscription_id"),
    "product_events": (PRODUCT_EVENTS, "event_id"),
}
NOT_AN_OBJECT, NO_KEY, NO_SOURCE = "not one JSON object", "missing primary key", "unknown source"

_LINE = ("source_file", "loaded_at", "line_number")


def distinct_lines(landings: DataFrame) -> DataFrame:
    """Each landed line once."""
    return landings.dropDuplicates(list(_LINE))


def source_name(path: Column) -> Column:
    """The source that a path names between slashes, or null."""
    return F.nullif(F.regexp_extract(path, f"/({'|'.join(SOURCES)})/", 1), F.lit(""))


def read_records(lines: DataFrame) -> DataFrame:
    """Adds to every line that is not blank its ``source_name``, ``record`` (all fields as text), ``key`` and ``problem``.

    ``problem`` says why a line can't be used, and is null for a sound record.
    """
    fields = list(dict.fromkeys(name for schema, _ in SOURCES.values() for name in schema.names))
    read = lines.where(~is_blank(F.col("raw"))).withColumns(
        {"source_name": source_name(F.col("source_file")), "record": F.when(is_object(F.col("raw")), F.from_json("raw", text_schema(fields)))}
    )
    own_key = F.coalesce(*[F.when(F.col("source_name") == name, F.col("record")[key]) for name, (_, key) in SOURCES.items()])
    return read.withColumn("key", F.nullif(own_key, F.lit(""))).withColumn(
        "problem",
        F.when(F.col("record").isNull(), NOT_AN_OBJECT).when(F.col("source_name").isNull(), NO_SOURCE).when(F.col("key").isNull(), NO_KEY),
    )


def first_loads(lines: DataFrame) -> DataFrame:
    """The lines of each file's earliest load; later loads of the same path add nothing."""
    first = lines.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    return lines.join(first, ["source_file", "loaded_at"], "left_semi")


def typed(text: Column, kind: DataType) -> Column:
    """Text as a value of a column's type; null if it is empty or can't be read."""
    return F.nullif(text, F.lit("")).try_cast(kind)


def latest_records(records: DataFrame, source: str) -> DataFrame:
    """Typed rows of one source: for each key, the record of the latest load.

    Ties go to the greatest file path, then to the last line.
    """
    schema, _ = SOURCES[source]
    values = F.struct(*[typed(F.col("record")[field.name], field.dataType).alias(field.name) for field in schema])
    place = F.struct("loaded_at", "source_file", "line_number")
    own = records.where((F.col("source_name") == source) & F.col("problem").isNull())
    return own.groupBy("key").agg(F.max_by(values, place).alias("latest")).select("latest.*")


def landing_verdicts(lines: DataFrame) -> DataFrame:
    """One row per landing ``(source_file, loaded_at)``: its counts, and whether it passed.

    ``last_good_records`` is the record count of the source's latest passed
    landing before it (the greatest path of those loaded at once). A file of
    only blank lines passes with no records.
    """
    read = read_records(lines)
    landing = ["source_file", "loaded_at"]
    counts = read.groupBy(*landing).agg(
        F.count("record").alias("records"),
        F.count_if(F.col("record").isNull()).alias("invalid_lines"),
        F.count("key").alias("keyed"),
        F.count_distinct("key").alias("keys"),
    )
    counted = ("records", "invalid_lines", "keyed", "keys")
    landings = lines.select(*landing).distinct().join(counts, landing, "left").fillna(0, list(counted))
    judged = landings.select(
        source_name(F.col("source_file")).alias("source_name"),
        *landing,
        "records",
        "invalid_lines",
        (F.col("records") - F.col("keyed")).alias("null_keys"),
        (F.col("keyed") - F.col("keys")).alias("duplicate_keys"),
    ).withColumn("passed", F.col("invalid_lines") + F.col("null_keys") + F.col("duplicate_keys") == 0)
    # One row per source and load time is left for the window, however many files a load has.
    good = F.max_by(F.when(F.col("passed"), F.col("records")), F.when(F.col("passed"), F.col("source_file")))
    times = judged.groupBy("source_name", "loaded_at").agg(good.alias("good"))
    before = Window.partitionBy("source_name").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    history = times.select(F.col("source_name").alias("of"), "loaded_at", F.last("good", True).over(before).alias("last_good_records"))
    joined = judged.alias("j").join(history.alias("h"), F.col("source_name").eqNullSafe(F.col("of")) & (F.col("j.loaded_at") == F.col("h.loaded_at")))
    return joined.select("j.*", "last_good_records")


def record_periods(records: DataFrame, source: str) -> DataFrame:
    """Each key's values over time: one row per period ``[valid_from, valid_to)`` in which no field changed.

    A record holds from its load until the key's next record. The last period is open.
    """
    schema, key = SOURCES[source]
    others = [field for field in schema if field.name != key]
    values = F.struct(*[typed(F.col("record")[field.name], field.dataType).alias(field.name) for field in others])
    own = records.where((F.col("source_name") == source) & F.col("problem").isNull())
    loads = own.groupBy("key", F.col("loaded_at").alias("valid_from")).agg(F.max_by(values, F.struct("source_file", "line_number")).alias("held"))
    order = Window.partitionBy("key").orderBy("valid_from")
    first = F.row_number().over(order) == 1
    changed = loads.withColumn("new", first | ~F.lag("held").over(order).eqNullSafe(F.col("held"))).where("new")
    return changed.select(F.col("key").alias(key), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "held.*")
