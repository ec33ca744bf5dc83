"""Product-event stream: redelivery removal and daily per-customer engagement.

One streaming query reads the event files in load order. For each micro-batch,
``foreachBatch``

1. drops redelivered events: a row is dropped when a row of the same id was
   kept from a load at most ``REDELIVERY_WINDOW_DAYS`` earlier (or from the same
   load). The clean events table itself tells what earlier batches kept; only its
   rows within the window are read. Rows without an id are all kept.
2. appends the kept rows to the clean events table and folds them into daily
   engagement counts. A row is late when its event time is more than
   ``lateness`` before the greatest event time of all earlier loads; late rows
   are counted aside.

Everything ``foreachBatch`` writes is a committed attempt keyed by
``batch_id`` (``sources.attempts``): a batch replayed after a failure writes
a new attempt that replaces the old one for readers, so a resumed run
neither loses nor repeats rows, and nothing written is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from churnwise.operators.features import CENSUS_DECLARED_TYPES
from churnwise.schemas import PRODUCT_EVENTS
from churnwise.sources.attempts import AttemptTable

REDELIVERY_WINDOW_DAYS = 7
#: Rows of a batch for each file that it adds to a table.
ROWS_PER_FILE = 500_000
LATE_ROWS = StructType([StructField("loaded_at", PRODUCT_EVENTS["loaded_at"].dataType), StructField("late_rows", LongType())])
LATENESS_DAYS = 2


def first_deliveries(events: DataFrame, kept: DataFrame) -> DataFrame:
    """``events`` without redeliveries, given the rows ``kept`` from earlier batches; keeps every row without an id.

    Of the rows of one id in one load, the first by event time, customer and
    type, then by its place in the input, stands for the load. The loads of an id are then walked in order.
    """
    window = F.expr(f"INTERVAL {REDELIVERY_WINDOW_DAYS} DAYS")
    order = ["event_timestamp", "customer_id", "event_type"]
    ranked = F.struct("loaded_at", *[x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))], "place", "event_value")
    with_id = events.where(F.col("event_id").isNotNull()).withColumn("place", F.monotonically_increasing_id())
    loads = with_id.groupBy("event_id", "loaded_at").agg(F.min(ranked).alias("row"))
    known = kept.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.max("loaded_at").alias("last"))
    deliveries = loads.groupBy("event_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).join(known, "event_id", "left")

    def walk(state, row):
        repeated = F.coalesce(row["loaded_at"] <= state["last"] + window, F.lit(False))
        taken = F.struct(row["loaded_at"].alias("last"), F.concat(state["rows"], F.array(row)).alias("rows"))
        return F.when(repeated, state).otherwise(taken)

    start = F.struct(F.col("last"), F.slice("rows", 1, 0).alias("rows"))
    rows = deliveries.select("event_id", F.explode(F.aggregate("rows", start, walk)["rows"]).alias("row"))
    first = rows.select(*[F.col(c if c == "event_id" else f"row.{c}").alias(c) for c in PRODUCT_EVENTS.fieldNames()])
    return first.unionByName(events.where(F.col("event_id").isNull()).select(*PRODUCT_EVENTS.fieldNames()))


def daily_counts(rows: DataFrame, event_types=CENSUS_DECLARED_TYPES) -> DataFrame:
    """Per customer and event date: all events and the count of each declared type."""
    return rows.groupBy("customer_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == F.lit(t)).alias(t) for t in event_types],
    )


ENGAGEMENT_PARTS = StructType(
    [
        StructField("customer_id", PRODUCT_EVENTS["customer_id"].dataType),
        StructField("event_date", DateType()),
        StructField("events", LongType()),
        *[StructField(t, LongType()) for t in CENSUS_DECLARED_TYPES],
    ]
)


class EventStream:
    """Clean-events and engagement tables maintained from a stream of event files."""

    def __init__(self, spark: SparkSession, source: str, root: str, lateness_days: int = LATENESS_DAYS):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.lateness_days = lateness_days

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str) -> AttemptTable:
        return AttemptTable(self.spark, self._path(name), ["batch_id"])

    def _write(self, df: DataFrame, name: str, batch_id: int, files: int = 1) -> None:
        self._table(name).write(df.coalesce(files), {"batch_id": batch_id})

    def _read(self, name: str, schema=None) -> DataFrame | None:
        out = self._table(name).read(schema)
        return None if out is None else out.withColumn("batch_id", F.col("batch_id").cast("long"))

    def _previous_max(self, batch_id: int):
        progress = self._read("progress")
        if progress is None:
            return None
        return progress.where(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0]

    def _kept_before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Clean rows of earlier batches that can make a row of this one a redelivery."""
        clean = self._read("clean", PRODUCT_EVENTS).where(F.col("batch_id") < batch_id)
        first = batch.agg(F.min("loaded_at")).first()[0]
        return clean.where(F.col("loaded_at") >= F.lit(first).cast("timestamp_ntz") - F.expr(f"INTERVAL {REDELIVERY_WINDOW_DAYS} DAYS"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        kept = first_deliveries(batch, self._kept_before(batch, batch_id)).persist()
        # Kept rows lie in as many parts as the session shuffles into, however small; each would be a task and a file.
        files = 1 + kept.count() // ROWS_PER_FILE
        rows = kept.coalesce(files)
        self._write(rows, "clean", batch_id, files)

        # Per load: the greatest event time of all earlier loads, this batch's and before.
        loads = rows.groupBy("loaded_at").agg(F.max("event_timestamp").alias("_load_max"))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        previous = self._previous_max(batch_id)
        prior = F.max("_load_max").over(earlier)
        if previous is not None:
            prior = F.greatest(prior, F.lit(previous).cast("timestamp_ntz"))
        thresholds = loads.select(
            "loaded_at", (prior - F.expr(f"INTERVAL {self.lateness_days} DAYS")).alias("_threshold")
        )
        marked = rows.join(F.broadcast(thresholds), "loaded_at", "left").withColumn(
            "_late", F.coalesce(F.col("event_timestamp") < F.col("_threshold"), F.lit(False))
        )
        late = marked.where("_late").groupBy("loaded_at").agg(F.count(F.lit(1)).alias("late_rows"))
        self._write(late, "late", batch_id)
        on_time = marked.where(~F.col("_late") & F.col("customer_id").isNotNull() & F.col("event_id").isNotNull())
        self._write(daily_counts(on_time), "engagement_parts", batch_id, files)
        self._write(rows.agg(F.max("event_timestamp").alias("max_event_time")), "progress", batch_id)
        kept.unpersist()

    def run_available(self) -> None:
        """Process every file now in the source folder, then stop (resumable from the checkpoint)."""
        events = self.spark.readStream.schema(PRODUCT_EVENTS).parquet(self.source)
        query = (
            events.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def clean_events(self) -> DataFrame:
        return self._read("clean", PRODUCT_EVENTS).drop("batch_id")

    def late_rows(self) -> DataFrame:
        return self._read("late", LATE_ROWS).drop("batch_id")

    def engagement(self) -> DataFrame:
        parts = self._read("engagement_parts", ENGAGEMENT_PARTS)
        counts = ["events", *CENSUS_DECLARED_TYPES]
        return parts.groupBy("customer_id", "event_date").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
