"""Event features brought up to date after each daily load, from that load and the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from churnwise.operators.features import DECLARED_EVENT_TYPES
from churnwise.session import work_dir
from churnwise.sources.tables import read_table
from churnwise.streaming.batches import BatchTables

COUNTS = (*DECLARED_EVENT_TYPES, "total_events", "active_days")
LOADS = StructType([StructField("loaded_at", TimestampNTZType())])
DAYS = StructType([StructField("customer_id", StringType()), StructField("day", DateType())])
STEPS = StructType(
    [*LOADS, DAYS["customer_id"], *[StructField(name, LongType()) for name in COUNTS], StructField("last_event_at", TimestampNTZType())]
)


class EventFeatureRefresh(BatchTables):
    """Event features per customer and load, with the state that the next load needs.

    A run takes the loads that were not applied yet. Its result, the days on
    which each customer was first seen active, and last the list of its loads
    are written under the run's number. A run that stops before that list is
    complete is done again under the same number, so each load counts once.
    """

    def applied(self) -> DataFrame:
        return self.read("loads", LOADS)

    def online(self, before: int | None = None) -> DataFrame:
        """Each customer's latest row."""
        rows = self.read("steps", STEPS, before)
        return rows.groupBy("customer_id").agg(F.max_by(F.struct("loaded_at", *COUNTS, "last_event_at"), "loaded_at").alias("last")).select("customer_id", "last.*")

    def apply(self, events: DataFrame) -> None:
        """Add the loads of ``events`` that are new; only their events are read."""
        run = (self.applied().agg(F.max("batch_id")).first()[0] or 0) + 1
        done = self.read("loads", LOADS, run).select("loaded_at")
        new = events.where("customer_id IS NOT NULL").join(done, "loaded_at", "left_anti").withColumn("day", F.to_date("event_timestamp"))
        by_day = new.groupBy("customer_id", "day").agg(F.min("loaded_at").alias("loaded_at"))
        days = by_day.join(self.read("days", DAYS, run).select("customer_id", "day"), ["customer_id", "day"], "left_anti")
        self.write(days.select("customer_id", "day"), "days", run)

        kinds = [F.count_if(F.col("event_id").isNotNull() & (F.col("event_type") == kind)).alias(kind) for kind in DECLARED_EVENT_TYPES]
        added = new.groupBy("customer_id", "loaded_at").agg(*kinds, F.count("event_id").alias("total_events"), F.max("event_timestamp").alias("last_event_at"))
        seen = days.groupBy("customer_id", "loaded_at").agg(F.count("*").alias("active_days"))
        steps = added.join(seen, ["customer_id", "loaded_at"], "left").fillna(0, ["active_days"])
        state = self.online(run).select("customer_id", *[F.col(name).alias(f"_{name}") for name in (*COUNTS, "last_event_at")])
        so_far = Window.partitionBy("customer_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = [(F.sum(name).over(so_far) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in COUNTS]
        last = F.greatest(F.max("last_event_at").over(so_far), "_last_event_at").alias("last_event_at")
        self.write(steps.join(state, "customer_id", "left").select("loaded_at", "customer_id", *sums, last), "steps", run)
        self.write(events.select("loaded_at").distinct().join(done, "loaded_at", "left_anti"), "loads", run)


def daily_feature_refresh_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The event features of every customer after each load that touched them."""
    refresh = EventFeatureRefresh(spark, folder or work_dir(spark, "feature-refresh"))
    refresh.apply(read_table(spark, root, "product_events"))
    return refresh.read("steps", STEPS).drop("batch_id")


# The same result in SQL.
DAILY_FEATURE_REFRESH_JOB_SQL = f"""
WITH e AS (SELECT *, CAST(event_timestamp AS DATE) AS day FROM product_events WHERE customer_id IS NOT NULL),
touched AS (SELECT DISTINCT loaded_at, customer_id FROM e)
SELECT t.loaded_at, t.customer_id,
    {", ".join(f"count(event_id) FILTER (WHERE event_type = '{kind}') AS {kind}" for kind in DECLARED_EVENT_TYPES)},
    count(event_id) AS total_events, count(DISTINCT day) AS active_days, max(event_timestamp) AS last_event_at
FROM touched t JOIN e ON e.customer_id = t.customer_id AND e.loaded_at <= t.loaded_at
GROUP BY t.loaded_at, t.customer_id
"""
