"""Prediction-log streams: hourly serving statistics and label coverage with accuracy.

``PredictionMonitorStream`` is a native append-mode query: request ids seen
before are dropped (their copies share the scoring time, so the
de-duplication state expires with the watermark), rows are grouped into
tumbling one-hour windows per model and version, and each window is written
once, when the watermark has passed its end. ``final_windows`` adds the
windows still open when the replay ends, computed from the remaining input.

``LabelAccuracyStream`` joins predictions with delayed labels arriving on a
second stream. Per micro-batch (``foreachBatch``), the pending predictions
and the new ones are matched against the new labels with the forward as-of
lookup of ``operators.asof`` (the earliest label at or after scoring, at
most ``max_delay`` later; no pairs are formed). Matched predictions are
written out; those still unmatched once the label stream has moved more
than ``max_delay`` past their scoring time are released as unlabelled; the
rest stay pending. Every write is a committed attempt keyed by
``batch_id`` (``sources.attempts``), so a replayed batch supersedes its
earlier attempt without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from churnwise.functions.columns import utc_instant
from churnwise.operators.asof import next_at_or_after
from churnwise.operators.evaluation import THRESHOLD, correct
from churnwise.schemas import CHURN_LABELS, PREDICTION_LOGS
from churnwise.sources.attempts import AttemptTable

WINDOW = "1 hour"
WATERMARK_DELAY = "1 hour"
MAX_LABEL_DELAY_DAYS = 90


def hourly_stats(rows: DataFrame, time_col: str) -> DataFrame:
    """Requests, mean score and flagged share per hour window, model and version.

    ``window_start`` is the hour of ``scored_at`` itself (zone-less), so it
    reads the same in every session time zone.
    """
    p = F.col("churn_probability")
    return rows.groupBy(F.window(time_col, WINDOW).alias("w"), "model_name", "model_version").agg(
        F.min(F.date_trunc("hour", F.col("scored_at"))).alias("window_start"),
        F.count(F.lit(1)).alias("requests"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.when(p.isNotNull(), (p >= F.lit(THRESHOLD)).cast("double"))).alias("flagged_share"),
    )


def _window_rows(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        "model_name",
        "model_version",
        "requests",
        "mean_probability",
        "flagged_share",
    )


class PredictionMonitorStream:
    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.watermark = None

    def run_available(self) -> None:
        logs = self.spark.readStream.schema(PREDICTION_LOGS).parquet(self.source)
        timed = logs.withColumn("_t", utc_instant("scored_at")).withWatermark("_t", WATERMARK_DELAY)
        first_seen = timed.dropDuplicates(["request_id", "_t"])
        query = (
            _window_rows(hourly_stats(first_seen, "_t"))
            .writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start(f"{self.root}/windows")
        )
        query.awaitTermination()
        progress = query.lastProgress or {}
        self.watermark = (progress.get("eventTime") or {}).get("watermark", self.watermark)

    def emitted_windows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/windows")

    def final_windows(self) -> DataFrame:
        """Emitted windows plus those still open at the end of the input."""
        emitted = self.emitted_windows()
        logs = self.spark.read.schema(PREDICTION_LOGS).parquet(self.source)
        logs = logs.withColumn("_t", utc_instant("scored_at"))
        if self.watermark:
            cutoff = F.date_trunc("hour", F.to_timestamp(F.lit(self.watermark)))
            logs = logs.where(F.col("_t") >= cutoff)
        rest = _window_rows(hourly_stats(logs.dropDuplicates(["request_id", "scored_at"]), "_t"))
        open_windows = rest.join(emitted.select("window_start", "model_name", "model_version"),
                                 ["window_start", "model_name", "model_version"], "left_anti")
        return emitted.unionByName(open_windows)


MATCHED = StructType(
    [
        StructField("request_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("churn_probability", PREDICTION_LOGS["churn_probability"].dataType),
        StructField("model_name", StringType()),
        StructField("model_version", StringType()),
        StructField("scored_at", TimestampNTZType()),
        StructField("churned", IntegerType()),
        StructField("label_observed_at", TimestampNTZType()),
    ]
)


def union_stream(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Both streams in one shape: ``kind`` 0 for a prediction, 1 for a label."""
    pred_cols = [f.name for f in PREDICTION_LOGS.fields]
    p = predictions.select(
        F.lit(0).alias("kind"), *pred_cols, F.lit(None).cast("int").alias("churned"),
        F.lit(None).cast("timestamp_ntz").alias("label_observed_at"),
    )
    lab = labels.select(
        F.lit(1).alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in PREDICTION_LOGS.fields if f.name != "customer_id"],
        "customer_id",
        "churned",
        "label_observed_at",
    )
    return p.unionByName(lab)


class LabelAccuracyStream:
    def __init__(self, spark: SparkSession, predictions: str, labels: str, root: str, max_delay_days: int = MAX_LABEL_DELAY_DAYS):
        self.spark = spark
        self.predictions = predictions
        self.labels = labels
        self.root = root.rstrip("/")
        self.max_delay_days = max_delay_days

    def _table(self, name: str) -> AttemptTable:
        return AttemptTable(self.spark, f"{self.root}/{name}", ["batch_id"])

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        self._table(name).write(df, {"batch_id": batch_id})

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self._table(name).read(schema).withColumn("batch_id", F.col("batch_id").cast("int"))

    def _clock(self) -> DataFrame:
        return self._read("label_clock", StructType([StructField("max_label_time", TimestampNTZType())]))

    def _last_batch(self, before: int | None = None):
        """The last processed batch (before ``before``): every batch writes one clock row."""
        clock = self._clock()
        if before is not None:
            clock = clock.where(F.col("batch_id") < before)
        row = clock.orderBy(F.col("batch_id").desc()).first()
        return (None, None) if row is None else (row.batch_id, row.max_label_time)

    def _pending_of(self, batch_id) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], PREDICTION_LOGS)
        return self._read("pending", PREDICTION_LOGS).where(F.col("batch_id") == batch_id).drop("batch_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        pred_cols = [f.name for f in PREDICTION_LOGS.fields]
        new_preds = rows.where((F.col("kind") == 0) & F.col("churn_probability").isNotNull()).select(*pred_cols)
        labels = rows.where(F.col("kind") == 1).select(*[f.name for f in CHURN_LABELS.fields])
        last_batch, previous_clock = self._last_batch(before=batch_id)
        candidates = self._pending_of(last_batch).unionByName(new_preds).distinct()
        matched = next_at_or_after(
            candidates, labels, "customer_id", "scored_at", "label_observed_at", "churned",
            max_delay=f"{self.max_delay_days} days", matched_value="churned", matched_time="label_observed_at",
        ).persist()
        clock = labels.agg(F.max("label_observed_at")).first()[0]
        clocks = [c for c in (clock, previous_clock) if c is not None]
        label_clock = max(clocks) if clocks else None
        unmatched = matched.where(F.col("churned").isNull()).select(*pred_cols)
        if label_clock is not None:
            expired = F.col("scored_at") + F.expr(f"INTERVAL {self.max_delay_days} DAYS") < F.lit(label_clock).cast(
                "timestamp_ntz"
            )
        else:
            expired = F.lit(False)
        released = unmatched.where(expired).select(
            *pred_cols, F.lit(None).cast("int").alias("churned"), F.lit(None).cast("timestamp_ntz").alias("label_observed_at")
        )
        done = matched.where(F.col("churned").isNotNull()).unionByName(released)
        self._write(done, "resolved", batch_id)
        self._write(unmatched.where(~expired), "pending", batch_id)
        clock_row = self.spark.createDataFrame([(label_clock,)], "max_label_time timestamp_ntz")
        self._write(clock_row, "label_clock", batch_id)
        matched.unpersist()
        rows.unpersist()

    def run_available(self) -> None:
        preds = self.spark.readStream.schema(PREDICTION_LOGS).parquet(self.predictions)
        labels = self.spark.readStream.schema(CHURN_LABELS).parquet(self.labels)
        query = (
            union_stream(preds, labels)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def outcomes(self, include_pending: bool = True) -> DataFrame:
        """Resolved predictions, plus those still pending (as unlabelled) when asked."""
        resolved = self._read("resolved", MATCHED).drop("batch_id")
        if not include_pending:
            return resolved
        last_batch, _ = self._last_batch()
        still = self._pending_of(last_batch).select(
            "*", F.lit(None).cast("int").alias("churned"), F.lit(None).cast("timestamp_ntz").alias("label_observed_at")
        )
        return resolved.unionByName(still)

    def daily_accuracy(self) -> DataFrame:
        labelled = F.col("churned").isNotNull()
        return self.outcomes().groupBy(F.to_date("scored_at").alias("scored_date")).agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(labelled).alias("labelled"),
            F.avg(F.when(labelled, correct())).alias("accuracy"),
        ).select(
            "scored_date",
            "predictions",
            "labelled",
            (F.col("labelled") / F.col("predictions")).cast("double").alias("label_coverage"),
            "accuracy",
        )
