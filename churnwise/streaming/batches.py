"""Tables that a stream job keeps, written once for each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.sources.attempts import AttemptTable


class BatchTables:
    """The tables of one stream job under ``root``; a batch that runs again replaces its own rows for readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        AttemptTable(self.spark, f"{self.root}/{name}", ["batch_id"]).write(df, {"batch_id": batch_id})

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those before one, with their ``batch_id``."""
        rows = AttemptTable(self.spark, f"{self.root}/{name}", ["batch_id"]).read(schema)
        rows = rows.withColumn("batch_id", F.col("batch_id").cast("long"))
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def process(self, stream: DataFrame, step) -> None:
        """Run ``step(batch, batch_id)`` on all that has arrived, then stop; a later call goes on from there."""
        query = (
            stream.writeStream.foreachBatch(step)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
