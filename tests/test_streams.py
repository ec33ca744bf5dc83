import datetime as dt
import glob

from pyspark.sql import functions as F

from churnwise.schemas import PRODUCT_EVENTS
from churnwise.sources.raw_audit import RawAuditLoader
from churnwise.streaming.events import EventStream


def _deliver(spark, folder, rows):
    """Append (event_id, day of load) deliveries of one customer to the stream's source."""
    start = dt.datetime(2024, 1, 1)
    events = [(i, "c1", start + dt.timedelta(days=day), "login", 1.0, start + dt.timedelta(days=day)) for i, day in rows]
    spark.createDataFrame(events, PRODUCT_EVENTS).write.mode("append").parquet(folder)


def test_redeliveries_are_dropped_within_and_across_batches(spark, tmp_dir):
    stream = EventStream(spark, f"{tmp_dir}/source", f"{tmp_dir}/job")
    _deliver(spark, stream.source, [("a", 0), ("a", 0), ("a", 5), ("a", 8), ("b", 1), (None, 1), (None, 1)])
    stream.run_available()
    # Loaded by a new object, as after a restart: a was last kept on day 8, b on day 1.
    stream = EventStream(spark, stream.source, stream.root)
    _deliver(spark, stream.source, [("a", 15), ("a", 16), ("b", 9), ("c", 9), (None, 9)])
    stream.run_available()
    got = sorted((r.event_id or "", r.loaded_at.day - 1) for r in stream.clean_events().collect())
    assert got == [("", 1), ("", 1), ("", 9), ("a", 0), ("a", 8), ("a", 16), ("b", 1), ("b", 9), ("c", 9)]


def test_a_small_batch_adds_one_file_to_each_table(spark, tmp_dir):
    stream = EventStream(spark, f"{tmp_dir}/source", f"{tmp_dir}/job")
    _deliver(spark, stream.source, [(f"e{i}", i % 5) for i in range(200)])
    stream.run_available()
    for name in ("clean", "engagement_parts"):
        assert len(glob.glob(f"{stream.root}/{name}/data/**/*.parquet", recursive=True)) == 1
    assert stream.engagement().agg(F.sum("events")).first()[0] == 200


def test_arrivals_loaded_together_keep_the_first_of_each_path(spark, tmp_dir):
    files = spark.createDataFrame(
        [("1", "a.jsonl", '{"n":1}'), ("2", "a.jsonl", '{"n":2}'), ("2", "b.jsonl", '{"n":3}'), ("2", "b.txt", '{"n":4}'), ("2", "b.jsonl", "{")],
        "arrival string, object string, value string",
    )
    files.coalesce(1).write.partitionBy("arrival", "object").text(f"{tmp_dir}/files")
    times = spark.sql("SELECT '1' AS arrival, TIMESTAMP_NTZ'2024-01-01' AS loaded_at UNION ALL SELECT '2', TIMESTAMP_NTZ'2024-01-02'")
    loader = RawAuditLoader(spark, f"{tmp_dir}/audit")
    for _ in range(2):
        loader.load_arrivals(f"{tmp_dir}/files", times, "object")
        assert sorted((r.source_file, r.raw, r.loaded_at.day) for r in loader.table().collect()) == [("a.jsonl", '{"n":1}', 1), ("b.jsonl", '{"n":3}', 2)]
        assert [(r.source_file, r.text) for r in loader.rejected().collect()] == [("b.jsonl", "{")]
