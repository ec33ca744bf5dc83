"""churnwise: customer-churn analytics as composable Spark DataFrame operators.

The package lands and fingerprints source data, checks its quality, turns
customer, subscription and event tables into per-customer features, keeps a
keyed feature store, trains and compares classifiers with Spark MLlib, scores
customers in batch and monitors drift, score shift and accuracy to decide when
to retrain.

Layout:
    sources/    readers and writers (CSV, JSON lines, JDBC, Parquet, snapshots)
    functions/  column-expression helpers shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      named end-to-end queries and jobs over a folder of tables
    streaming/  Structured Streaming versions of the event and log jobs
"""

__version__ = "0.1.0"
