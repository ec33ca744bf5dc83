"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "customers",
    "subscriptions",
    "product_events",
    "raw_landings",
    "ingest_manifests",
    "feature_store_writes",
    "scored_snapshots",
    "prediction_logs",
    "shadow_scores",
    "churn_labels",
    "model_runs",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits=9):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        if math.isinf(v):
            return ("~inf", v > 0)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return v
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((0, "") if isinstance(x, tuple) and x and x[0] == "~null" else (1, repr(x)) for x in row)


def normalise(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, root: str, sql: str, digits: int = 9):
    names, expected = duckdb_rows(root, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalise([tuple(r) for r in got_rows], digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
