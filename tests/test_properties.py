import datetime as dt
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.functions.columns import utc_instant
from churnwise.operators import evaluation

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6),
    ),
    min_size=1,
    max_size=40,
)


scored = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0, -2.0, 3.5])),
    min_size=1,
    max_size=40,
)


@FAST
@given(rows=scored)
def test_exact_auc_equals_pairwise_definition(spark, rows):
    df = spark.createDataFrame(rows, "churned int, churn_probability double")
    got = evaluation.roc_auc(df).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    if not pos or not neg:
        assert got.roc_auc is None
        return
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert got.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)


def test_hour_windows_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2024, 4, 1, 10, 15, 30, 250000),)], "t timestamp_ntz")
    try:
        starts = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(F.unix_micros(utc_instant("t")).alias("us")).first()
            starts.append(row.us)
        assert len(set(starts)) == 1
        assert starts[0] == int(dt.datetime(2024, 4, 1, 10, 15, 30, 250000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
