import datetime as dt

import pytest
from churnwise.plans import quality as plans
from tests.oracle import assert_same

CASES = [
    ("dq_not_null", plans.dq_not_null, plans.DQ_NOT_NULL_SQL),
    ("dq_unique_key", plans.dq_unique_key, plans.DQ_UNIQUE_KEY_SQL),
    ("dq_accepted_values", plans.dq_accepted_values, plans.DQ_ACCEPTED_VALUES_SQL),
    ("dq_numeric_range", plans.dq_numeric_range, plans.DQ_NUMERIC_RANGE_SQL),
    ("dq_customer_suite", plans.dq_customer_suite, plans.DQ_CUSTOMER_SUITE_SQL),
    ("dq_gate", plans.dq_gate, plans.DQ_GATE_SQL),
    ("dq_primary_keys", plans.dq_primary_keys, plans.DQ_PRIMARY_KEYS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)
