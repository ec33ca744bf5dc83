import pytest

from churnwise.plans import features as plans
from tests.oracle import assert_same

CASES = [
    ("churn_features", plans.churn_features, plans.CHURN_FEATURES_SQL),
    ("event_pivot", plans.event_pivot, plans.EVENT_PIVOT_SQL),
    ("engagement", plans.engagement, plans.ENGAGEMENT_SQL),
    ("latest_per_key", plans.latest_per_key, plans.LATEST_PER_KEY_SQL),
    ("latest_with_ties", plans.latest_with_ties, plans.LATEST_WITH_TIES_SQL),
    ("enrich_customers", plans.enrich_customers, plans.ENRICH_CUSTOMERS_SQL),
    ("fill_defaults", plans.fill_defaults, plans.FILL_DEFAULTS_SQL),
    ("tenure_days", plans.tenure_days, plans.TENURE_DAYS_SQL),
    ("guarded_ratios", plans.guarded_ratios, plans.GUARDED_RATIOS_SQL),
    ("model_frame", plans.model_frame, plans.MODEL_FRAME_SQL),
    ("event_type_census", plans.event_type_census, plans.EVENT_TYPE_CENSUS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_scale_tables(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)
