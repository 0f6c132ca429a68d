import pytest

from marquee.plans import cohorts
from tests.oracle import assert_same_rows

CASES = [
    (cohorts.monthly_retention_cohorts, cohorts.MONTHLY_RETENTION_COHORTS_SQL),
    (cohorts.weekly_retention_cohorts, cohorts.WEEKLY_RETENTION_COHORTS_SQL),
    (cohorts.time_to_first_purchase, cohorts.TIME_TO_FIRST_PURCHASE_SQL),
    (cohorts.conversion_by_days_since_first_visit,
     cohorts.CONVERSION_BY_DAYS_SINCE_FIRST_VISIT_SQL),
    (cohorts.buyer_cohorts, cohorts.BUYER_COHORTS_SQL),
    (cohorts.purchases_per_buyer_by_cohort, cohorts.PURCHASES_PER_BUYER_BY_COHORT_SQL),
    (cohorts.average_check_by_cohort, cohorts.AVERAGE_CHECK_BY_COHORT_SQL),
    (cohorts.ltv_by_cohort, cohorts.LTV_BY_COHORT_SQL),
    (cohorts.cohort_revenue_matrix, cohorts.COHORT_REVENUE_MATRIX_SQL),
    (cohorts.repeat_purchase_rate, cohorts.REPEAT_PURCHASE_RATE_SQL),
    (cohorts.rfm_segments, cohorts.RFM_SEGMENTS_SQL),
    (cohorts.cohort_retention_by_source, cohorts.COHORT_RETENTION_BY_SOURCE_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def test_retention_starts_at_one(spark, sf0001):
    rows = cohorts.monthly_retention_cohorts(spark, sf0001).where("lifetime = 0").collect()
    assert rows and all(r.retention == 1.0 for r in rows)
