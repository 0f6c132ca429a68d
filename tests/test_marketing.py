import pytest

from marquee.plans import marketing
from tests.oracle import assert_same_rows

CASES = [
    (marketing.marketing_cost_monthly, marketing.MARKETING_COST_MONTHLY_SQL),
    (marketing.cac_by_source, marketing.CAC_BY_SOURCE_SQL),
    (marketing.romi_by_source_cohort, marketing.ROMI_BY_SOURCE_COHORT_SQL),
    (marketing.payback_month_by_source, marketing.PAYBACK_MONTH_BY_SOURCE_SQL),
    (marketing.first_touch_revenue_attribution, marketing.FIRST_TOUCH_REVENUE_ATTRIBUTION_SQL),
    (marketing.last_touch_revenue_attribution, marketing.LAST_TOUCH_REVENUE_ATTRIBUTION_SQL),
    (marketing.session_conversion_by_source_device,
     marketing.SESSION_CONVERSION_BY_SOURCE_DEVICE_SQL),
    (marketing.entry_page_conversion, marketing.ENTRY_PAGE_CONVERSION_SQL),
    (marketing.new_buyers_daily, marketing.NEW_BUYERS_DAILY_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def test_first_touch_shares_add_up(spark, sf001):
    rows = marketing.first_touch_revenue_attribution(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
