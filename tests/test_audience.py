import pytest

from marquee.plans import audience
from tests.oracle import assert_same_rows

CASES = [
    (audience.daily_active_users, audience.DAILY_ACTIVE_USERS_SQL),
    (audience.weekly_active_users, audience.WEEKLY_ACTIVE_USERS_SQL),
    (audience.monthly_active_users, audience.MONTHLY_ACTIVE_USERS_SQL),
    (audience.sticky_factor, audience.STICKY_FACTOR_SQL),
    (audience.sessions_per_user_daily, audience.SESSIONS_PER_USER_DAILY_SQL),
    (audience.session_length_histogram, audience.SESSION_LENGTH_HISTOGRAM_SQL),
    (audience.typical_session_length, audience.TYPICAL_SESSION_LENGTH_SQL),
    (audience.new_vs_returning_daily, audience.NEW_VS_RETURNING_DAILY_SQL),
    (audience.device_share_monthly, audience.DEVICE_SHARE_MONTHLY_SQL),
    (audience.source_mix_monthly, audience.SOURCE_MIX_MONTHLY_SQL),
    (audience.hourly_traffic_heatmap, audience.HOURLY_TRAFFIC_HEATMAP_SQL),
    (audience.user_first_touch, audience.USER_FIRST_TOUCH_SQL),
    (audience.heavy_visitor_flags, audience.HEAVY_VISITOR_FLAGS_SQL),
    (audience.city_audience_penetration, audience.CITY_AUDIENCE_PENETRATION_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def test_heatmap_has_every_cell(spark, sf0001):
    rows = audience.hourly_traffic_heatmap(spark, sf0001).collect()
    assert len(rows) == 168
    assert {(r.weekday, r.hour) for r in rows} == {(w, h) for w in range(1, 8) for h in range(24)}


def test_device_shares_sum_to_one(spark, sf0001):
    from pyspark.sql import functions as F
    sums = audience.device_share_monthly(spark, sf0001).groupBy("month_start").agg(
        F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
