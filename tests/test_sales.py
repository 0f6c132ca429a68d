import pytest

from marquee.plans import sales
from tests.oracle import assert_same_rows

CASES = [
    (sales.kpi_summary, sales.KPI_SUMMARY_SQL),
    (sales.revenue_by_genre, sales.REVENUE_BY_GENRE_SQL),
    (sales.revenue_by_city, sales.REVENUE_BY_CITY_SQL),
    (sales.promo_code_usage, sales.PROMO_CODE_USAGE_SQL),
    (sales.revenue_time_series, sales.REVENUE_TIME_SERIES_SQL),
    (sales.monthly_revenue_change, sales.MONTHLY_REVENUE_CHANGE_SQL),
    (sales.revenue_moving_average_7d, sales.REVENUE_MOVING_AVERAGE_7D_SQL),
    (sales.revenue_anomaly_flags, sales.REVENUE_ANOMALY_FLAGS_SQL),
    (sales.top_shows_by_revenue, sales.TOP_SHOWS_BY_REVENUE_SQL),
    (sales.top_shows_per_city, sales.TOP_SHOWS_PER_CITY_SQL),
    (sales.venue_revenue_ranking, sales.VENUE_REVENUE_RANKING_SQL),
    (sales.revenue_subtotals, sales.REVENUE_SUBTOTALS_SQL),
    (sales.orders_by_genre_and_status, sales.ORDERS_BY_GENRE_AND_STATUS_SQL),
    (sales.order_value_histogram, sales.ORDER_VALUE_HISTOGRAM_SQL),
    (sales.revenue_by_age_segment, sales.REVENUE_BY_AGE_SEGMENT_SQL),
    (sales.price_band_revenue, sales.PRICE_BAND_REVENUE_SQL),
    (sales.promo_code_lift, sales.PROMO_CODE_LIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("grain,sql", [("week", sales.REVENUE_TIME_SERIES_WEEK_SQL),
                                       ("month", sales.REVENUE_TIME_SERIES_MONTH_SQL)])
def test_time_series_grains(spark, sf001, grain, sql):
    assert_same_rows(sales.revenue_time_series(spark, sf001, grain), sf001, sql)
