import datetime as dt

import pytest

from marquee.plans import health, journeys, sales, shows
from marquee.sources import store
from marquee.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows

CASES = [
    (shows.show_sell_through, shows.SHOW_SELL_THROUGH_SQL),
    (shows.sales_lead_time_histogram, shows.SALES_LEAD_TIME_HISTOGRAM_SQL),
    (shows.sales_curve_before_show, shows.SALES_CURVE_BEFORE_SHOW_SQL),
    (shows.refund_rate_by_genre, shows.REFUND_RATE_BY_GENRE_SQL),
    (shows.show_rank_change_weekly, shows.SHOW_RANK_CHANGE_WEEKLY_SQL),
    (shows.venue_utilisation_monthly, shows.VENUE_UTILISATION_MONTHLY_SQL),
    (shows.slow_selling_shows, shows.SLOW_SELLING_SHOWS_SQL),
    (sales.list_price_realisation, sales.LIST_PRICE_REALISATION_SQL),
    (journeys.session_funnel, journeys.SESSION_FUNNEL_SQL),
    (health.late_arrival_report, health.LATE_ARRIVAL_REPORT_SQL),
    (health.data_quality_report, health.DATA_QUALITY_REPORT_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def test_sales_curve_starts_at_one(spark, sf001):
    rows = shows.sales_curve_before_show(spark, sf001).where("lead_days = 0").collect()
    assert rows and all(abs(r.cum_share - 1.0) < 1e-12 for r in rows)


def test_quality_report_can_be_written_again(spark, sf0001, tmp_path):
    first = health.data_quality_report(spark, sf0001, str(tmp_path))
    second = health.data_quality_report(spark, sf0001, str(tmp_path))
    assert sorted(first.collect()) == sorted(second.collect())
    assert len(store.commits(spark, str(tmp_path))) == 2


def test_repeats_are_whole_rows_and_texts_are_not_shuffled(spark):
    at = dt.datetime(2026, 1, 1)
    row = (1, 1, "touch", 5, None, at, at, "/", at)
    other = (1, 1, "touch", None, 5, at, at, "/", at)
    visits = spark.createDataFrame([row, row, other], SCHEMAS["visits"])
    counts = health.rule_violations(visits, "visits")
    found = {r.rule: (r.violations, r.rows) for r in counts.collect()}
    assert found["repeated_row"] == (1, 3) and found["unknown_source"] == (1, 3)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("entry_path" in line for line in shuffles)
