"""Sketch-based panels checked against exact answers over the same rows."""

import math

from marquee.plans import approx
from tests.oracle import duck_rows


def test_daily_unique_visitors_within_tolerance(spark, sf001):
    est = {r.visit_date: r.approx_users for r in
           approx.approx_daily_unique_visitors(spark, sf001).collect()}
    _, exact = duck_rows(sf001, approx.APPROX_DAILY_UNIQUE_VISITORS_EXACT_SQL)
    exact = dict(exact)
    assert set(est) == set(exact)
    close = sum(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(v >= 1 for v in est.values())


def _durations(root):
    sql = """
    WITH c AS (SELECT * FROM visits
               QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at) = 1)
    SELECT CAST(date_trunc('month', start_ts) AS DATE) AS m,
           CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device))
                ELSE 'unknown' END AS device,
           list(CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) ORDER BY 1) AS d
    FROM c WHERE end_ts >= start_ts GROUP BY 1, 2"""
    return {(m, dev): d for m, dev, d in duck_rows(root, sql)[1]}


def test_length_quantiles_rank_error(spark, sf001):
    exact = _durations(sf001)
    got = approx.approx_session_length_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.month_start, r.device)]
        n = len(values)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = max(1, math.ceil(q * n))
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            # Some rank taken by the value lies within 1 % of n of the exact quantile's rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, n)


def test_top_pages_cover_every_heavy_page(spark, sf001):
    k = 50
    got = {r.page: r.sessions for r in approx.approx_top_entry_paths(spark, sf001, k).collect()}
    _, exact = duck_rows(sf001, approx.PAGE_SESSIONS_EXACT_SQL)
    exact = dict(exact)
    total = sum(exact.values())
    assert len(got) == min(k, len(exact))
    for page, n in exact.items():
        if n > total / k:
            assert page in got
    for page, n in got.items():
        assert abs(n - exact[page]) <= 0.01 * total


def test_top_pages_on_odd_rows(spark, odd_root):
    got = approx.approx_top_entry_paths(spark, odd_root, 5).collect()
    assert 0 < len(got) <= 5
    assert [r.sessions for r in got] == sorted((r.sessions for r in got), reverse=True)
