import datetime as dt

from marquee.jobs import rolling
from marquee.sources import store
from marquee.sources.tables import Tables
from tests.oracle import duck_rows


def estimates(df):
    return {(r.first_day, r.last_day, r.device): r.visitors for r in df.collect()}


def test_estimates_are_close_to_exact_counts(spark, sf001):
    _, rows = duck_rows(sf001, rolling.EXACT_ROLLING_AUDIENCE_SQL)
    exact = {r[:3]: r[3] for r in rows}
    got = estimates(rolling.rolling_audience(spark, sf001))
    assert set(got) == set(exact)
    off = [0.0 if abs(got[k] - n) <= 1 else abs(got[k] - n) / n for k, n in exact.items()]
    assert max(off) <= 0.1 and sum(o <= 0.03 for o in off) >= 0.95 * len(off)


def visits(spark, rows):
    """Made up for the test: visitors 0 to n - 1 of a day on one device."""
    schema = "uid bigint, device string, start_ts timestamp_ntz, loaded_at timestamp_ntz"
    return spark.createDataFrame(
        [(uid, device, dt.datetime(2026, 1, day, 5), dt.datetime(2026, 1, loaded, 9))
         for day, device, n, loaded in rows for uid in range(n)], schema)


def test_ranges_overlap_gaps_and_count_visitors_once(spark):
    table = rolling.daily_sketches(visits(spark, [
        (1, " Desktop", 9, 1), (2, "touch", 5, 2), (9, "tv", 3, 9), (9, None, 7, 9)]))
    day = [None, *[dt.date(2026, 1, n) for n in range(1, 32)]]
    asked = [(day[1], day[9]), (day[2], day[8]), (day[3], day[8]), (day[9], day[9]), (day[2], day[31])]
    got = estimates(rolling.visitors_in(
        table, spark.createDataFrame(asked * 2, "first_day date, last_day date")))
    assert got == {
        (day[1], day[9], "desktop"): 9, (day[1], day[9], "touch"): 5, (day[1], day[9], None): 7,
        (day[1], day[9], "all"): 9, (day[2], day[8], "touch"): 5, (day[2], day[8], "all"): 5,
        (day[9], day[9], None): 7, (day[9], day[9], "all"): 7, (day[2], day[31], "touch"): 5,
        (day[2], day[31], None): 7, (day[2], day[31], "all"): 7}


def test_loads_add_only_new_visits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rolling, "MOST_LOADS", 2)
    target = str(tmp_path)
    first = [(1, "touch", 4, 1), (2, "touch", 6, 2)]
    # The second load holds a late visit of a known day and records of the last load time.
    later = [(2, "desktop", 8, 2), (1, "touch", 10, 3)]
    rolling.add_visits(visits(spark, first), target)
    for _ in range(3):
        rolling.add_visits(visits(spark, first + later), target)
    table = store.read_table(spark, target)
    got = estimates(rolling.visitors_in(table, spark.createDataFrame(
        [(dt.date(2026, 1, d), dt.date(2026, 1, d)) for d in (1, 2)], "first_day date, last_day date")))
    assert {(k[0].day, k[2]): n for k, n in got.items()} == {
        (1, "touch"): 10, (1, "all"): 10, (2, "touch"): 6, (2, "desktop"): 8, (2, "all"): 8}
    assert len(store.live_commits(spark, target)) <= 2


def test_without_visits(spark, sf0001, tmp_path):
    rolling.add_visits(Tables(spark, sf0001).visits.limit(0), str(tmp_path))
    table = store.read_table(spark, str(tmp_path))
    assert rolling.visitors_in(table, rolling.dashboard_ranges(table)).count() == 0
