"""Funnel steps on built sessions, and channel credit against walks followed one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import journeys
from marquee.plans.clean import QUARANTINE
from tests.oracle import duck_rows

VISITS = "visit_id long, uid long, device string, source_id int, start_ts timestamp_ntz, " \
    "loaded_at timestamp_ntz"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 7, 1) + dt.timedelta(minutes=minute)


def test_steps_count_in_order_of_time_only(spark):
    visits = spark.createDataFrame(
        [(i, i, "Touch ", 1, at(0), at(0)) for i in range(1, 6)] + [(1, 1, "Touch ", 1, at(0), at(9))],
        VISITS)
    views = spark.createDataFrame([
        (1, at(1), "show", 7), (1, at(2), "seats", 7), (1, at(3), "checkout", 7),
        (2, at(1), "seats", 7), (2, at(2), "show", 7), (2, at(3), "checkout", 7),
        (3, at(1), "show", 7), (3, at(2), "seats", 8), (3, at(2), "checkout", None),
        (4, at(1), "checkout", 7), (4, at(1), "seats", 7), (4, at(1), "show", 7),
    ], "visit_id long, event_ts timestamp_ntz, page string, show_id long")
    orders = spark.createDataFrame(
        [(1, 7, at(2)), (4, 7, at(1)), (4, 7, at(0)), (None, 7, at(9))],
        "visit_id long, show_id long, buy_ts timestamp_ntz")
    rows = journeys.funnel(visits, views, orders).orderBy("step").collect()
    assert [(r.device, r.step_name, r.sessions) for r in rows] == [
        ("touch", "visit", 5), ("touch", "show", 4), ("touch", "seats", 2),
        ("touch", "checkout", 2), ("touch", "order", 1)]
    assert [r.share_of_previous for r in rows] == [None, 0.8, 0.5, 1.0, 0.5]


def walks(root: str) -> list[list[str]]:
    """Every visitor's journey as a list of states, built one by one."""
    _, visits = duck_rows(root, """
        SELECT uid, start_ts, visit_id, coalesce(channel, 'unknown') FROM (
          SELECT * FROM visits
          QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at) = 1) v
        LEFT JOIN sources s ON v.source_id = s.source_id ORDER BY 1, 2, 3""")
    first = dict(duck_rows(root, """
        SELECT uid, min(buy_ts) FROM purchases WHERE lower(trim(status)) = 'paid' GROUP BY 1""")[1])
    found = defaultdict(list)
    for uid, start, _, channel in visits:
        if uid not in first or start <= first[uid]:
            found[uid].append(channel)
    return [["<start>", *path, "<bought>" if uid in first else "<lost>"]
            for uid, path in found.items()]


def chance(steps: Counter, removed: str | None = None) -> float:
    """Share of a crowd at the start that ends up buying, followed until all have ended."""
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n
    crowd, bought = {"<start>": 1.0}, 0.0
    while sum(crowd.values()) > 1e-13:
        after = defaultdict(float)
        for (a, b), n in steps.items():
            if a in crowd and b != removed:
                after[b] += crowd[a] * n / out[a]
        bought += after.pop("<bought>", 0.0)
        after.pop("<lost>", None)
        crowd = after
    return bought


@pytest.mark.parametrize("tables", ["sf001", "odd_root"])
def test_credit_equals_followed_walks(spark, tables, request):
    root = request.getfixturevalue(tables)
    paths = walks(root)
    steps = Counter(pair for path in paths for pair in zip(path, path[1:]))
    base = chance(steps)
    channels = {s for path in paths for s in path[1:-1]}
    removal = {c: 1 - chance(steps, c) / base for c in channels}
    buyers = sum(path[-1] == "<bought>" for path in paths)
    rows = {r.channel: r for r in journeys.journey_attribution(spark, root).collect()}
    assert rows.keys() == channels
    for c in channels:
        share = removal[c] / sum(removal.values())
        assert rows[c].removal == pytest.approx(removal[c], abs=1e-9)
        assert rows[c].share == pytest.approx(share, abs=1e-9)
        assert rows[c].credited_buyers == pytest.approx(share * buyers, abs=1e-6)


def test_without_buyers_there_is_no_credit(spark):
    visits = spark.createDataFrame([(1, 1, None, 1, at(0), at(0))], VISITS)
    orders = spark.createDataFrame([], "uid long, buy_ts timestamp_ntz")
    sources = spark.createDataFrame([(1, "ads")], "source_id int, channel string")
    steps = journeys.journey_steps(visits, orders, sources).collect()
    assert journeys.removal_effects(
        [(tuple(r.origin), tuple(r.target), r.steps) for r in steps]
    ) == [("ads", None, None, None)]


def test_published_sessions_are_not_compared_again(spark):
    """Published tables hold each session once, so every row of theirs counts."""
    visits = spark.createDataFrame([(1, 1, "touch", 1, at(0), at(0)), (1, 1, "touch", 1, at(5), at(9))],
                                   VISITS).withColumn(QUARANTINE, F.lit("no"))
    views = spark.createDataFrame(
        [], "visit_id long, event_ts timestamp_ntz, page string, show_id long")
    orders = spark.createDataFrame([], "visit_id long, uid long, show_id long, buy_ts timestamp_ntz")
    sources = spark.createDataFrame([(1, "search")], "source_id int, channel string")
    assert journeys.funnel(visits, views, orders).where("step = 1").first().sessions == 2
    assert journeys.journey_steps(visits, orders, sources).agg(F.sum("steps")).first()[0] == 3
