"""Abandoned checkouts over built deliveries that arrive in several runs of the stream."""

from __future__ import annotations

import datetime as dt

from marquee.sources.tables import SCHEMAS
from marquee.streaming import checkouts


def at(hour: float) -> dt.datetime:
    return dt.datetime(2025, 7, 1) + dt.timedelta(hours=hour)


def test_late_orders_withdraw_and_repeats_change_nothing(spark, tmp_path):
    def land(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{name}")

    def view(visit, hour, page="checkout", show=7):
        return (visit, 1, at(hour), page, show, at(hour))

    def order(uid, hour, status="cancelled"):
        return (uid, uid, None, 7, at(hour), 1, 1.0, "RUB", status, None, at(hour))

    visits = spark.createDataFrame(
        [(v, v * 10, None, None, None, at(0), None, None, at(load)) for v in range(1, 6)
         for load in (0, 5)], SCHEMAS["visits"])

    def run():
        checkouts.start_checkouts(
            spark, f"{tmp_path}/page_events", f"{tmp_path}/purchases", f"{tmp_path}/tables",
            f"{tmp_path}/checkpoint").awaitTermination()
        found = checkouts.abandoned_checkouts(spark, f"{tmp_path}/tables", visits)
        return sorted((r.visit_id, r.uid, r.checkout_ts) for r in found.collect())

    land("page_events", [view(1, 2), view(1, 1), view(2, 1), view(3, 1), view(4, 3), view(9, 1),
                         view(5, 1, show=None), view(5, 26, "show")])
    land("purchases", [order(20, 25), order(30, 25.1)])
    first = [(1, 10, at(1)), (3, 30, at(1))]
    assert run() == first
    land("page_events", [view(1, 2), view(3, 1)])
    assert run() == first
    land("purchases", [order(10, 1)])
    assert run() == first[1:]
    land("page_events", [view(5, 27, "seats")])
    assert run() == [first[1], (4, 40, at(3))]
