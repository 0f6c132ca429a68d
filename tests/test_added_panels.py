"""Price bands, promo-code lift, venue utilisation and retention by first source.

Besides the DuckDB comparisons in the per-module test files, these check the panels against
each other (totals that must agree with other panels) and on small hand-built rows with the
edge cases: prices on a band edge, negative and missing prices, orders of withdrawn shows,
blank promo codes and repeats just inside and outside the window.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from marquee.plans import cohorts, sales, shows


def test_price_bands_add_up_to_all_orders(spark, sf001):
    bands = sales.price_band_revenue(spark, sf001)
    tiles = sales.kpi_summary(spark, sf001).first()
    total = bands.agg(F.sum("orders").alias("o"), F.sum("tickets").alias("t"),
                      F.sum("share").alias("s")).first()
    assert total.o == tiles.orders
    assert total.t == tiles.tickets
    assert math.isclose(total.s, 1.0, rel_tol=1e-9)


def test_promo_groups_add_up_to_all_buyers(spark, sf001):
    lift = sales.promo_code_lift(spark, sf001)
    tiles = sales.kpi_summary(spark, sf001).first()
    total = lift.agg(F.sum("buyers").alias("b"), F.sum("orders").alias("o")).first()
    assert total.b == tiles.buyers
    assert total.o == tiles.orders
    assert lift.count() <= 2


def test_venue_utilisation_adds_up_to_show_sell_through(spark, sf001):
    per_month = shows.venue_utilisation_monthly(spark, sf001).agg(
        F.sum("tickets_sold").alias("t"), F.sum("shows").alias("n")
    ).first()
    per_show = shows.show_sell_through(spark, sf001).agg(
        F.sum("tickets_sold").alias("t"), F.count(F.lit(1)).alias("n")
    ).first()
    assert (per_month.t, per_month.n) == (per_show.t, per_show.n)


def test_source_cohorts_add_up_to_monthly_cohorts(spark, sf001):
    by_source = (
        cohorts.cohort_retention_by_source(spark, sf001)
        .where("lifetime = 0")
        .groupBy("cohort_month")
        .agg(F.sum("cohort_size").alias("n"))
    )
    overall = (
        cohorts.monthly_retention_cohorts(spark, sf001)
        .where("lifetime = 0")
        .select("cohort_month", F.col("cohort_size").alias("n"))
    )
    assert sorted(by_source.collect()) == sorted(overall.collect())


def _ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 7, 1, hour) + dt.timedelta(days=day)


def test_price_band_edges_on_built_rows(spark):
    orders = spark.createDataFrame(
        [
            (1, 10, 2, 100.0),   # base price exactly on the 500 edge
            (2, 10, 1, 50.0),
            (3, 20, 1, None),    # revenue unknown: counted as an order, not summed
            (4, 30, 3, 300.0),   # show without a price
            (5, 40, 1, 10.0),    # show with a negative price
            (6, 50, 4, 80.0),    # withdrawn show: absent from the catalogue
            (7, 60, 1, 70.0),    # top band, no upper edge
        ],
        "purchase_id long, show_id long, tickets int, revenue_rub double",
    )
    catalogue = spark.createDataFrame(
        [(10, 500.0), (20, 499.99), (30, None), (40, -1.0), (60, 9000.0)],
        "show_id long, base_price double",
    )
    got = {
        (r.band_from_rub, r.band_to_rub): (r.shows, r.orders, r.tickets, r.revenue_rub)
        for r in sales.price_band_sales(orders, catalogue).collect()
    }
    assert got == {
        (500.0, 1000.0): (1, 2, 3, 150.0),
        (0.0, 500.0): (1, 1, 1, None),
        (None, None): (3, 3, 8, 390.0),
        (5000.0, None): (1, 1, 1, 70.0),
    }


def test_promo_lift_on_built_rows(spark):
    orders = spark.createDataFrame(
        [
            # buyer 1: first order with a code, repeat 89 days later
            (1, 1, _ts(0), "SUMMER", 100.0),
            (2, 1, _ts(89), None, 300.0),
            # buyer 2: first order with a blank code (no code), repeat after 91 days only
            (3, 2, _ts(0), "  ", 200.0),
            (4, 2, _ts(91), "SUMMER", None),
            # buyer 3: two orders at the same time; the smaller id is the first, no repeat
            (6, 3, _ts(5), None, 50.0),
            (5, 3, _ts(5), "AUTUMN", 70.0),
        ],
        "purchase_id long, uid long, buy_ts timestamp_ntz, promo_code string, revenue_rub double",
    )
    got = {r.first_order_promo: r.asDict() for r in sales.promo_lift(orders).collect()}
    assert got[True]["buyers"] == 2 and got[True]["orders"] == 4
    assert got[True]["repeaters"] == 1 and got[True]["repeat_rate"] == 0.5
    assert math.isclose(got[True]["avg_check"], (100 + 300 + 50 + 70) / 4)
    assert got[False]["buyers"] == 1 and got[False]["repeaters"] == 0
    assert got[False]["avg_check"] == 200.0
