"""Fact tables of the dashboard: sessions and orders with their dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.normalize import clean_name, norm_text
from marquee.operators.lookups import attach_dimensions
from marquee.operators.slicing import slice_facts
from marquee.plans.clean import (
    CATALOGUE_SQL,
    CLEAN_VISITS_SQL,
    VALID_ORDERS_RUB_SQL,
    current_catalogue,
    dedup_visits,
    valid_orders,
    with_ctes,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import Tables

VISIT_FACT_COLUMNS = (
    "visit_id",
    "uid",
    "visit_date",
    "device",
    "source_id",
    "source_name",
    "channel",
    "city_id",
    "city_name",
    "country_code",
)

PURCHASE_FACT_COLUMNS = (
    "purchase_id",
    "uid",
    "buy_date",
    "show_id",
    "tickets",
    "revenue_rub",
    "genre",
    "venue_id",
    "starts_at",
    "venue_type",
    "city_id",
    "city_name",
    "country_code",
)


def visit_facts(visits: DataFrame, sources: DataFrame, cities: DataFrame) -> DataFrame:
    """Every clean session with source, channel and city attributes (NULL when unmatched)."""
    sessions = dedup_visits(visits).select(
        "visit_id",
        "uid",
        F.to_date("start_ts").alias("visit_date"),
        norm_text("device").alias("device"),
        "source_id",
        "city_id",
    )
    city_dim = cities.select(
        "city_id", clean_name("city_name").alias("city_name"), "country_code"
    )
    out = attach_dimensions(
        sessions,
        [(sources.select("source_id", "source_name", "channel"), "source_id", "source_id"),
         (city_dim, "city_id", "city_id")],
    )
    return out.select(*VISIT_FACT_COLUMNS)


def purchase_facts(
    purchases: DataFrame,
    fx_rates: DataFrame,
    show_changes: DataFrame,
    venues: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Every valid order with rouble revenue and the current show's genre, venue and city.

    Orders of withdrawn or unknown shows keep NULL attributes. One show may hold a large share
    of all orders; the show lookup is a left join that adaptive execution either broadcasts
    (catalogue under the threshold) or runs as a sort-merge join with the hot partition split.
    """
    orders = valid_orders(purchases, fx_rates).select(
        "purchase_id", "uid", "buy_date", "show_id", "tickets", "revenue_rub"
    )
    shows = current_catalogue(show_changes).select("show_id", "genre", "venue_id", "starts_at")
    venue_dim = venues.select("venue_id", "venue_type", "city_id")
    city_dim = cities.select(
        "city_id", clean_name("city_name").alias("city_name"), "country_code"
    )
    out = attach_dimensions(
        orders,
        [(shows, "show_id", "show_id"), (venue_dim, "venue_id", "venue_id"),
         (city_dim, "city_id", "city_id")],
    )
    return out.select(*PURCHASE_FACT_COLUMNS)


def purchase_facts_of(tables: Tables) -> DataFrame:
    return purchase_facts(
        tables.purchases, tables.fx_rates, tables.show_changes, tables.venues, tables.cities
    )


def build_visit_facts(spark: SparkSession, root: str) -> DataFrame:
    """Clean sessions with traffic source, channel and city; one row per visit_id."""
    t = Tables(spark, root)
    return visit_facts(t.visits, t.sources, t.cities)


def build_purchase_facts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the order facts table at ``out_dir`` (by default a new folder) and return it.

    One row per valid order with rouble revenue, show, venue and city. A rerun replaces the rows.
    """
    target = out_dir or fresh_work_dir(spark, "order-facts")
    store.commit(purchase_facts_of(Tables(spark, root)), target)
    return store.read_table(spark, target)


def slice_order_facts(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    genres: Sequence[str | None] | None = None,
    city_ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Order facts of ``[start, end)`` for the chosen genres and cities.

    Values OR within a list and lists AND; an omitted list does not filter, an empty list
    matches nothing and None matches NULL. Genres are matched after trim and lower-case.
    """
    facts = purchase_facts_of(Tables(spark, root))
    genre_list = None if genres is None else [
        None if g is None else g.strip().lower() for g in genres
    ]
    sliced = slice_facts(
        facts, "buy_date", start, end, {"genre": genre_list, "city_id": city_ids}
    )
    return sliced.select(
        "purchase_id", "uid", "buy_date", "show_id", "tickets", "revenue_rub", "genre", "city_id"
    )


VISIT_FACTS_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
SELECT v.visit_id, v.uid, CAST(v.start_ts AS DATE) AS visit_date,
       lower(trim(v.device)) AS device, v.source_id, s.source_name, s.channel, v.city_id, trim(c.city_name) AS city_name,
       c.country_code
FROM clean_visits v
LEFT JOIN sources s ON v.source_id = s.source_id
LEFT JOIN cities c ON v.city_id = c.city_id""",
)

PURCHASE_FACTS_CTE = VALID_ORDERS_RUB_SQL + "," + CATALOGUE_SQL + """,
purchase_facts AS (
  SELECT o.purchase_id, o.uid, o.buy_date, o.show_id, o.tickets, o.revenue_rub, k.genre,
         k.venue_id, k.starts_at, v.venue_type, v.city_id, trim(c.city_name) AS city_name,
         c.country_code
  FROM orders_rub o
  LEFT JOIN catalogue k ON o.show_id = k.show_id
  LEFT JOIN venues v ON k.venue_id = v.venue_id
  LEFT JOIN cities c ON v.city_id = c.city_id
)"""

PURCHASE_FACTS_SQL = with_ctes(PURCHASE_FACTS_CTE, body="SELECT * FROM purchase_facts")

SLICE_ORDER_FACTS_SQL = with_ctes(
    PURCHASE_FACTS_CTE,
    body="""
SELECT purchase_id, uid, buy_date, show_id, tickets, revenue_rub, genre, city_id
FROM purchase_facts""",
)
