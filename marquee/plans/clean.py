"""The cleaned views every dashboard panel starts from.

* clean visits  - one row per visit_id: the earliest-loaded copy of a re-sent session.
* valid orders  - one row per paid purchase_id with its amount in roubles.
* all orders    - one row per purchase_id of any status, status normalised.
* catalogue     - the current state of every live show from the change feed.
* final costs   - the last-loaded ad cost per source, day and campaign.

Each ``*_SQL`` constant states the same rows for DuckDB over tables registered under their raw
names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import with_rub
from marquee.functions.normalize import (
    STATUSES,
    clean_device,
    clean_genre,
    clean_name,
    clean_source_id,
    clean_status,
    whole_seconds,
)
from marquee.operators.dedup import earliest_per_key, latest_per_key

# Column that only published tables have; their visits and orders are one row per id already.
QUARANTINE = "quarantine"

ORDER_COLUMNS = (
    "purchase_id",
    "uid",
    "visit_id",
    "show_id",
    "buy_ts",
    "tickets",
    "revenue",
    "currency",
    "status",
    "promo_code",
)


def dedup_visits(visits: DataFrame) -> DataFrame:
    """One row per visit_id, the copy loaded first; columns as delivered."""
    if QUARANTINE in visits.columns:
        return visits
    return earliest_per_key(visits, ["visit_id"], "loaded_at")


def clean_visit_columns(visits: DataFrame) -> DataFrame:
    """Normalised columns of the clean sessions table (before the bad-row split)."""
    return visits.select(
        "visit_id",
        "uid",
        clean_device("device").alias("device"),
        clean_source_id("source_id").alias("source_id"),
        "city_id",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("visit_date"),
        whole_seconds("start_ts", "end_ts").alias("duration_s"),
        "entry_path",
        "loaded_at",
    )


def bad_visit_reason(end_ts: str = "end_ts", start_ts: str = "start_ts") -> F.Column:
    """Why a session is unusable, or NULL for a good one."""
    return (
        F.when(F.col(end_ts).isNull(), F.lit("null_end_ts"))
        .when(F.col(end_ts) < F.col(start_ts), F.lit("end_before_start"))
    )


def dedup_orders(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id, any status, status trimmed and lower-cased.

    Rows sharing a purchase_id are whole copies, so keeping any one row per purchase_id is the
    de-duplication. Keyed on the id alone, it runs as a hash aggregate on one column with
    map-side combining, and Spark prunes the columns a panel does not use from the scan and
    the shuffle (a DISTINCT over every order column would read and move whole rows).
    """
    cols = [clean_status("status").alias("status") if c == "status" else c for c in ORDER_COLUMNS]
    orders = purchases.select(*cols)
    if QUARANTINE not in purchases.columns:
        orders = orders.dropDuplicates(["purchase_id"])
    return orders.withColumn("buy_date", F.to_date("buy_ts"))


def valid_orders(purchases: DataFrame, fx_rates: DataFrame | None = None) -> DataFrame:
    """Paid orders, one per purchase_id; with ``revenue_rub`` when rates are given.

    The status filter runs before the de-duplication, so it is pushed to the scan side and
    only paid rows are shuffled.
    """
    paid = purchases.where(clean_status("status") == "paid")
    orders = dedup_orders(paid)
    return with_rub(orders, fx_rates) if fx_rates is not None else orders


def known_status(col: str = "status") -> F.Column:
    return F.col(col).isin(*STATUSES)


def current_catalogue(show_changes: DataFrame) -> DataFrame:
    """Per show_id the latest version, unless that version withdrew the show."""
    latest = latest_per_key(show_changes, ["show_id"], "updated_at")
    live = latest.where(F.lower(F.trim("op")) != "delete")
    return live.select(
        "show_id",
        "updated_at",
        clean_name("title").alias("title"),
        clean_genre("genre").alias("genre"),
        "venue_id",
        "starts_at",
        "base_price",
        "age_limit",
    )


def final_costs(ad_spend: DataFrame) -> DataFrame:
    """The latest-loaded row per (source_id, spend_date, campaign); exact repeats count once."""
    return latest_per_key(ad_spend, ["source_id", "spend_date", "campaign"], "loaded_at").select(
        "source_id", "spend_date", "campaign", "cost", "loaded_at"
    )


# DuckDB statements of the same views, used as CTEs by the reference SQL of every panel.
CLEAN_VISITS_SQL = """
clean_visits AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at) = 1
)"""

VALID_ORDERS_SQL = """
valid_orders AS (
  SELECT DISTINCT purchase_id, uid, visit_id, show_id, buy_ts, tickets, revenue, currency,
         lower(trim(status)) AS status, promo_code, CAST(buy_ts AS DATE) AS buy_date
  FROM purchases WHERE lower(trim(status)) = 'paid'
)"""

VALID_ORDERS_RUB_SQL = VALID_ORDERS_SQL + """,
fx AS (SELECT DISTINCT currency, rate_date, rate_to_rub FROM fx_rates),
orders_rub AS (
  SELECT o.*,
         o.revenue * CASE WHEN o.currency = 'RUB' THEN 1.0 ELSE f.rate_to_rub END AS revenue_rub
  FROM valid_orders o ASOF LEFT JOIN fx f
    ON o.currency = f.currency AND o.buy_date >= f.rate_date
)"""

ALL_ORDERS_SQL = """
all_orders AS (
  SELECT DISTINCT purchase_id, uid, visit_id, show_id, buy_ts, tickets, revenue, currency,
         lower(trim(status)) AS status, promo_code, CAST(buy_ts AS DATE) AS buy_date
  FROM purchases
)"""

CATALOGUE_SQL = """
catalogue AS (
  SELECT show_id, updated_at, trim(title) AS title, lower(trim(genre)) AS genre, venue_id,
         starts_at, base_price, age_limit
  FROM (SELECT * FROM show_changes
        QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC) = 1)
  WHERE lower(trim(op)) <> 'delete'
)"""

FINAL_COSTS_SQL = """
final_costs AS (
  SELECT source_id, spend_date, campaign, cost, loaded_at FROM ad_spend
  QUALIFY row_number() OVER (PARTITION BY source_id, spend_date, campaign
                             ORDER BY loaded_at DESC) = 1
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH cte, cte ... body`` from the fragments above."""
    return "WITH " + ",".join(ctes) + "\n" + body
