"""Ingest jobs: raw deliveries to the clean sessions, orders and ad-cost tables.

Each job reads the raw table with its declared schema, cleans it and writes the result as a
committed table (``marquee.sources.store``); rows that fail validation go to a quarantine
table with the reason. Running a job again on the same input commits an identical snapshot,
so reruns are safe. Output folders default to new folders under the session's checkpoint
root; production runs pass the shared table locations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import with_rub
from marquee.functions.normalize import STATUSES
from marquee.operators.dedup import latest_per_key
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    bad_visit_reason,
    clean_visit_columns,
    dedup_orders,
    dedup_visits,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import Tables

CLEAN_VISIT_COLUMNS = (
    "visit_id", "uid", "device", "source_id", "city_id", "start_ts", "end_ts", "visit_date",
    "duration_s", "entry_path", "loaded_at",
)
CLEAN_ORDER_COLUMNS = (
    "purchase_id", "uid", "visit_id", "show_id", "buy_ts", "buy_date", "tickets", "revenue",
    "currency", "revenue_rub", "status", "promo_code",
)
COST_COLUMNS = ("source_id", "spend_date", "campaign", "cost", "loaded_at")


def _target(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or fresh_work_dir(spark, name)).rstrip("/")


# --- sessions ----------------------------------------------------------------------------------

def classify_visits(visits: DataFrame) -> DataFrame:
    """De-duplicated sessions in clean form with ``bad_reason`` (NULL for a good session)."""
    clean = clean_visit_columns(dedup_visits(visits))
    return clean.withColumn("bad_reason", bad_visit_reason())


def write_visit_tables(classified: DataFrame, target: str, props: dict[str, str],
                       kind: str = "snapshot", partition_by: tuple[str, ...] = (),
                       found: dict[str, list[store.Commit]] | None = None) -> None:
    """Commit good sessions to ``{target}/sessions`` and bad ones to ``{target}/quarantine``.

    ``found`` holds both tables' commits if the caller has them; the new ones are added to it.

    The classified rows feed two writes, so they are persisted once (memory, spilling to
    disk) instead of de-duplicating the raw table twice; a lost executor's blocks are
    recomputed from lineage.
    """
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = classified.where(F.col("bad_reason").isNotNull()).select(
            *CLEAN_VISIT_COLUMNS, "bad_reason"
        )
        good = classified.where(F.col("bad_reason").isNull()).select(*CLEAN_VISIT_COLUMNS)
        for name, rows in (("quarantine", bad), ("sessions", good)):
            known = found[name] if found else None
            done = store.commit(rows, f"{target}/{name}", kind, props, partition_by, known)
            if found:
                found[name].append(done)
    finally:
        classified.unpersist()


def ingest_visits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean sessions table: one row per good visit_id, earliest copy, normalised columns.

    Sessions without an end or ending before they start are set aside in the quarantine table
    with the reason. Returns the committed sessions table.
    """
    target = _target(spark, out_dir, "ingest-visits")
    write_visit_tables(classify_visits(Tables(spark, root).visits), target, {"source": root})
    return store.read_table(spark, f"{target}/sessions")


def quarantined_visits(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return store.read_table(spark, f"{out_dir.rstrip('/')}/quarantine")


INGEST_VISITS_SQL = "WITH " + CLEAN_VISITS_SQL + """
SELECT visit_id, uid,
       CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device)) END
         AS device,
       CASE WHEN source_id <> 99 THEN source_id END AS source_id,
       city_id, start_ts, end_ts, CAST(start_ts AS DATE) AS visit_date,
       CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) AS BIGINT) AS duration_s,
       entry_path, loaded_at
FROM clean_visits WHERE end_ts IS NOT NULL AND end_ts >= start_ts"""


# --- orders ------------------------------------------------------------------------------------

def clean_orders(purchases: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Orders of every status, one per purchase_id, with rouble revenue."""
    return with_rub(dedup_orders(purchases), fx_rates).select(*CLEAN_ORDER_COLUMNS)


def ingest_purchases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean orders table: every known status, normalised, with revenue in roubles.

    Orders whose status is none of paid, refunded, cancelled or pending go to quarantine.
    """
    t = Tables(spark, root)
    target = _target(spark, out_dir, "ingest-purchases")
    orders = clean_orders(t.purchases, t.fx_rates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = F.col("status").isin(*STATUSES)
        store.commit(orders.where(~known | F.col("status").isNull()), f"{target}/quarantine")
        store.commit(orders.where(known), f"{target}/orders")
    finally:
        orders.unpersist()
    return store.read_table(spark, f"{target}/orders")


INGEST_PURCHASES_SQL = """
WITH o AS (
  SELECT DISTINCT purchase_id, uid, visit_id, show_id, buy_ts, CAST(buy_ts AS DATE) AS buy_date,
         tickets, revenue, currency, lower(trim(status)) AS status, promo_code FROM purchases
), fx AS (SELECT DISTINCT currency, rate_date, rate_to_rub FROM fx_rates)
SELECT o.purchase_id, o.uid, o.visit_id, o.show_id, o.buy_ts, o.buy_date, o.tickets, o.revenue,
       o.currency,
       o.revenue * CASE WHEN o.currency = 'RUB' THEN 1.0 ELSE f.rate_to_rub END AS revenue_rub,
       o.status, o.promo_code
FROM o ASOF LEFT JOIN fx f ON o.currency = f.currency AND o.buy_date >= f.rate_date
WHERE o.status IN ('paid', 'refunded', 'cancelled', 'pending')"""


# --- ad cost -----------------------------------------------------------------------------------

def merge_costs(current: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """The latest-loaded cost per (source_id, spend_date, campaign) over stored and new rows.

    A later load of a day replaces its stored value; an older one arriving late loses.
    """
    rows = arrived.select(*COST_COLUMNS)
    if current is not None:
        rows = current.select(*COST_COLUMNS).unionByName(rows)
    return latest_per_key(rows, ["source_id", "spend_date", "campaign"], "loaded_at")


def load_costs(
    spark: SparkSession, root: str, target: str, loaded_through: str | None = None
) -> store.Commit:
    """Merge the ad-spend rows loaded since the last commit (up to ``loaded_through``)."""
    last = store.last_commit(spark, target)
    since = store.prop(last, "loaded_through")
    rows = Tables(spark, root).ad_spend
    if since:
        rows = rows.where(F.col("loaded_at") > F.lit(since).cast("timestamp_ntz"))
    if loaded_through:
        rows = rows.where(F.col("loaded_at") <= F.lit(loaded_through).cast("timestamp_ntz"))
    mark = loaded_through or rows.agg(F.max("loaded_at")).first()[0]
    merged = merge_costs(store.read_table(spark, target), rows)
    return store.commit(merged, target, "snapshot", {"loaded_through": str(mark or since or "")})


def ingest_ad_spend(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Final ad cost per source, day and campaign (last load wins, NULL and negative kept)."""
    target = _target(spark, out_dir, "ingest-ad-spend")
    load_costs(spark, root, target)
    return store.read_table(spark, target)


INGEST_AD_SPEND_SQL = "WITH " + """
final_costs AS (
  SELECT source_id, spend_date, campaign, cost, loaded_at FROM ad_spend
  QUALIFY row_number() OVER (PARTITION BY source_id, spend_date, campaign
                             ORDER BY loaded_at DESC) = 1
)""" + "\nSELECT * FROM final_costs"

