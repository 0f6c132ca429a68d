"""Checkouts that no order followed within a day, from the streams of page views and orders.

Each micro-batch appends the checkouts and orders it brought to a committed table. Whether a
checkout was abandoned is decided when the table is read: an order that arrives late then counts,
and a record delivered twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.clean import CLEAN_VISITS_SQL, dedup_visits
from marquee.streaming.jobs import FILES_PER_BATCH, landed, run_batches
from marquee.streaming.upsert import apply_batch, read_result, read_seen

CHECKOUT_COLUMNS = ("visit_id", "show_id", "uid", "checkout_ts")
# How long a buyer may take from the checkout to the order.
PATIENCE = "INTERVAL 24 HOURS"


def checkout_records(page_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Both feeds as one: ``kind`` is checkout, order, or view for any other page view."""
    missing = F.lit(None).cast("bigint")
    checkout = (F.col("page") == "checkout") & F.col("show_id").isNotNull()
    views = page_events.select(
        F.when(checkout, "checkout").otherwise("view").alias("kind"),
        F.when(checkout, F.col("visit_id")).alias("visit_id"),
        missing.alias("uid"),
        F.when(checkout, F.col("show_id")).alias("show_id"),
        F.col("event_ts").alias("ts"),
    )
    orders = purchases.select(
        F.lit("order").alias("kind"), missing.alias("visit_id"), "uid", "show_id",
        F.col("buy_ts").alias("ts"))
    return views.unionByName(orders)


def _condensed(batch: DataFrame) -> DataFrame:
    """One row per checkout and order of a batch, and one for all of its other views."""
    bought = F.when(F.col("kind") == "order", F.col("ts")).alias("buy_ts")
    return batch.groupBy("kind", "visit_id", "uid", "show_id", bought).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _latest_view(new: DataFrame, stored: DataFrame | None, _) -> DataFrame:
    """The time up to which page views are known."""
    seen = new.where(F.col("kind") != "order").select("last_ts")
    if stored is not None:
        seen = seen.unionByName(stored)
    return seen.agg(F.max("last_ts").alias("last_ts"))


def start_checkouts(
    spark: SparkSession, views_dir: str, orders_dir: str, target: str, checkpoint_dir: str,
    once: bool = True, files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the stream from the landing folders of page views and orders into ``target``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, target, batch_id,
                    accept=lambda _: _condensed(batch), update=_latest_view)

    records = checkout_records(
        landed(spark, views_dir, "page_events", files_per_batch),
        landed(spark, orders_dir, "purchases", files_per_batch))
    return run_batches(records, handle, checkpoint_dir, once)


def abandoned_checkouts(spark: SparkSession, target: str, visits: DataFrame) -> DataFrame:
    """Checkouts at ``target`` whose visitor ordered nothing for that show within a day.

    Those with time left at the latest page view are still open and left out.
    """
    seen = read_seen(spark, target)
    deadline = F.col("checkout_ts") + F.expr(PATIENCE)
    over = seen.where(F.col("kind") == "checkout").groupBy("visit_id", "show_id").agg(
        F.min("first_ts").alias("checkout_ts")
    ).join(F.broadcast(read_result(spark, target)), deadline <= F.col("last_ts"))
    visitors = dedup_visits(visits.select("visit_id", "uid", "loaded_at"))
    orders = seen.where(F.col("kind") == "order").select(
        F.col("uid").alias("_uid"), F.col("show_id").alias("_show"), "buy_ts")
    return over.join(visitors, "visit_id").join(
        orders,
        (F.col("uid") == F.col("_uid")) & (F.col("show_id") == F.col("_show"))
        & F.col("buy_ts").between(F.col("checkout_ts"), deadline),
        "left_anti",
    ).select(*CHECKOUT_COLUMNS)


ABANDONED_CHECKOUTS_SQL = "WITH " + CLEAN_VISITS_SQL + """,
c AS (SELECT visit_id, show_id, min(event_ts) AS checkout_ts FROM page_events
      WHERE page = 'checkout' AND show_id IS NOT NULL GROUP BY 1, 2)
SELECT c.visit_id, c.show_id, v.uid, c.checkout_ts
FROM c JOIN clean_visits v ON c.visit_id = v.visit_id
WHERE c.checkout_ts + INTERVAL 24 HOURS <= (SELECT max(event_ts) FROM page_events)
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.uid = v.uid AND p.show_id = c.show_id
                  AND p.buy_ts BETWEEN c.checkout_ts AND c.checkout_ts + INTERVAL 24 HOURS)"""
