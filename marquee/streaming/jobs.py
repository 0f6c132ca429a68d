"""Streaming panels: session counts per day and device, and revenue per hour.

Both read a landing folder of raw Parquet files as a stream, in arrival order, and fold every micro-batch into committed tables through ``marquee.streaming.upsert``,
so a restart continues from Spark's checkpoint without counting anything twice.

* Session counts: a micro-batch keeps the earliest copy of each visit_id, drops ids already
  accepted, and appends the rest to ``seen`` (partitioned by visit_date). The days it touched
  are recounted from ``seen``: distinct visitors cannot be added up across batches, and the
  partitioning limits the recount to those days. Late records simply touch an older day.
* Hourly revenue: a micro-batch keeps valid orders with ids not yet accepted (``seen`` is
  partitioned by order day) and adds their hourly sums to the stored hours; these measures
  are additive, so nothing is re-read.

In both, the check against accepted ids reads only the days the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.normalize import clean_device
from marquee.operators.dedup import earliest_per_key
from marquee.plans.clean import valid_orders
from marquee.sources.tables import SCHEMAS
from marquee.sources.store import touched_values
from marquee.streaming.upsert import apply_batch

VISIT_COUNT_COLUMNS = ("visit_date", "device", "visits", "visitors")
HOURLY_COLUMNS = ("hour_start", "orders", "tickets", "revenue_rub")


# Files a micro-batch takes at most.
FILES_PER_BATCH = 1000


def landed(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_batches(stream: DataFrame, handler, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- session counts ----------------------------------------------------------------------------

def accept_visits(batch: DataFrame, seen_on) -> DataFrame:
    """The batch's visits not accepted before, earliest copy each, in counting form.

    Copies of a record share its event time, hence its day, so a copy can only collide with
    accepted keys of the same day: ``seen_on`` reads only the days the batch touches, so the
    anti-join's cost follows the batch rather than the stored history (None: nothing seen).
    """
    first = earliest_per_key(batch, ["visit_id"], "loaded_at").select(
        "visit_id", "uid", F.to_date("start_ts").alias("visit_date"),
        clean_device("device").alias("device"),
    )
    seen = None
    if seen_on is not None:
        seen = seen_on(touched_values(batch.select(F.to_date("start_ts").alias("d")), "d"))
    if seen is not None:
        first = first.join(seen.select("visit_date", "visit_id"),
                           ["visit_date", "visit_id"], "left_anti")
    return first


def recount_days(new: DataFrame, seen_on, counts: DataFrame | None) -> DataFrame:
    """Stored counts with every day touched by ``new`` recounted from the accepted records.

    ``seen_on`` reads only the touched days' partitions; the days (at most one row per
    calendar day) are broadcast to drop their old counts.
    """
    touched = touched_values(new, "visit_date")
    days = F.broadcast(new.select("visit_date").distinct())
    source = seen_on(touched)
    if source is None:  # nothing new: the recount is empty
        source = new
    recounted = (
        source
        .groupBy("visit_date", "device")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").alias("visitors"))
    )
    if counts is None:
        return recounted.select(*VISIT_COUNT_COLUMNS)
    kept = counts.join(days, "visit_date", "left_anti").select(*VISIT_COUNT_COLUMNS)
    return kept.unionByName(recounted.select(*VISIT_COUNT_COLUMNS))


def visit_counts_handler(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        apply_batch(
            spark, target, batch_id,
            accept=lambda seen_on: accept_visits(batch, seen_on),
            update=lambda new, counts, seen_on: recount_days(new, seen_on, counts),
            partition_by=("visit_date",),
        )
    return handle


def start_visit_counts(
    spark: SparkSession, landing_dir: str, target: str, checkpoint_dir: str, once: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the session-count stream from ``landing_dir`` into tables under ``target``."""
    stream = landed(spark, landing_dir, "visits", files_per_batch)
    return run_batches(stream, visit_counts_handler(target.rstrip("/")), checkpoint_dir, once)


# --- hourly revenue ----------------------------------------------------------------------------

def accept_orders(batch: DataFrame, fx_rates: DataFrame, seen_on) -> DataFrame:
    """The batch's valid orders with rouble revenue whose purchase_id was not accepted before.

    As for visits, only accepted orders of the days the batch touches are read.
    """
    orders = valid_orders(batch, fx_rates).select(
        "purchase_id", "buy_date", "buy_ts", "tickets", "revenue_rub"
    )
    seen = None
    if seen_on is not None:
        seen = seen_on(touched_values(batch.select(F.to_date("buy_ts").alias("d")), "d"))
    if seen is not None:
        orders = orders.join(seen.select("buy_date", "purchase_id"),
                             ["buy_date", "purchase_id"], "left_anti")
    return orders


def add_hours(new: DataFrame, hourly: DataFrame | None, seen_on=None) -> DataFrame:
    """Stored hourly sums plus those of the new orders; revenue stays NULL while all are NULL."""
    delta = new.groupBy(F.date_trunc("hour", "buy_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    if hourly is None:
        return delta.select(*HOURLY_COLUMNS)
    a, b = hourly.alias("a"), delta.alias("b")
    both = a.join(b, "hour_start", "full")

    def add(c: str):
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(
            F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
        )

    return both.select(
        "hour_start",
        add("orders").cast("bigint").alias("orders"),
        add("tickets").cast("bigint").alias("tickets"),
        add("revenue_rub").cast("double").alias("revenue_rub"),
    )


def revenue_handler(target: str, read_rates: Callable[[], DataFrame]):
    """Rates are read for each batch, so those published while the stream runs count."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(
            batch.sparkSession, target, batch_id,
            accept=lambda seen_on: accept_orders(batch, read_rates(), seen_on),
            update=add_hours,
            partition_by=("buy_date",),
        )
    return handle


def start_revenue_hourly(
    spark: SparkSession,
    landing_dir: str,
    read_rates: Callable[[], DataFrame],
    target: str,
    checkpoint_dir: str,
    once: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the hourly-revenue stream from ``landing_dir`` into tables under ``target``."""
    stream = landed(spark, landing_dir, "purchases", files_per_batch)
    return run_batches(stream, revenue_handler(target.rstrip("/"), read_rates), checkpoint_dir, once)
