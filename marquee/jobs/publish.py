"""Publishing the clean tables together, as one version that every panel can read.

A version is a folder laid out like the raw tables, ``{target}/version-{id}/{table}.parquet``, so
a panel reads it when given that folder in place of the raw one. Its rows are de-duplicated and
normalised already, and the panels don't do that again. Sessions and orders that failed
validation stay in their table, apart from the others by ``quarantine``: panels that count every
session need them. A version exists once its row counts are committed to ``{target}/versions``;
until then, and if a run fails, readers get the one before. Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.ingest import clean_orders
from marquee.operators.dedup import earliest_per_key
from marquee.plans.clean import (
    CATALOGUE_SQL,
    CLEAN_VISITS_SQL,
    QUARANTINE,
    bad_visit_reason,
    clean_visit_columns,
    current_catalogue,
    final_costs,
    known_status,
    with_ctes,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import Tables, table_path

FEEDS = ("visits", "purchases", "ad_spend", "show_changes")
# Value of the quarantine column for rows that passed validation.
PASSED = "no"
COUNT_COLUMNS = ("table_name", "rows_read", "clean_rows", "quarantined")


def visits_by_visitor(visits: DataFrame) -> DataFrame:
    """One row per visit, the copy loaded first, with each visitor's visits side by side.

    Panels then combine a visitor's rows before they shuffle. Copies of a visit share its visitor
    and start, so the same shuffle brings them together; a crawler's visits are split by start.
    """
    return earliest_per_key(
        visits.repartitionByRange("uid", "start_ts"), ["uid", "start_ts", "visit_id"], "loaded_at")


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean form of every feed, with the reason why a row is set aside."""
    return {
        "visits": clean_visit_columns(visits_by_visitor(raw["visits"])).withColumn(
            QUARANTINE, F.coalesce(bad_visit_reason(), F.lit(PASSED))
        ).sortWithinPartitions(QUARANTINE, "uid"),
        "purchases": clean_orders(raw["purchases"], raw["fx_rates"]).withColumn(
            QUARANTINE, F.when(known_status(), PASSED).otherwise("unknown_status")),
        "ad_spend": final_costs(raw["ad_spend"]).withColumn(QUARANTINE, F.lit(PASSED)),
        "show_changes": current_catalogue(raw["show_changes"]).withColumn(
            "op", F.lit("upsert")).withColumn(QUARANTINE, F.lit(PASSED)),
    }


def publish(
    spark: SparkSession,
    root: str,
    target: str,
    carried: tuple[str, ...] = (),
    tables: Tables | None = None,
) -> str:
    """Publish the tables of ``root`` as the next version under ``target``; returns its folder.

    ``carried`` names further tables that the version holds as they are. Every raw table is
    opened before the first write, which fixes the files that the version is made from;
    ``tables`` are used where they are open already.
    """
    tables = tables or Tables(spark, root)
    raw = {name: getattr(tables, name) for name in {*FEEDS, "fx_rates", *carried}}
    version = f"{target.rstrip('/')}/version-{uuid.uuid4().hex}"
    counts = None
    for name, rows in clean_tables(raw).items():
        path = table_path(version, name)
        rows.write.partitionBy(QUARANTINE).parquet(path)
        passed = F.col(QUARANTINE) == PASSED
        part = spark.read.schema(rows.schema).parquet(path).agg(
            F.lit(name).alias("table_name"),
            F.lit(raw[name].count()).cast("bigint").alias("rows_read"),
            F.count_if(passed).alias("clean_rows"),
            F.count_if(~passed).alias("quarantined"),
        )
        counts = part if counts is None else counts.unionByName(part)
    for name in carried:
        raw[name].write.parquet(table_path(version, name))
    store.commit(counts, f"{target.rstrip('/')}/versions", props={"folder": version})
    return version


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The folder to read panels from; None before the first publication."""
    return store.prop(store.last_commit(spark, f"{target.rstrip('/')}/versions"), "folder")


def publish_clean_tables(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all clean tables as one version and return the rows read, kept and set aside."""
    target = (out_dir or fresh_work_dir(spark, "clean-tables")).rstrip("/")
    publish(spark, root, target)
    return store.read_table(spark, f"{target}/versions").select(*COUNT_COLUMNS)


PUBLISH_CLEAN_TABLES_SQL = with_ctes(CLEAN_VISITS_SQL, CATALOGUE_SQL, body="""
SELECT 'visits' AS table_name, (SELECT count(*) FROM visits) AS rows_read,
       count(*) FILTER (end_ts >= start_ts) AS clean_rows,
       count(*) FILTER (end_ts IS NULL OR end_ts < start_ts) AS quarantined FROM clean_visits
UNION ALL
SELECT 'purchases', count(*),
       count(DISTINCT purchase_id)
         FILTER (lower(trim(status)) IN ('paid', 'refunded', 'cancelled', 'pending')),
       count(DISTINCT purchase_id)
         FILTER (coalesce(lower(trim(status)), '')
                 NOT IN ('paid', 'refunded', 'cancelled', 'pending')) FROM purchases
UNION ALL
SELECT 'ad_spend', count(*), count(DISTINCT (source_id, spend_date, campaign)), 0 FROM ad_spend
UNION ALL
SELECT 'show_changes', (SELECT count(*) FROM show_changes), count(*), 0 FROM catalogue""")
