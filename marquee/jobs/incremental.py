"""Incremental session load: raw visits merged batch by batch, in order of arrival.

Each batch holds the records loaded in one window of ``loaded_at``. A batch is de-duplicated
(earliest copy per visit_id), stripped of visit_ids the tables already hold (the stored copy
arrived earlier, so it wins) and appended: good sessions to ``sessions``, bad ones to
``quarantine``. The batch's upper ``loaded_at`` bound is recorded with the sessions commit;
a restarted run reads it and continues with the next batch, so nothing is loaded twice or
skipped. Because stored rows never change, the upsert by visit_id is an append of new keys,
and each batch reads only the (visit_date, visit_id) columns of the stored days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.ingest import (
    CLEAN_VISIT_COLUMNS,
    INGEST_VISITS_SQL,
    classify_visits,
    write_visit_tables,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.store import touched_values
from marquee.sources.tables import Tables

PROGRESS_KEY = "loaded_through"
TABLES = ("quarantine", "sessions")
Found = dict[str, list[store.Commit]]
# Batches after which the stored appends are folded together.
FOLD_AFTER = 100


def _known_ids(spark: SparkSession, target: str, days: list, found: Found) -> DataFrame | None:
    """Stored (visit_date, visit_id) of the given days, from both tables; None if none."""
    parts = [
        store.read_partitions(spark, f"{target}/{name}", "visit_date", days, found[name])
        for name in TABLES
    ]
    ids = [p.select("visit_date", "visit_id") for p in parts if p is not None]
    if not ids:
        return None
    out = ids[0]
    for more in ids[1:]:
        out = out.unionByName(more)
    return out


def _ntz(value: dt.datetime):
    """A zone-less timestamp literal (wall clock as written, independent of any time zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def load_batch(spark: SparkSession, raw: DataFrame, target: str, lo, hi, found: Found) -> None:
    """Merge records with ``lo < loaded_at <= hi`` into the tables at ``target``.

    ``found`` holds the commits of both tables and gets those of the batch.
    """
    window = F.col("loaded_at") <= _ntz(hi)
    if lo is not None:
        window = window & (F.col("loaded_at") > _ntz(lo))
    batch_rows = raw.where(window)
    classified = classify_visits(batch_rows)
    # Copies of a visit share its start, so only stored ids of the batch's visit days can
    # collide; the tables are partitioned by visit_date and only those days' folders are
    # listed and read, so a batch's cost follows its own days, not the stored history.
    days = touched_values(batch_rows.select(F.to_date("start_ts").alias("d")), "d")
    known = _known_ids(spark, target, days, found)
    if known is not None:
        classified = classified.join(known, ["visit_date", "visit_id"], "left_anti")
    write_visit_tables(classified, target, {PROGRESS_KEY: hi.isoformat()}, kind="append",
                       partition_by=("visit_date",), found=found)


def split_arrivals(raw: DataFrame, start: dt.datetime, batch: dt.timedelta, count: int) -> DataFrame:
    """Records of the ``count`` batches after ``start``, stored by batch with its number, ``batch_no``.

    Deliveries are not ordered by ``loaded_at``, so each batch would otherwise scan all of them.
    """
    width = batch // dt.timedelta(microseconds=1)
    since = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(
        _ntz(start).cast("timestamp"))
    numbered = raw.where(
        (F.col("loaded_at") > _ntz(start)) & (F.col("loaded_at") <= _ntz(start + count * batch))
    ).withColumn("batch_no", F.floor((since - 1) / width).cast("int"))
    path = fresh_work_dir(raw.sparkSession, "arrivals")
    numbered.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(path)
    return raw.sparkSession.read.schema(numbered.schema).parquet(path)


def loaded_through(spark: SparkSession, target: str) -> dt.datetime | None:
    mark = store.prop(store.last_commit(spark, f"{target}/sessions"), PROGRESS_KEY)
    return dt.datetime.fromisoformat(mark) if mark else None


def fold_batches(
    spark: SparkSession, target: str, most: int = 1, found: Found | None = None
) -> Found:
    """Fold the batches of both tables together once there are more than ``most``.

    Returns the commits of both tables.
    """
    return {
        name: store.fold(
            spark, f"{target}/{name}", ("visit_date",), most, found[name] if found else None)
        for name in TABLES
    }


def run_incremental_load(
    spark: SparkSession,
    root: str,
    target: str,
    batch: dt.timedelta = dt.timedelta(days=30),
    max_batches: int | None = None,
) -> int:
    """Load the batches not yet committed at ``target``; returns how many were loaded.

    The first batch starts on the Monday of the earliest record.
    ``max_batches`` stops early (a scheduled run that handles a bounded amount of work); the
    next call resumes after the last committed batch.
    """
    raw = Tables(spark, root).visits
    bounds = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds.hi is None:
        if not store.commits(spark, f"{target}/sessions"):  # readers find an empty table
            write_visit_tables(classify_visits(raw), target, {}, kind="append",
                               partition_by=("visit_date",))
        return 0
    done = loaded_through(spark, target)
    lo = done
    monday = dt.datetime.combine(bounds.lo.date(), dt.time()) - dt.timedelta(bounds.lo.weekday())
    start = done if done is not None else monday - dt.timedelta(microseconds=1)
    count = 0
    found = None
    due = max(-((start - bounds.hi) // batch), 0)
    due = due if max_batches is None else min(due, max_batches)
    arrivals = split_arrivals(raw, start, batch, due) if due > 1 else None
    while start < bounds.hi and (max_batches is None or count < max_batches):
        hi = min(start + batch, bounds.hi)
        found = {
            name: store.fold_recent(spark, f"{target}/{name}", ("visit_date",), FOLD_AFTER,
                                    found[name] if found else None) for name in TABLES}
        records = raw if arrivals is None else arrivals.where(
            F.col("batch_no") == count).drop("batch_no")
        load_batch(spark, records, target, lo, hi, found)
        lo = start = hi
        count += 1
    return count


def incremental_visit_load(
    spark: SparkSession, root: str, out_dir: str | None = None, batch_days: int = 60
) -> DataFrame:
    """Load all session records batch by batch into the clean sessions table and return it."""
    target = (out_dir or fresh_work_dir(spark, "incremental-visits")).rstrip("/")
    run_incremental_load(spark, root, target, dt.timedelta(days=batch_days))
    return store.read_table(spark, f"{target}/sessions").select(*CLEAN_VISIT_COLUMNS)


# Batch-by-batch loading ends with exactly the rows of a one-shot ingest.
INCREMENTAL_VISIT_LOAD_SQL = INGEST_VISITS_SQL


# --- folding -----------------------------------------------------------------------------------

def monthly_files(sessions: DataFrame) -> DataFrame:
    """Data files that hold each month of the stored sessions."""
    return sessions.select(
        F.trunc("visit_date", "month").alias("visit_month"), F.input_file_name().alias("file")
    ).groupBy("visit_month").agg(F.count_distinct("file").alias("files"))


def fold_session_batches(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sessions week by week, fold the weeks together and describe each month."""
    target = (out_dir or fresh_work_dir(spark, "folded-visits")).rstrip("/")
    run_incremental_load(spark, root, target, dt.timedelta(days=7))
    batches = store.read_table(spark, f"{target}/sessions")
    fold_batches(spark, target)
    folded = store.read_table(spark, f"{target}/sessions")
    months = folded.groupBy(F.trunc("visit_date", "month").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("uid").alias("visitors"),
        F.sum("duration_s").alias("duration_s"),
    )
    before = monthly_files(batches).withColumnRenamed("files", "files_before")
    after = monthly_files(folded).withColumnRenamed("files", "files_after")
    return months.join(before, "visit_month").join(after, "visit_month")
