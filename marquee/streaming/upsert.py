"""Exactly-once upserts from a Structured Streaming query into committed tables.

A stream job keeps two committed tables: ``seen``, the accepted records (appended once per
micro-batch), and a small result table that is replaced per batch. Spark's checkpoint tracks
which input files each batch read and re-runs the last batch after a crash with the same
batch id. Both commits of a batch carry that id, so a re-run batch is recognised:

* result already committed for the id: nothing to do;
* only ``seen`` committed for the id: the accepted rows are read back from that commit and
  the result is brought up to date from them;
* neither: the batch is processed from scratch.

This is the standard ``foreachBatch`` upsert pattern, with the commit protocol of
``marquee.sources.store`` standing in for a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import store

BATCH_KEY = "batch_id"
# Batches whose accepted records are gathered into one commit, which bounds what a read lists.
FOLD_AFTER = 100

SeenReader = Callable[[list], DataFrame | None]


def _batch_of(c: store.Commit | None) -> int:
    value = store.prop(c, BATCH_KEY)
    return int(value) if value not in (None, "") else -1


def apply_batch(
    spark: SparkSession,
    target: str,
    batch_id: int,
    accept: Callable[[SeenReader], DataFrame],
    update: Callable[[DataFrame, DataFrame | None, SeenReader], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> None:
    """Run one micro-batch against ``{target}/seen`` and ``{target}/result``.

    ``seen`` is partitioned by ``partition_by`` (one column, a day). ``accept(seen_on)``
    returns the batch's new records, where ``seen_on(days)`` reads the stored records of those
    days only (None if there are none); ``update(new, result, seen_on)`` returns the next
    result table from the new records and the stored result (None if empty), with
    ``seen_on`` then including the new records.
    """
    seen_dir, result_dir = f"{target}/seen", f"{target}/result"
    results = store.commits(spark, result_dir)
    if _batch_of(results[-1] if results else None) >= batch_id:
        return
    seens = store.commits(spark, seen_dir)
    last_seen = seens[-1] if seens else None
    props = {BATCH_KEY: str(batch_id)}
    if _batch_of(last_seen) == batch_id:
        new = store.read_commit(spark, seen_dir, last_seen)
    else:
        seens = store.fold_recent(spark, seen_dir, partition_by, FOLD_AFTER, seens)
        new = accept(_reader(spark, seen_dir, partition_by, seens))
        done = store.commit(new, seen_dir, "append", props, partition_by, found=seens)
        new = store.read_commit(spark, seen_dir, done)
        seens = seens + [done]
    stored = store.read_table(spark, result_dir, found=results)
    nxt = update(new, stored, _reader(spark, seen_dir, partition_by, seens))
    store.commit(nxt, result_dir, "snapshot", props, found=results)


def _reader(spark: SparkSession, seen_dir: str, partition_by: tuple[str, ...], found):
    """``seen_on(days)``; without a partition column it reads the whole table."""
    def seen_on(days) -> DataFrame | None:
        if not partition_by:
            return store.read_table(spark, seen_dir, found=found)
        return store.read_partitions(spark, seen_dir, partition_by[0], days, found=found)
    return seen_on


def read_result(spark: SparkSession, target: str) -> DataFrame | None:
    return store.read_table(spark, f"{target}/result")


def read_seen(spark: SparkSession, target: str) -> DataFrame | None:
    return store.read_table(spark, f"{target}/seen")
