"""Table-writing jobs: results against SQL, and the merge, rerun and resume properties."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.jobs import daily, export, incremental, ingest, publish
from marquee.sources import store
from marquee.sources.tables import SCHEMAS, Tables, read_table
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _copy_tables(spark, src, dst, names, where=None):
    """Write a filtered copy of raw tables: an earlier state of the feed, made for the test."""
    for name in names:
        df = read_table(spark, src, name)
        if where and name in where:
            df = df.where(where[name])
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_ingest_visits_rerun_gives_same_table(spark, sf0001, tmp_path):
    first = _rows(ingest.ingest_visits(spark, sf0001, str(tmp_path)))
    second = _rows(ingest.ingest_visits(spark, sf0001, str(tmp_path)))
    assert first == second
    bad = ingest.quarantined_visits(spark, str(tmp_path))
    reasons = {r.bad_reason for r in bad.select("bad_reason").distinct().collect()}
    assert reasons <= {"null_end_ts", "end_before_start"} and reasons


def test_ingest_purchases_ignores_status_case_and_padding(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _copy_tables(spark, sf0001, src, ["fx_rates"])
    # Made up for the test: the same orders with statuses re-cased and padded.
    read_table(spark, sf0001, "purchases").withColumn(
        "status", F.concat(F.lit("  "), F.upper("status"), F.lit(" "))
    ).write.parquet(os.path.join(src, "purchases.parquet"))
    plain = _rows(ingest.ingest_purchases(spark, sf0001, str(tmp_path / "a")))
    noisy = _rows(ingest.ingest_purchases(spark, src, str(tmp_path / "b")))
    assert plain == noisy


def test_ad_spend_two_loads_equal_one(spark, sf001, tmp_path):
    mid = read_table(spark, sf001, "ad_spend").agg(
        F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)
    ).first()[0]
    cut = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=mid)).isoformat(sep=" ")
    target = str(tmp_path / "two")
    ingest.load_costs(spark, sf001, target, loaded_through=cut)
    ingest.load_costs(spark, sf001, target)
    assert _rows(store.read_table(spark, target)) == _rows(ingest.ingest_ad_spend(spark, sf001))


def _feed_split(spark, root):
    feed = read_table(spark, root, "show_changes")
    mid = feed.agg(F.percentile_approx(F.unix_micros(F.col("updated_at").cast("timestamp")),
                                       0.5)).first()[0]
    cut = F.unix_micros(F.col("updated_at").cast("timestamp")) <= mid
    return feed.where(cut), feed.where(~cut)


@pytest.mark.parametrize("days", [20, 90])
def test_incremental_load_resumes_without_loss(spark, sf0001, tmp_path, days):
    target = str(tmp_path / "inc")
    step = dt.timedelta(days=days)
    first = incremental.run_incremental_load(spark, sf0001, target, step, max_batches=2)
    assert first == 2
    incremental.run_incremental_load(spark, sf0001, target, step)
    assert incremental.run_incremental_load(spark, sf0001, target, step) == 0
    got = store.read_table(spark, f"{target}/sessions").select(*ingest.CLEAN_VISIT_COLUMNS)
    assert _rows(got) == _rows(ingest.ingest_visits(spark, sf0001))


def test_daily_refresh_upserts_changed_days(spark, sf0001, tmp_path):
    names = ["visits", "purchases", "ad_spend", "fx_rates"]
    early = str(tmp_path / "early")
    os.makedirs(early)
    cut = F.col("loaded_at") <= F.lit("2026-01-15 00:00:00").cast("timestamp_ntz")
    _copy_tables(spark, sf0001, early, names,
                 where={"visits": cut, "purchases": cut, "ad_spend": cut})
    target = str(tmp_path / "daily")
    daily.refresh_daily(spark, early, target)
    daily.refresh_daily(spark, sf0001, target)
    once = _rows(daily.daily_metrics_refresh(spark, sf0001))
    assert _rows(store.read_table(spark, target)) == once
    daily.refresh_daily(spark, sf0001, target)
    assert _rows(store.read_table(spark, target)) == once


def test_daily_refresh_counts_rates_that_arrive_late(spark, sf0001, tmp_path):
    names = ["visits", "purchases", "ad_spend", "fx_rates"]
    early = str(tmp_path / "early")
    os.makedirs(early)
    known = F.col("rate_date") <= F.lit("2026-02-10").cast("date")
    _copy_tables(spark, sf0001, early, names, where={"fx_rates": known})
    target = str(tmp_path / "daily")
    daily.refresh_daily(spark, early, target)
    before = _rows(store.read_table(spark, target))
    daily.refresh_daily(spark, sf0001, target)
    assert _rows(store.read_table(spark, target)) == _rows(daily.daily_metrics_refresh(spark, sf0001))
    assert _rows(store.read_table(spark, target)) != before


def test_store_reads_commits_without_rows(spark, tmp_path):
    target = str(tmp_path / "t")
    day = F.lit("2026-01-01").cast("date").alias("day")
    none = spark.range(3).select("id", day).where("id > 5")
    done = store.commit(none, target, "append", partition_by=("day",))
    assert store.read_commit(spark, target, done).count() == 0
    assert store.read_table(spark, target).dtypes == [("id", "bigint"), ("day", "date")]
    store.commit(spark.range(2).select("id", day), target, "append", partition_by=("day",))
    assert store.read_table(spark, target).count() == 2


def test_store_ignores_uncommitted_folders(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.range(3)
    store.commit(df, target)
    # A folder with data but no meta, as a crashed write leaves it.
    spark.range(100).write.parquet(os.path.join(target, "data", "commit=c0000000002-crashed"))
    assert store.read_table(spark, target).count() == 3
    store.commit(spark.range(5, 7), target, "append")
    assert sorted(r.id for r in store.read_table(spark, target).collect()) == [0, 1, 2, 5, 6]
    assert set(SCHEMAS)


def test_partition_read_takes_only_live_commits_and_asked_days(spark, tmp_path):
    target = str(tmp_path / "p")
    day = F.expr("date_add(DATE'2026-01-01', CAST(id % 3 AS INT))").alias("day")
    old = spark.range(6).select("id", day)
    store.commit(old, target, "append", partition_by=("day",))
    # A snapshot replaces the rows above; appends after it add to it.
    store.commit(spark.range(10, 13).select("id", day), target, "snapshot", partition_by=("day",))
    store.commit(spark.range(20, 23).select("id", day), target, "append", partition_by=("day",))
    # A crashed write of the same layout: data but no meta.
    spark.range(100, 103).select("id", day).write.partitionBy("day").parquet(
        os.path.join(target, "data", "commit=c0000000004-crashed"))
    got = store.read_partitions(spark, target, "day", [dt.date(2026, 1, 1), dt.date(2026, 1, 3)])
    assert sorted(r.id for r in got.collect()) == [11, 12, 20, 21]
    assert sorted(store.touched_values(got, "day")) == [dt.date(2026, 1, 1), dt.date(2026, 1, 3)]
    assert store.read_partitions(spark, target, "day", [dt.date(2025, 1, 1)]) is None
    assert store.read_partitions(spark, target, "day", []) is None


def test_export_equals_the_panels_over_raw_tables(spark, sf0001, tmp_path):
    """Panels read the published tables; nothing may change by that."""
    rows = {r.panel: r for r in export.dashboard_extract_export(spark, sf0001, str(tmp_path)).collect()}
    panels = {name: query(spark, sf0001) for name, query in export.PANELS.items()}
    panels |= {name: query(Tables(spark, sf0001)) for name, query in export.DELIVERY_PANELS.items()}
    assert set(rows) == set(panels)
    for name, panel in panels.items():
        written = spark.read.parquet(rows[name].path)
        assert written.count() == rows[name].rows
        if not name.startswith("approx_"):
            assert_equal_rows(written, panel, name)


def test_rows_that_arrive_during_an_export_are_in_no_panel(spark, sf0001, tmp_path):
    for name in SCHEMAS:
        read_table(spark, sf0001, name).limit(50).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    raw = Tables(spark, str(tmp_path)).opened(*SCHEMAS)
    before = {name: query(raw).collect() for name, query in export.DELIVERY_PANELS.items()}
    for name in publish.FEEDS:
        read_table(spark, sf0001, name).limit(80).write.mode("append").parquet(
            f"{tmp_path}/{name}.parquet")
    for name, query in export.DELIVERY_PANELS.items():
        assert sorted(query(raw).collect(), key=repr) == sorted(before[name], key=repr)
    version = publish.publish(spark, str(tmp_path), f"{tmp_path}/clean", tables=raw)
    assert spark.read.parquet(f"{version}/visits.parquet").count() <= 50


def assert_equal_rows(got, expected, name):
    def plain(df):
        rows = [[f"{v:.6g}" if isinstance(v, float) else repr(v) for v in r] for r in df.collect()]
        return sorted(rows)
    assert plain(got) == plain(expected), name


def test_publishing_again_changes_no_clean_table(spark, odd_root, tmp_path):
    target = str(tmp_path)
    first = publish.publish(spark, odd_root, target)
    assert publish.latest_version(spark, target) == first
    second = publish.publish(spark, odd_root, target)
    assert publish.latest_version(spark, target) == second != first
    for name in publish.FEEDS:
        a, b = (spark.read.parquet(f"{v}/{name}.parquet") for v in (first, second))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    clean = spark.read.parquet(f"{second}/visits.parquet").where("quarantine = 'no'")
    assert_same_rows(clean.drop("quarantine"), odd_root, ingest.INGEST_VISITS_SQL)


def test_publishing_empty_feeds_gives_zeros(spark, sf0001, tmp_path):
    for name in (*publish.FEEDS, "fx_rates"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    counts = publish.publish_clean_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in counts) == sorted((name, 0, 0, 0) for name in publish.FEEDS)


def test_folding_keeps_rows_progress_and_later_merges(spark, sf0001, tmp_path, monkeypatch):
    target, month = str(tmp_path), dt.timedelta(days=30)
    monkeypatch.setattr(incremental, "FOLD_AFTER", 3)
    assert incremental.run_incremental_load(spark, sf0001, target, month, max_batches=6) == 6
    live = store.live_commits(spark, f"{target}/sessions")
    assert len(live) <= 4 and "gathers" in live[0].props
    before = store.read_table(spark, f"{target}/sessions")
    mark = incremental.loaded_through(spark, target)
    incremental.fold_batches(spark, target)
    after = store.read_table(spark, f"{target}/sessions")
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert incremental.loaded_through(spark, target) == mark
    commits = len(store.commits(spark, f"{target}/sessions"))
    incremental.fold_batches(spark, target)
    assert len(store.commits(spark, f"{target}/sessions")) == commits
    incremental.run_incremental_load(spark, sf0001, target, month)
    whole = store.read_table(spark, f"{target}/sessions").select(*ingest.CLEAN_VISIT_COLUMNS)
    assert_same_rows(whole, sf0001, ingest.INGEST_VISITS_SQL)


def test_batches_are_given_only_their_own_records(spark, sf0001, tmp_path, monkeypatch):
    raw, given = read_table(spark, sf0001, "visits"), []
    monkeypatch.setattr(incremental, "load_batch", lambda _, records, *rest: given.append(
        (records.count(), *rest[1:3])))
    loaded = incremental.run_incremental_load(spark, sf0001, str(tmp_path), dt.timedelta(days=90))
    assert loaded == len(given) > 3
    assert sum(count for count, _, _ in given) == raw.count()
    for count, lo, hi in given:
        after = F.lit(True) if lo is None else F.col("loaded_at") > F.lit(lo).cast("timestamp_ntz")
        assert count == raw.where(after & (F.col("loaded_at") <= F.lit(hi).cast("timestamp_ntz"))).count()


def test_folding_copies_only_recent_rows(spark, tmp_path):
    target, written = str(tmp_path), []
    found: list = []
    for n in range(14):
        found = store.fold_recent(spark, target, most=2, found=found)
        found.append(store.commit(spark.range(n, n + 1).coalesce(1), target, "append",
                                  {"mark": str(n)}, found=found))
        written.append(found)
    assert sorted(r.id for r in store.read_table(spark, target).collect()) == list(range(14))
    assert store.last_commit(spark, target).props["mark"] == "13"
    gathered = [len(c.props["gathers"].split(",")) for c in found if "gathers" in c.props]
    assert set(gathered) == {3} and len(store.live_commits(spark, target)) <= 6


def test_folded_months_hold_few_files(spark, sf0001, tmp_path):
    raw = str(tmp_path / "raw")
    visits = read_table(spark, sf0001, "visits").where("loaded_at < timestamp_ntz'2025-07-10'")
    visits.write.parquet(f"{raw}/visits.parquet")
    rows = incremental.fold_session_batches(spark, raw, str(tmp_path / "out"))
    assert_same_rows(rows.drop("files_before", "files_after"), sf0001, f"""
        WITH visits AS (SELECT * FROM visits WHERE loaded_at < '2025-07-10')
        SELECT CAST(date_trunc('month', start_ts) AS DATE) AS visit_month, count(*) AS visits,
               count(DISTINCT uid) AS visitors, sum(duration_s)::BIGINT AS duration_s
        FROM ({ingest.INGEST_VISITS_SQL}) GROUP BY 1""")
    assert all(r.files_after <= min(r.files_before, 31) for r in rows.collect())


def test_published_visits_lie_together_by_visitor(spark):
    """Each visit once, its first copy, and a visitor's visits next to each other."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, i % 7, "touch", 1, 1, start + dt.timedelta(days=i), None, "/",
             dt.datetime(2026, 9, 1) + dt.timedelta(days=copy))
            for i in range(100) for copy in range(1 + i % 3)]
    published = publish.visits_by_visitor(spark.createDataFrame(rows, SCHEMAS["visits"])).collect()
    assert sorted(r.visit_id for r in published) == list(range(100))
    assert {r.loaded_at for r in published} == {dt.datetime(2026, 9, 1)}
    visitors = [r.uid for r in published]
    assert visitors == sorted(visitors)
