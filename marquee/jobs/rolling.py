"""Distinct visitors over any range of dates, from a small table of daily sketches.

The table holds one HyperLogLog sketch of visitor ids per day and device, whatever the number of
visitors. Sketches of several days merge into the sketch of all their visitors, each counted once,
and merging one twice changes nothing. So loads may overlap, and any range is covered by just two
blocks of 1, 2, 4, ... days that may overlap too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.normalize import clean_device
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import Tables

# 2**14 registers: estimates are off by 0.8% as a rule and take 16 kB each.
SKETCH_SIZE = 14
# Lengths in days of the ranges that the dashboard shows for every date.
SPANS = (7, 28, 90)
ALL_DEVICES = "all"
# Loads after which the table's rows are merged into one per day and device.
MOST_LOADS = 60


def daily_sketches(visits: DataFrame) -> DataFrame:
    """(day, device, visitors): a sketch of the visitor ids of each day and device."""
    return visits.groupBy(
        F.to_date("start_ts").alias("day"), clean_device("device").alias("device")
    ).agg(F.hll_sketch_agg("uid", SKETCH_SIZE).alias("visitors"))


def merged(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("visitors").alias("visitors"))


def add_visits(visits: DataFrame, target: str) -> None:
    """Add the visits loaded since the last call to the audience table at ``target``.

    Visits with the very load time at which the last call ended are read again, as more of them
    may have come; that does no harm. An interrupted call leaves the table as it was.
    """
    spark = visits.sparkSession
    found = store.commits(spark, target)
    mark = store.prop(found[-1] if found else None, "loaded_to")
    if mark:
        visits = visits.where(F.col("loaded_at") >= F.lit(mark).cast("timestamp_ntz"))
    last = visits.agg(F.max("loaded_at").cast("string")).first()[0]
    if found and last is None:
        return
    props = {"loaded_to": last or ""}
    store.commit(daily_sketches(visits).coalesce(8), target, "append", props, found=found)
    if len(store.live_commits(spark, target)) > MOST_LOADS:
        store.commit(merged(store.read_table(spark, target), "day", "device").coalesce(8), target,
                     "snapshot", props)


def dashboard_ranges(days: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """(first_day, last_day): the ranges of ``spans`` days that end on each day of ``days``,
    without those that start before the first one."""
    start = days.agg(F.min("day").alias("start"))
    ranges = days.select("day").distinct().select(
        F.explode(F.array(*[F.date_sub("day", n - 1) for n in spans])).alias("first_day"),
        F.col("day").alias("last_day"))
    return ranges.join(F.broadcast(start), F.col("first_day") >= F.col("start")).drop("start")


def visitors_in(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """(first_day, last_day, device, visitors) for ``ranges``, estimated from the sketches alone.

    Devices without visits in a range have no row; ``all`` stands for all devices together. A
    range of n days is the union of two blocks of 2**k days, the largest that fit, at its two ends.
    """
    devices = F.explode(F.array(F.col("device"), F.lit(ALL_DEVICES))).alias("device")
    block = merged(sketches.select("day", devices, "visitors"), "day", "device")
    level = F.floor(F.log2(F.datediff("last_day", "first_day") + 1)).cast("int")
    ranges = ranges.distinct().withColumn("level", level)
    longest = ranges.agg(F.max("level")).first()[0] or 0
    blocks = block.withColumn("level", F.lit(0))
    for n in range(1, longest + 1):
        begins = F.explode(F.array(F.col("day"), F.date_sub("day", 2 ** (n - 1)))).alias("day")
        block = merged(block.select(begins, "device", "visitors"), "day", "device")
        blocks = blocks.unionByName(block.withColumn("level", F.lit(n)))
    ends = F.array(F.col("first_day"), F.expr("date_sub(last_day, cast(power(2, level) as int) - 1)"))
    covered = ranges.withColumn("day", F.explode(F.array_distinct(ends))).join(
        blocks, ["level", "day"])
    return merged(covered, "first_day", "last_day", "device").select(
        "first_day", "last_day", "device", F.hll_sketch_estimate("visitors").alias("visitors"))


def rolling_audience(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
) -> DataFrame:
    """Bring the audience table at ``out_dir`` up to date and read distinct visitors from it.

    ``ranges`` lists first and last days, both included; by default they are the 7, 28 and 90 days
    up to every date with visits.
    """
    target = out_dir or fresh_work_dir(spark, "daily-audience")
    add_visits(Tables(spark, root).visits, target)
    sketches = store.read_table(spark, target)
    wanted = dashboard_ranges(sketches) if ranges is None else spark.createDataFrame(
        list(ranges), "first_day date, last_day date")
    return visitors_in(sketches, wanted)


# Exact visitors of the default ranges, which the estimates are measured against.
EXACT_ROLLING_AUDIENCE_SQL = """
WITH d AS (SELECT DISTINCT CAST(start_ts AS DATE) AS day, uid,
                  CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device)) END
                    AS device FROM visits),
r AS (SELECT DISTINCT day - (n - 1) AS first_day, day AS last_day
      FROM d, (VALUES (7), (28), (90)) s(n)
      WHERE day - (n - 1) >= (SELECT min(day) FROM d))
SELECT CAST(first_day AS DATE) AS first_day, last_day, device, count(DISTINCT uid) AS visitors
FROM r JOIN d ON day BETWEEN first_day AND last_day GROUP BY ALL
UNION ALL
SELECT CAST(first_day AS DATE), last_day, 'all', count(DISTINCT uid)
FROM r JOIN d ON day BETWEEN first_day AND last_day GROUP BY ALL"""
