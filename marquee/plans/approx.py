"""Fast tiles from sketches: approximate distinct visitors, length quantiles and top pages.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries; both are
aggregate buffers of fixed size that merge map-side, so a day or a device-month costs the same
small state whatever its row count, and a hot crawler id never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import period_start
from marquee.functions.normalize import device_or_unknown, landing_page
from marquee.plans.audience import sessions, with_duration
from marquee.sources.tables import Tables

# Relative standard deviation asked of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_users(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct uid per UTC date of start_ts, at least 1 on a day with visits.

    Repeated deliveries of a record carry the same uid, so the raw rows can be counted
    without de-duplication: the sketch ignores repeats.
    """
    per = visits.groupBy(F.to_date("start_ts").alias("visit_date")).agg(
        F.approx_count_distinct("uid", rsd).alias("_est")
    )
    return per.select("visit_date", F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias(
        "approx_users"
    ))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per day (about 1 % standard error)."""
    return approx_daily_users(Tables(spark, root).visits)


# Exact counts for checking the estimates.
APPROX_DAILY_UNIQUE_VISITORS_EXACT_SQL = """
SELECT CAST(start_ts AS DATE) AS visit_date, count(DISTINCT uid) AS users
FROM visits GROUP BY 1"""


def approx_length_quantiles(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    timed = with_duration(visits)
    per = timed.groupBy(
        period_start("visit_date", "month").alias("month_start"),
        device_or_unknown("device").alias("device"),
    ).agg(F.percentile_approx("duration_s", list(QUANTILES), accuracy).alias("_q"))
    return per.select(
        "month_start",
        "device",
        *[F.col("_q")[i].cast("bigint").alias(f"p{round(q * 100)}_s")
          for i, q in enumerate(QUANTILES)],
    )


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile session length per month and device."""
    return approx_length_quantiles(sessions(Tables(spark, root).visits))


def top_pages(visits: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent landing pages (query string and trailing ``/`` removed).

    Counting is a per-page aggregate that combines map-side before the shuffle, so only one
    row per distinct page and partition moves; the top k is a distributed take-ordered. The
    counts it reports are exact, which is within any estimation tolerance.
    """
    counts = visits.groupBy(landing_page("entry_path").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return counts.orderBy(F.col("sessions").desc(), F.col("page").asc()).limit(k)


def approx_top_entry_paths(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k most frequent landing pages of clean sessions, with session counts."""
    return top_pages(sessions(Tables(spark, root).visits), k)


# Exact per-page session counts of clean visits, for checking the top-k report.
PAGE_SESSIONS_EXACT_SQL = """
WITH clean_visits AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at) = 1
), p AS (SELECT regexp_replace(split_part(entry_path, '?', 1), '/+$', '') AS page
         FROM clean_visits)
SELECT CASE WHEN page = '' THEN '/' ELSE page END AS page, count(*) AS sessions
FROM p GROUP BY 1"""
