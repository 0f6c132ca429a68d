"""Audience panels: active users, sessions, session length, traffic mix and visitor profiles.

Sessions are counted on the clean visits (one row per visit_id, earliest load), visitors on the
visits as delivered. One crawler id
can hold a large share of all sessions, so per-visitor work is done on pre-aggregated
(uid, day) or (uid, city) rows, never by windowing raw sessions partitioned by uid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import gap_filled, period_start
from marquee.functions.normalize import (
    clean_device,
    clean_name,
    clean_source_id,
    device_or_unknown,
    whole_seconds,
)
from marquee.operators.cubes import histogram
from marquee.operators.lookups import attach_dimensions
from marquee.operators.measures import breakdown, ratio, with_share
from marquee.plans.clean import CLEAN_VISITS_SQL, dedup_visits, with_ctes
from marquee.sources.tables import Tables


def sessions(visits: DataFrame) -> DataFrame:
    """Clean visits with their UTC visit date."""
    return dedup_visits(visits).withColumn("visit_date", F.to_date("start_ts"))


def dated_visits(visits: DataFrame) -> DataFrame:
    """Visits as delivered with their UTC visit date.

    Copies of a visit differ only in when they were loaded. What a repeated delivery cannot
    change, such as distinct visitors or a first visit, is read from here without a shuffle by
    visit.
    """
    return visits.withColumn("visit_date", F.to_date("start_ts"))


def _clean_visits(spark: SparkSession, root: str) -> DataFrame:
    return sessions(Tables(spark, root).visits)


def _dated_visits(spark: SparkSession, root: str) -> DataFrame:
    return dated_visits(Tables(spark, root).visits)


# --- active users ----------------------------------------------------------------------------

def active_users(visits: DataFrame, grain: str, period_col: str, name: str) -> DataFrame:
    """Distinct visitors per period, every period of the span present (0 when empty)."""
    dated = visits.select("uid", period_start("visit_date", grain).alias(period_col))
    per = dated.groupBy(period_col).agg(F.count_distinct("uid").alias(name))
    return gap_filled(per, period_col, grain, {name: 0}).select(period_col, name)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per UTC day (the crawler included), days without visits as 0."""
    return active_users(_dated_visits(spark, root), "day", "visit_date", "dau")


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per Monday-start week, empty weeks as 0."""
    return active_users(_dated_visits(spark, root), "week", "week_start", "wau")


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per calendar month, empty months as 0."""
    return active_users(_dated_visits(spark, root), "month", "month_start", "mau")


def _active_sql(label: str, step: str, col: str, name: str) -> str:
    return with_ctes(
        CLEAN_VISITS_SQL,
        body=f"""
, per AS (SELECT {label} AS {col}, count(DISTINCT uid) AS {name} FROM clean_visits GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min({col}), max({col}), INTERVAL {step})) AS DATE)
          AS {col} FROM per)
SELECT cal.{col}, coalesce(per.{name}, 0) AS {name} FROM cal LEFT JOIN per USING ({col})""",
    )


DAILY_ACTIVE_USERS_SQL = _active_sql("CAST(start_ts AS DATE)", "1 DAY", "visit_date", "dau")
WEEKLY_ACTIVE_USERS_SQL = _active_sql(
    "CAST(date_trunc('week', start_ts) AS DATE)", "7 DAY", "week_start", "wau"
)
MONTHLY_ACTIVE_USERS_SQL = _active_sql(
    "CAST(date_trunc('month', start_ts) AS DATE)", "1 MONTH", "month_start", "mau"
)


def stickiness(visits: DataFrame) -> DataFrame:
    """Mean DAU, WAU and MAU over periods with visits, and DAU/WAU, DAU/MAU."""
    daily = visits.groupBy("visit_date").agg(F.count_distinct("uid").alias("n"))
    weekly = visits.groupBy(period_start("visit_date", "week").alias("w")).agg(
        F.count_distinct("uid").alias("n")
    )
    monthly = visits.groupBy(period_start("visit_date", "month").alias("m")).agg(
        F.count_distinct("uid").alias("n")
    )
    d = daily.agg(F.avg("n").alias("avg_dau")).withColumn("_one", F.lit(1))
    w = weekly.agg(F.avg("n").alias("avg_wau")).withColumn("_one", F.lit(1))
    m = monthly.agg(F.avg("n").alias("avg_mau")).withColumn("_one", F.lit(1))
    # Each side is a global aggregate: exactly one row.
    out = d.join(w, "_one").join(m, "_one").drop("_one")
    return out.select(
        "avg_dau",
        "avg_wau",
        "avg_mau",
        ratio("avg_dau", "avg_wau").alias("sticky_wau"),
        ratio("avg_dau", "avg_mau").alias("sticky_mau"),
    )


def sticky_factor(spark: SparkSession, root: str) -> DataFrame:
    """Average daily audience relative to the average weekly and monthly audience."""
    return stickiness(_dated_visits(spark, root))


STICKY_FACTOR_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, d AS (SELECT avg(n) AS avg_dau FROM (SELECT count(DISTINCT uid) AS n FROM clean_visits
                                       GROUP BY CAST(start_ts AS DATE))),
w AS (SELECT avg(n) AS avg_wau FROM (SELECT count(DISTINCT uid) AS n FROM clean_visits
                                     GROUP BY date_trunc('week', start_ts))),
m AS (SELECT avg(n) AS avg_mau FROM (SELECT count(DISTINCT uid) AS n FROM clean_visits
                                     GROUP BY date_trunc('month', start_ts)))
SELECT avg_dau, avg_wau, avg_mau, avg_dau / avg_wau AS sticky_wau, avg_dau / avg_mau AS sticky_mau
FROM d, w, m""",
)


def sessions_per_user(visits: DataFrame) -> DataFrame:
    per = breakdown(
        visits, ["visit_date"],
        {"sessions": F.count(F.lit(1)), "users": F.count_distinct("uid")},
    )
    return per.withColumn("sessions_per_user", ratio("sessions", "users"))


def sessions_per_user_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, distinct visitors and sessions per visitor for each day with visits."""
    return sessions_per_user(_clean_visits(spark, root))


SESSIONS_PER_USER_DAILY_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
SELECT CAST(start_ts AS DATE) AS visit_date, count(*) AS sessions, count(DISTINCT uid) AS users,
       count(*) / count(DISTINCT uid) AS sessions_per_user
FROM clean_visits GROUP BY 1""",
)


# --- session length --------------------------------------------------------------------------

def with_duration(visits: DataFrame) -> DataFrame:
    """Whole-second durations, keeping only sessions with an end at or after the start."""
    timed = visits.withColumn("duration_s", whole_seconds("start_ts", "end_ts"))
    return timed.where(F.col("duration_s") >= 0)


def length_histogram(visits: DataFrame, width_s: int) -> DataFrame:
    out = histogram(with_duration(visits), "duration_s", width_s, lower_col="lower_s",
                    count_col="sessions")
    return out.select("bin", F.col("lower_s").cast("bigint").alias("lower_s"), "sessions")


def session_length_histogram(spark: SparkSession, root: str, width_s: int = 60) -> DataFrame:
    """Sessions per duration bin ``[k * width_s, (k + 1) * width_s)`` seconds."""
    return length_histogram(_clean_visits(spark, root), width_s)


SESSION_LENGTH_HISTOGRAM_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, d AS (SELECT CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS duration_s FROM clean_visits
        WHERE end_ts IS NOT NULL AND end_ts >= start_ts)
SELECT CAST(floor(duration_s / 60) AS BIGINT) AS bin,
       CAST(floor(duration_s / 60) AS BIGINT) * 60 AS lower_s, count(*) AS sessions
FROM d GROUP BY 1""",
)


def length_summary(visits: DataFrame) -> DataFrame:
    """Mode, median and mean duration per device and for all devices.

    Exact without collecting any group: sessions are first counted per (device, duration),
    which leaves one row per distinct second value; the median is the smallest duration whose
    cumulative count reaches half of the group, found with a window over those counts.
    """
    timed = with_duration(visits).select(clean_device("device").alias("device"), "duration_s")
    per_value = timed.groupBy("device", "duration_s").agg(F.count(F.lit(1)).alias("n"))
    overall = per_value.groupBy("duration_s").agg(F.sum("n").alias("n")).withColumn(
        "device", F.lit("all")
    )
    counts = per_value.unionByName(overall)
    group = Window.partitionBy("device")
    reached = counts.withColumn("_reached", F.sum("n").over(group.orderBy("duration_s"))).withColumn(
        "_all", F.sum("n").over(group))
    half = F.col("_reached") * 2 >= F.col("_all")
    return reached.groupBy("device").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        (F.sum(F.col("n") * F.col("duration_s")) / F.sum("n")).cast("double").alias("mean_s"),
        F.min(F.when(half, F.col("duration_s"))).cast("bigint").alias("median_s"),
        F.max_by("duration_s", F.struct(F.col("n"), -F.col("duration_s"))).cast("bigint").alias(
            "mode_s"),
    )


def typical_session_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and mode of session length in seconds, per device and for ``all``.

    Sessions without an end or ending before they start are left out; devices outside
    desktop/touch form the NULL group. The mode takes the shortest of equally common lengths;
    the median is the lower median (smallest length reached by half of the sessions).
    """
    return length_summary(_clean_visits(spark, root))


TYPICAL_SESSION_LENGTH_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, d AS (SELECT CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device))
                    END AS device,
               CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS duration_s
        FROM clean_visits WHERE end_ts IS NOT NULL AND end_ts >= start_ts),
a AS (SELECT device, duration_s FROM d UNION ALL SELECT 'all', duration_s FROM d),
c AS (SELECT device, duration_s, count(*) AS n FROM a GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY device ORDER BY duration_s) AS cum_n,
               sum(n) OVER (PARTITION BY device) AS total_n FROM c)
SELECT device, CAST(max(total_n) AS BIGINT) AS sessions,
       CAST(sum(n * duration_s) / sum(n) AS DOUBLE) AS mean_s,
       CAST(min(duration_s) FILTER (WHERE cum_n * 2 >= total_n) AS BIGINT) AS median_s,
       CAST(arg_max(duration_s, (n, -duration_s)) AS BIGINT) AS mode_s
FROM cum GROUP BY device""",
)


# --- new and returning -----------------------------------------------------------------------

def new_vs_returning(visits: DataFrame) -> DataFrame:
    days = visits.select("uid", "visit_date").distinct()
    first = days.groupBy("uid").agg(F.min("visit_date").alias("_first_day"))
    marked = days.join(first, "uid")
    return marked.groupBy("visit_date").agg(
        F.count(F.when(F.col("visit_date") == F.col("_first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("visit_date") != F.col("_first_day"), 1)).alias("returning_users"),
    )


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day with visits: visitors seen for the first time and returning visitors."""
    return new_vs_returning(_dated_visits(spark, root))


NEW_VS_RETURNING_DAILY_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, days AS (SELECT DISTINCT uid, CAST(start_ts AS DATE) AS visit_date FROM clean_visits),
firsts AS (SELECT uid, min(visit_date) AS first_day FROM days GROUP BY uid)
SELECT visit_date, count(*) FILTER (WHERE visit_date = first_day) AS new_users,
       count(*) FILTER (WHERE visit_date <> first_day) AS returning_users
FROM days JOIN firsts USING (uid) GROUP BY visit_date""",
)


# --- traffic mix -----------------------------------------------------------------------------

def device_share(visits: DataFrame) -> DataFrame:
    per = breakdown(
        visits,
        [period_start("visit_date", "month").alias("month_start"),
         device_or_unknown("device").alias("device")],
        {"sessions": F.count(F.lit(1))},
    )
    return with_share(per, "sessions", within=["month_start"])


def device_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per month and device (desktop, touch or unknown) and the device's share."""
    return device_share(_clean_visits(spark, root))


DEVICE_SHARE_MONTHLY_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, g AS (
  SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month_start,
         CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device))
              ELSE 'unknown' END AS device,
         count(*) AS sessions
  FROM clean_visits GROUP BY 1, 2)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY month_start) AS share FROM g""",
)


def source_mix(visits: DataFrame, sources: DataFrame) -> DataFrame:
    named = attach_dimensions(
        visits.withColumn("source_id", clean_source_id("source_id")),
        [(sources.select("source_id", "source_name"), "source_id", "source_id")],
    )
    per = breakdown(
        named,
        [period_start("visit_date", "month").alias("month_start"),
         F.coalesce("source_name", F.lit("unknown")).alias("source_name")],
        {"sessions": F.count(F.lit(1)), "visitors": F.count_distinct("uid")},
    )
    return with_share(per, "sessions", within=["month_start"])


def source_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and visitors per traffic source and month, with the source's share."""
    t = Tables(spark, root)
    return source_mix(sessions(t.visits), t.sources)


SOURCE_MIX_MONTHLY_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, named AS (SELECT v.*, coalesce(s.source_name, 'unknown') AS source_name
            FROM clean_visits v LEFT JOIN sources s
              ON v.source_id = s.source_id AND v.source_id <> 99)

, g AS (SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month_start, source_name,
               count(*) AS sessions, count(DISTINCT uid) AS visitors
        FROM named GROUP BY 1, 2)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY month_start) AS share FROM g""",
)


def traffic_heatmap(visits: DataFrame) -> DataFrame:
    per = visits.groupBy(
        (F.weekday("start_ts") + 1).cast("int").alias("weekday"),
        F.hour("start_ts").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("sessions"))
    spark = visits.sparkSession
    cells = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    # 168 cells on both sides: a fixed-size join.
    return (
        cells.join(F.broadcast(per), ["weekday", "hour"], "left")
        .fillna({"sessions": 0})
        .select("weekday", "hour", "sessions")
    )


def hourly_traffic_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per weekday (1 = Monday) and UTC hour; all 168 cells, empty ones 0."""
    return traffic_heatmap(_clean_visits(spark, root))


HOURLY_TRAFFIC_HEATMAP_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, per AS (SELECT CAST(isodow(start_ts) AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
                 count(*) AS sessions FROM clean_visits GROUP BY 1, 2),
cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
          FROM range(1, 8) t(w), range(0, 24) u(h))
SELECT cells.weekday, cells.hour, coalesce(per.sessions, 0) AS sessions
FROM cells LEFT JOIN per USING (weekday, hour)""",
)


# --- visitor profiles ------------------------------------------------------------------------

def first_touch(visits: DataFrame) -> DataFrame:
    """Per uid its first visit and the number of rows: earliest start_ts, ties to the smallest visit_id.

    A min over a struct ordered (start_ts, visit_id) is aggregated partially on every
    partition before the shuffle by uid, so a visitor with millions of sessions costs one row
    per partition, not one task holding all of them.
    """
    firsts = visits.groupBy("uid").agg(
        F.min(F.struct("start_ts", "visit_id", "device", "source_id", "city_id")).alias("f"),
        F.count(F.lit(1)).alias("visits"),
    )
    return firsts.select(
        "uid",
        F.col("f.start_ts").alias("first_ts"),
        period_start("f.start_ts", "month").alias("cohort_month"),
        clean_device("f.device").alias("device"),
        clean_source_id("f.source_id").alias("source_id"),
        F.col("f.city_id").alias("city_id"),
        "visits",
    )


def user_first_touch(spark: SparkSession, root: str) -> DataFrame:
    """One row per visitor: time, month, device, source and city of the first visit, and the
    number of visits.

    The source id 99 (unknown) and devices outside desktop/touch become NULL.
    """
    return first_touch(_clean_visits(spark, root))


USER_FIRST_TOUCH_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, f AS (SELECT *, count(*) OVER (PARTITION BY uid) AS visits FROM clean_visits
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY start_ts, visit_id) = 1)
SELECT uid, start_ts AS first_ts, CAST(date_trunc('month', start_ts) AS DATE) AS cohort_month,
       CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device)) END AS device,
       CASE WHEN source_id <> 99 THEN source_id END AS source_id, city_id, visits
FROM f""",
)


def heavy_visitors(visits: DataFrame, purchases: DataFrame, max_daily: int) -> DataFrame:
    daily = visits.groupBy("uid", "visit_date").agg(F.count(F.lit(1)).alias("n"))
    per_uid = daily.groupBy("uid").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("n").alias("peak_daily"),
    )
    suspects = per_uid.where(F.col("peak_daily") * 2 > max_daily)
    buyers = purchases.select("uid").distinct().withColumn("has_order", F.lit(True))
    out = suspects.join(buyers, "uid", "left").fillna({"has_order": False})
    return out.select(
        "uid", "sessions", "active_days", "peak_daily", "has_order",
        (F.col("peak_daily") > max_daily).alias("flagged"),
    )


def heavy_visitor_flags(spark: SparkSession, root: str, max_daily: int = 50) -> DataFrame:
    """Visitors whose busiest day exceeds half of ``max_daily`` sessions; flagged above it."""
    t = Tables(spark, root)
    return heavy_visitors(sessions(t.visits), t.purchases, max_daily)


HEAVY_VISITOR_FLAGS_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, daily AS (SELECT uid, CAST(start_ts AS DATE) AS d, count(*) AS n FROM clean_visits GROUP BY 1, 2),
per_uid AS (SELECT uid, CAST(sum(n) AS BIGINT) AS sessions, count(*) AS active_days,
                   max(n) AS peak_daily FROM daily GROUP BY uid)
SELECT p.uid, p.sessions, p.active_days, p.peak_daily,
       p.uid IN (SELECT uid FROM purchases WHERE uid IS NOT NULL) AS has_order,
       p.peak_daily > 50 AS flagged
FROM per_uid p WHERE p.peak_daily * 2 > 50""",
)


def home_city_audience(visits: DataFrame, cities: DataFrame) -> DataFrame:
    pairs = (
        visits.where(F.col("city_id").isNotNull())
        .groupBy("uid", "city_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per (uid, city): a window over at most the number of cities per visitor.
    w = Window.partitionBy("uid").orderBy(F.col("n").desc(), F.col("city_id").asc())
    home = pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    per_city = home.groupBy("city_id").agg(F.count(F.lit(1)).alias("visitors"))
    dim = cities.select("city_id", clean_name("city_name").alias("city_name"), "population")
    out = attach_dimensions(per_city, [(dim, "city_id", "city_id")])
    return out.select(
        "city_id", "city_name", "visitors", "population",
        ratio("visitors", "population").alias("penetration"),
    )


def city_audience_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per home city (their most visited city) relative to its population."""
    t = Tables(spark, root)
    return home_city_audience(sessions(t.visits), t.cities)


CITY_AUDIENCE_PENETRATION_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, pairs AS (SELECT uid, city_id, count(*) AS n FROM clean_visits WHERE city_id IS NOT NULL
            GROUP BY 1, 2),
home AS (SELECT * FROM pairs
         QUALIFY row_number() OVER (PARTITION BY uid ORDER BY n DESC, city_id) = 1),
per AS (SELECT city_id, count(*) AS visitors FROM home GROUP BY city_id)
SELECT p.city_id, trim(c.city_name) AS city_name, p.visitors, c.population,
       p.visitors / c.population AS penetration
FROM per p LEFT JOIN cities c USING (city_id)""",
)
