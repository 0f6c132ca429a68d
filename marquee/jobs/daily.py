"""The dashboard's daily headline table, refreshed by upserting the days whose inputs changed.

A refresh finds the days touched by records loaded since the last refresh (visit start days,
order days, spend days) or by exchange rates that differ from those used last, recomputes those
days from all their records, and commits the stored days that were not touched plus the recomputed
ones. The first refresh touches every day.
High-water marks of ``loaded_at`` per input are kept with the commit, so a rerun with no new
records recomputes nothing and commits the same table.

All records of a day share the day's key (copies of a visit or an order carry the same start
or order time), so recomputing a day from its records alone is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import gap_filled
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    FINAL_COSTS_SQL,
    VALID_ORDERS_RUB_SQL,
    dedup_visits,
    final_costs,
    valid_orders,
    with_ctes,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import Tables

DAILY_COLUMNS = ("day", "visitors", "sessions", "buyers", "orders", "revenue_rub", "cost")
_INPUTS = {"visits": "start_ts", "purchases": "buy_ts", "ad_spend": "spend_date"}


def _since(df: DataFrame, mark: str | None) -> DataFrame:
    if not mark:
        return df
    return df.where(F.col("loaded_at") > F.lit(mark).cast("timestamp_ntz"))


def touched_days(tables: Tables, marks: dict[str, str | None]) -> DataFrame:
    """Distinct days with records loaded after the marks: at most one row per calendar day."""
    days = None
    for name, ts in _INPUTS.items():
        part = _since(getattr(tables, name), marks.get(name)).select(F.to_date(ts).alias("day"))
        days = part if days is None else days.unionByName(part)
    return days.distinct()


def rate_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stretches of days [low, high) for which some currency's rate differs between two tables.

    A rate holds until the currency's next one, so a changed rate touches the days up to there;
    ``high`` is NULL for the last. One row per changed rate at most.
    """
    rates = old.select("currency", "rate_date", "rate_to_rub", F.lit(0).alias("side")).unionByName(
        new.select("currency", "rate_date", "rate_to_rub", F.lit(1).alias("side")))
    per_day = rates.groupBy("currency", "rate_date").agg(
        ((F.count_distinct("side") < 2) | (F.count_distinct("rate_to_rub") > 1)).alias("changed"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    return per_day.select("changed", F.col("rate_date").alias("low"), following.alias("high")).where(
        "changed").select("low", "high").distinct()


def day_metrics(tables: Tables, days: DataFrame | None) -> DataFrame:
    """Headline measures for ``days`` (all days when None), one row per day with any record.

    The set of days is bounded by the calendar, not by the data, so it is broadcast and the
    raw tables are filtered map-side before any shuffle.
    """
    visits, purchases, costs = tables.visits, tables.purchases, tables.ad_spend
    if days is not None:
        wanted = F.broadcast(days)
        visits = visits.join(wanted, F.to_date("start_ts") == wanted["day"], "left_semi")
        purchases = purchases.join(wanted, F.to_date("buy_ts") == wanted["day"], "left_semi")
        costs = costs.join(wanted, F.col("spend_date") == wanted["day"], "left_semi")
    v = dedup_visits(visits).groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count_distinct("uid").alias("visitors"), F.count(F.lit(1)).alias("sessions")
    )
    o = valid_orders(purchases, tables.fx_rates).groupBy(F.col("buy_date").alias("day")).agg(
        F.count_distinct("uid").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    c = final_costs(costs).groupBy(F.col("spend_date").alias("day")).agg(
        F.sum("cost").alias("cost")
    )
    joined = v.join(o, "day", "full").join(c, "day", "full")
    return joined.fillna(
        {"visitors": 0, "sessions": 0, "buyers": 0, "orders": 0, "revenue_rub": 0.0, "cost": 0.0}
    ).select(*DAILY_COLUMNS)


def refresh_daily(spark: SparkSession, root: str, target: str) -> store.Commit:
    tables = Tables(spark, root)
    last = store.last_commit(spark, target)
    marks = {name: store.prop(last, name) for name in _INPUTS}
    new_marks = {
        name: getattr(tables, name).agg(F.max("loaded_at")).first()[0] for name in _INPUTS
    }
    props = {k: str(v) if v is not None else (marks[k] or "") for k, v in new_marks.items()}
    stored = store.read_table(spark, target)
    if stored is None:
        fresh = day_metrics(tables, None)
        merged = fresh
    else:
        days = touched_days(tables, marks)
        old_rates = store.read_table(spark, f"{target}/rates")
        if old_rates is not None:
            # Both sides are bounded by the calendar.
            spans = F.broadcast(rate_spans(old_rates, tables.fx_rates))
            held = (F.col("day") >= F.col("low")) & (
                F.col("high").isNull() | (F.col("day") < F.col("high")))
            days = days.unionByName(stored.select("day").join(spans, held, "left_semi")).distinct()
        fresh = day_metrics(tables, days)
        kept = stored.join(F.broadcast(days), "day", "left_anti")
        merged = kept.select(*DAILY_COLUMNS).unionByName(fresh)
    filled = gap_filled(merged, "day", "day", {
        "visitors": 0, "sessions": 0, "buyers": 0, "orders": 0, "revenue_rub": 0.0, "cost": 0.0,
    }).select(*DAILY_COLUMNS)
    done = store.commit(filled, target, "snapshot", props)
    # Written last: after a crash in between, the next refresh compares with the older rates again.
    store.commit(tables.fx_rates, f"{target}/rates")
    return done


def daily_metrics_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the daily headline table at ``out_dir`` and return it."""
    target = (out_dir or fresh_work_dir(spark, "daily-metrics")).rstrip("/")
    refresh_daily(spark, root, target)
    return store.read_table(spark, target)


DAILY_METRICS_REFRESH_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_RUB_SQL, FINAL_COSTS_SQL,
    body="""
, v AS (SELECT CAST(start_ts AS DATE) AS day, count(DISTINCT uid) AS visitors,
               count(*) AS sessions FROM clean_visits GROUP BY 1),
o AS (SELECT buy_date AS day, count(DISTINCT uid) AS buyers, count(*) AS orders,
             sum(revenue_rub) AS revenue_rub FROM orders_rub GROUP BY 1),
c AS (SELECT spend_date AS day, sum(cost) AS cost FROM final_costs GROUP BY 1),
d AS (SELECT day FROM v UNION SELECT day FROM o UNION SELECT day FROM c),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)
SELECT cal.day, coalesce(v.visitors, 0) AS visitors, coalesce(v.sessions, 0) AS sessions,
       coalesce(o.buyers, 0) AS buyers, coalesce(o.orders, 0) AS orders,
       coalesce(o.revenue_rub, 0.0) AS revenue_rub, coalesce(c.cost, 0.0) AS cost
FROM cal LEFT JOIN v USING (day) LEFT JOIN o USING (day) LEFT JOIN c USING (day)""",
)
