"""Forecasts: cohort lifetime value by the chain-ladder method, and daily ticket demand.

Both work on aggregated tables whose size is set by the calendar (cohorts x months, genres x
days), never by the number of orders; the orders are reduced to those cells first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.clean import current_catalogue, valid_orders
from marquee.plans.cohorts import lifetime_value
from marquee.sources.tables import Tables

# --- lifetime value ----------------------------------------------------------------------------


def development_factors(cells: DataFrame) -> DataFrame:
    """Per lifetime m: total cumulative revenue at m + 1 over that at m, across the cohorts
    observed at both (the chain-ladder age-to-age factor)."""
    cum = cells.select(
        "cohort_month", "lifetime", (F.col("ltv") * F.col("buyers")).alias("cum_rev")
    )
    nxt = cum.select(
        "cohort_month", (F.col("lifetime") - 1).alias("lifetime"), F.col("cum_rev").alias("next_rev")
    )
    pairs = cum.join(nxt, ["cohort_month", "lifetime"])
    return pairs.groupBy("lifetime").agg(
        F.try_divide(F.sum("next_rev"), F.sum("cum_rev")).alias("factor")
    )


def ltv_forecast(cells: DataFrame) -> DataFrame:
    """Observed cumulative revenue per buyer plus forecasts up to the oldest cohort's age.

    A cohort last observed at lifetime l is projected to m > l by multiplying its value at l
    by the factors of lifetimes l .. m-1. The factor table has one row per lifetime, so its
    running log-sum is an unpartitioned window over a dozen rows.
    """
    factors = development_factors(cells).withColumn(
        "_log", F.log(F.when(F.col("factor") > 0, F.col("factor")).otherwise(F.lit(1.0)))
    )
    # _before at lifetime m is the log of the product of the factors of lifetimes 0 .. m-1.
    by_m = Window.orderBy("lifetime").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = factors.select(
        (F.col("lifetime") + 1).alias("lifetime"), F.sum("_log").over(by_m).alias("_before")
    )
    horizon = cells.agg(F.max("lifetime").alias("_h")).withColumn("_one", F.lit(1))
    last = (
        cells.groupBy("cohort_month").agg(F.max("lifetime").alias("_last"))
        .join(cells, "cohort_month")
        .where(F.col("lifetime") == F.col("_last"))
        .select("cohort_month", "buyers", "_last", F.col("ltv").alias("_base"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(horizon), "_one")
    )
    ahead = last.where(F.col("_last") < F.col("_h")).select(
        "cohort_month", "buyers", "_last", "_base",
        F.explode(F.sequence(F.col("_last") + 1, F.col("_h"))).alias("lifetime"),
    )
    pre = F.broadcast(prefix)
    at_m = pre.select(F.col("lifetime"), F.col("_before").alias("_to_m"))
    at_l = pre.select(F.col("lifetime").alias("_last"), F.col("_before").alias("_to_l"))
    # Lifetime 0 has an empty product (log 0).
    projected = ahead.join(at_m, "lifetime", "left").join(at_l, "_last", "left").select(
        "cohort_month", F.col("lifetime").cast("int").alias("lifetime"), "buyers",
        (F.col("_base") * F.exp(F.coalesce(F.col("_to_m"), F.lit(0.0))
                                - F.coalesce(F.col("_to_l"), F.lit(0.0)))).alias("ltv"),
        F.lit(True).alias("is_forecast"),
    )
    observed = cells.select(
        "cohort_month", F.col("lifetime").cast("int").alias("lifetime"), "buyers", "ltv",
        F.lit(False).alias("is_forecast"),
    )
    return observed.unionByName(projected)


def whole_months(orders: DataFrame) -> DataFrame:
    """Orders without those of the last month, unless that month is over.

    A few days of orders would pass for a month without growth.
    """
    last = F.broadcast(orders.agg(
        F.trunc(F.date_add(F.max("buy_date"), 1), "month").alias("_until")))
    return orders.join(last, F.col("buy_date") < F.col("_until")).drop("_until")


def buyer_ltv_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative rouble revenue per buyer for every cohort and lifetime month up to the
    oldest cohort's age: observed whole months as they are, later months by chain ladder."""
    t = Tables(spark, root)
    return ltv_forecast(lifetime_value(whole_months(valid_orders(t.purchases, t.fx_rates))))


# --- daily demand ------------------------------------------------------------------------------

HORIZON_DAYS = 28
LEVEL_DAYS = 28
SEASON_DAYS = 84


def daily_tickets(orders: DataFrame, catalogue: DataFrame, until: dt.date) -> DataFrame:
    """Tickets per genre (of the show's current version) and purchase day, up to ``until``,
    every day of each genre's span present (0 when nothing sold)."""
    tagged = orders.where(F.col("buy_date") <= F.lit(until)).join(
        catalogue.select("show_id", "genre"), "show_id", "left"
    )
    per = tagged.groupBy("genre", F.col("buy_date").alias("day")).agg(
        F.sum("tickets").alias("tickets")
    )
    spans = per.groupBy("genre").agg(F.min("day").alias("_lo")).select(
        F.col("genre").alias("_g"),
        F.explode(F.sequence(F.col("_lo"), F.lit(until).cast("date"))).alias("_d"),
    )
    full = spans.join(
        per, F.col("_g").eqNullSafe(F.col("genre")) & (F.col("_d") == F.col("day")), "left"
    )
    return full.select(
        F.col("_g").alias("genre"), F.col("_d").alias("day"),
        F.coalesce(F.col("tickets"), F.lit(0)).cast("double").alias("tickets"),
    )


def demand_forecast(daily: DataFrame, until: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per genre and each of the next ``horizon`` days: recent level x weekday profile.

    level = mean daily tickets of the last 28 days; the weekday profile is the mean of each
    weekday over the last 84 days relative to the mean of those 84 days (1 when flat).
    """
    end = F.lit(until).cast("date")
    recent = daily.where(F.col("day") > F.date_sub(end, LEVEL_DAYS))
    season = daily.where(F.col("day") > F.date_sub(end, SEASON_DAYS))
    level = recent.groupBy("genre").agg(F.avg("tickets").alias("level"))
    overall = season.groupBy(F.col("genre").alias("_og")).agg(F.avg("tickets").alias("_mean"))
    by_wd = season.groupBy("genre", F.dayofweek("day").alias("weekday")).agg(
        F.avg("tickets").alias("_wd_mean")
    )
    profile = by_wd.join(overall, F.col("genre").eqNullSafe(F.col("_og"))).select(
        F.col("genre").alias("_pg"), F.col("weekday").alias("_pw"),
        F.coalesce(F.try_divide(F.col("_wd_mean"), F.col("_mean")), F.lit(1.0)).alias("profile"),
    )
    future = level.select(
        "genre", "level",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("day"),
    ).withColumn("weekday", F.dayofweek("day"))
    out = future.join(
        profile, F.col("genre").eqNullSafe(F.col("_pg")) & (F.col("weekday") == F.col("_pw")),
        "left",
    )
    return out.select(
        "genre", "day",
        (F.col("level") * F.coalesce(F.col("profile"), F.lit(1.0))).alias("forecast_tickets"),
    )


def _demand_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    orders = valid_orders(t.purchases)
    return orders, current_catalogue(t.show_changes), orders.agg(F.max("buy_date")).first()[0]


def daily_demand_forecast(spark: SparkSession, root: str, until: dt.date | None = None) -> DataFrame:
    """Forecast tickets per genre for each of the 28 days after ``until`` (default: the last
    day with a valid order)."""
    orders, catalogue, last = _demand_inputs(spark, root)
    end = until or last
    return demand_forecast(daily_tickets(orders, catalogue, end), end)
