"""Conversion of order amounts to roubles with the daily reference rates.

An amount on day d uses the rate of its currency on the latest rate_date not after d (rates are
missing on weekends and holidays). Roubles have rate 1 and no rows.

Spark has no as-of join, so the rate table, which is small and does not grow with the facts, is
expanded to one row per currency and calendar day of its own span. The lookup is then a plain
equi-join on (currency, day) against a broadcast table whose size is bounded by
currencies x days; days after the last published rate look up that last rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE_CURRENCY = "RUB"


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """One row per (currency, rate_day) from the first to the last published rate."""
    rates = fx_rates.select("currency", "rate_date", "rate_to_rub").dropDuplicates(
        ["currency", "rate_date"]
    )
    by_date = Window.partitionBy("currency").orderBy("rate_date")
    nxt = F.lead("rate_date").over(by_date)
    spans = rates.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("rate_date")))
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", "_until")).alias("rate_day"),
        "rate_to_rub",
    )


def rate_bounds(fx_rates: DataFrame) -> DataFrame:
    """First and last rate day per currency."""
    return fx_rates.groupBy("currency").agg(
        F.min("rate_date").alias("_first_rate_day"), F.max("rate_date").alias("_last_rate_day")
    )


def with_rub(
    facts: DataFrame,
    fx_rates: DataFrame,
    amount: str = "revenue",
    currency: str = "currency",
    day: Column | str = "buy_date",
    out: str = "revenue_rub",
) -> DataFrame:
    """Add ``out`` = amount x RUB rate of the currency on the latest rate day not after ``day``.

    NULL when the amount is NULL or the currency has no rate on or before that day.
    """
    day_col = F.col(day) if isinstance(day, str) else day
    bounds = F.broadcast(rate_bounds(fx_rates).withColumnRenamed("currency", "_cur"))
    rates = F.broadcast(
        daily_rates(fx_rates).withColumnRenamed("currency", "_cur").withColumnRenamed(
            "rate_day", "_rate_day"
        )
    )
    joined = facts.join(bounds, F.col(currency) == F.col("_cur"), "left").drop("_cur")
    joined = joined.withColumn("_lookup_day", F.least(day_col, F.col("_last_rate_day")))
    joined = joined.join(
        rates,
        (F.col(currency) == F.col("_cur")) & (F.col("_lookup_day") == F.col("_rate_day")),
        "left",
    )
    rate = F.when(F.col(currency) == BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("rate_to_rub"))
    return joined.withColumn(out, F.col(amount) * rate).drop(
        "_cur", "_rate_day", "rate_to_rub", "_lookup_day", "_first_rate_day", "_last_rate_day"
    )
