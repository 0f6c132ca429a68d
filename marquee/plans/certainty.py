"""Panels that tell firm differences from chance, and count what has not ended yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.normalize import whole_seconds
from marquee.operators.intervals import mean_intervals
from marquee.operators.survival import survival_curve
from marquee.plans.audience import first_touch
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    VALID_ORDERS_RUB_SQL,
    VALID_ORDERS_SQL,
    dedup_visits,
    valid_orders,
    with_ctes,
)
from marquee.sources.tables import Tables

DAY_SECONDS = 86_400
# The third and all later orders of a buyer are counted together.
LAST_ORDER_NUMBER = 3


def visitor_values(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """(source_id, value) per visitor: source of the first visit and roubles spent, added exactly."""
    spent = orders.groupBy("uid").agg(
        F.sum(F.col("revenue_rub").cast("decimal(28,8)")).cast("decimal(28,8)").alias("value"))
    return first_touch(dedup_visits(visits)).select("uid", "source_id").join(
        spent, "uid", "left").select("source_id", "value")


def source_value_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per visitor of each first source with its 95% interval, so that differences
    due to chance don't steer the ad budget."""
    t = Tables(spark, root)
    values = visitor_values(t.visits, valid_orders(t.purchases, t.fx_rates))
    return mean_intervals(values, "source_id", "value").select(
        "source_id", F.col("n").alias("visitors"), F.col("mean").alias("revenue_per_visitor"),
        "low", "high")


# The columns that don't rest on random draws.
SOURCE_VALUES_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_RUB_SQL,
    body="""
, f AS (SELECT uid, CASE WHEN source_id <> 99 THEN source_id END AS source_id FROM clean_visits
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY start_ts, visit_id) = 1),
v AS (SELECT uid, sum(revenue_rub) AS value FROM orders_rub GROUP BY uid)
SELECT source_id, count(*) AS visitors, avg(coalesce(value, 0)) AS revenue_per_visitor
FROM f LEFT JOIN v USING (uid) GROUP BY source_id""",
)


def order_waits(orders: DataFrame) -> DataFrame:
    """(order_number, wait_days, followed) per order: days to the buyer's next order or, for the
    last one, to the latest order of all."""
    in_turn = Window.partitionBy("uid").orderBy("buy_ts", "purchase_id")
    latest = orders.agg(F.max("buy_ts").alias("latest"))
    numbered = orders.select(
        "buy_ts", F.least(F.row_number().over(in_turn), F.lit(LAST_ORDER_NUMBER)).alias(
            "order_number"), F.lead("buy_ts").over(in_turn).alias("next_ts"))
    until = F.coalesce("next_ts", "latest")
    return numbered.crossJoin(F.broadcast(latest)).select(
        "order_number",
        F.floor(whole_seconds(F.col("buy_ts"), until) / DAY_SECONDS).cast("int").alias("wait_days"),
        F.col("next_ts").isNotNull().alias("followed"))


def next_order_wait(spark: SparkSession, root: str) -> DataFrame:
    """How long buyers wait before they order again after their first, second and later orders,
    with those still waiting counted for as long as they have waited."""
    waits = order_waits(valid_orders(Tables(spark, root).purchases))
    return survival_curve(waits, "order_number", "wait_days", "followed").withColumnRenamed(
        "surviving", "still_waiting")


NEXT_ORDER_WAIT_SQL = with_ctes(
    VALID_ORDERS_SQL,
    body="""
, o AS (SELECT least(row_number() OVER w, 3) AS order_number, buy_ts, lead(buy_ts) OVER w AS next_ts
        FROM valid_orders WINDOW w AS (PARTITION BY uid ORDER BY buy_ts, purchase_id)),
d AS (SELECT order_number, next_ts IS NOT NULL AS ended,
             (epoch_us(coalesce(next_ts, (SELECT max(buy_ts) FROM valid_orders)))
              - epoch_us(buy_ts)) // 86400000000 AS wait
      FROM o),
r AS (SELECT e.order_number, e.wait, e.followed,
             (SELECT count(*) FROM d WHERE d.order_number = e.order_number AND d.wait >= e.wait)
               AS at_risk
      FROM (SELECT order_number, wait, count(*) AS followed FROM d WHERE ended GROUP BY 1, 2) e)
SELECT CAST(order_number AS INTEGER) AS order_number, CAST(wait AS INTEGER) AS wait_days, at_risk,
       followed, product(1 - followed / at_risk) OVER (PARTITION BY order_number ORDER BY wait)
         AS still_waiting
FROM r""",
)
