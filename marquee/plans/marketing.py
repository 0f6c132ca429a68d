"""Marketing panels: ad cost, acquisition cost, return on marketing, attribution, conversion.

A buyer's source is the traffic source of their first clean visit (earliest start, ties to the
smaller visit_id; the unknown source 99 counts as NULL). Ad cost is the final, last-loaded
cost per source, day and campaign, NULL costs skipped and corrections (even negative) kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import gap_filled, months_between_starts, period_start
from marquee.functions.normalize import clean_source_id, device_or_unknown, landing_section
from marquee.operators.lookups import attach_dimensions
from marquee.operators.measures import breakdown, ratio, with_share
from marquee.plans.audience import dated_visits, first_touch, sessions
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    FINAL_COSTS_SQL,
    VALID_ORDERS_RUB_SQL,
    VALID_ORDERS_SQL,
    final_costs,
    valid_orders,
    with_ctes,
)
from marquee.plans.cohorts import buyer_months, cumulative_per_cohort
from marquee.sources.tables import Tables


def monthly_costs(ad_spend: DataFrame) -> DataFrame:
    """Final cost per (month_start, source_id); NULL costs are skipped in the sum."""
    costs = final_costs(ad_spend)
    return costs.groupBy(
        period_start("spend_date", "month").alias("month_start"), "source_id"
    ).agg(F.sum("cost").alias("cost"))


def buyer_sources(visits: DataFrame) -> DataFrame:
    """uid -> source_id of the first clean visit (NULL for unknown)."""
    return first_touch(visits).select("uid", "source_id")


# --- cost --------------------------------------------------------------------------------------

def cost_by_source(ad_spend: DataFrame, sources: DataFrame) -> DataFrame:
    per = attach_dimensions(
        monthly_costs(ad_spend),
        [(sources.select("source_id", "source_name"), "source_id", "source_id")],
    )
    out = with_share(per, "cost", within=["month_start"])
    return out.select("month_start", "source_id", "source_name", "cost", "share")


def marketing_cost_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Final ad cost per source and month with the source's share of the month's spend."""
    t = Tables(spark, root)
    return cost_by_source(t.ad_spend, t.sources)


MARKETING_COST_MONTHLY_SQL = with_ctes(
    FINAL_COSTS_SQL,
    body="""
, m AS (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month_start, source_id,
               sum(cost) AS cost FROM final_costs GROUP BY 1, 2)
SELECT m.month_start, m.source_id, s.source_name, m.cost,
       CASE WHEN sum(m.cost) OVER (PARTITION BY m.month_start) <> 0
            THEN m.cost / sum(m.cost) OVER (PARTITION BY m.month_start) END AS share
FROM m LEFT JOIN sources s USING (source_id)""",
)


# --- acquisition -------------------------------------------------------------------------------

def cohort_buyer_sources(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per buyer: uid, cohort_month (month of first valid order), first-touch source."""
    cohorts = orders.groupBy("uid").agg(
        period_start(F.min("buy_date"), "month").alias("cohort_month")
    )
    return cohorts.join(buyer_sources(visits), "uid", "left")


def acquisition_cost(visits: DataFrame, orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    buyers = cohort_buyer_sources(visits, orders).where(F.col("source_id").isNotNull())
    new = buyers.groupBy("cohort_month", "source_id").agg(
        F.count(F.lit(1)).alias("new_buyers")
    )
    cost = monthly_costs(ad_spend).withColumnRenamed("month_start", "cohort_month")
    out = cost.join(new, ["cohort_month", "source_id"], "full").fillna({"new_buyers": 0})
    return out.select(
        "cohort_month", "source_id", "cost", "new_buyers",
        ratio("cost", "new_buyers").alias("cac"),
    )


def cac_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ad cost of a source divided by the new buyers of that month it brought first."""
    t = Tables(spark, root)
    return acquisition_cost(dated_visits(t.visits), valid_orders(t.purchases), t.ad_spend)


_FIRST_TOUCH_SQL = """
, ft AS (SELECT uid, CASE WHEN source_id <> 99 THEN source_id END AS source_id
         FROM clean_visits
         QUALIFY row_number() OVER (PARTITION BY uid ORDER BY start_ts, visit_id) = 1)"""

CAC_BY_SOURCE_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_SQL, FINAL_COSTS_SQL,
    body=_FIRST_TOUCH_SQL + """,
b AS (SELECT uid, CAST(date_trunc('month', min(buy_date)) AS DATE) AS cohort_month
      FROM valid_orders GROUP BY uid),
nb AS (SELECT b.cohort_month, ft.source_id, count(*) AS new_buyers
       FROM b JOIN ft USING (uid) WHERE ft.source_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS cohort_month, source_id,
             sum(cost) AS cost FROM final_costs GROUP BY 1, 2)
SELECT coalesce(c.cohort_month, nb.cohort_month) AS cohort_month,
       coalesce(c.source_id, nb.source_id) AS source_id, c.cost,
       coalesce(nb.new_buyers, 0) AS new_buyers,
       CASE WHEN coalesce(nb.new_buyers, 0) > 0 THEN c.cost / nb.new_buyers END AS cac
FROM c FULL JOIN nb ON c.cohort_month = nb.cohort_month AND c.source_id = nb.source_id""",
)


def paid_cohorts(ad_spend: DataFrame) -> DataFrame:
    """Sources and months with cost above zero: source_id, cohort_month, cost."""
    return monthly_costs(ad_spend).withColumnRenamed("month_start", "cohort_month").where(
        F.col("cost") > 0)


def marketing_return(
    visits: DataFrame, orders: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Cumulative revenue of each (source, cohort)'s buyers over the cohort's cost.

    Rows exist for (source, cohort) pairs with cost > 0 and every lifetime month up to the
    last month with a valid order.
    """
    bm = buyer_months(orders)
    src = buyer_sources(visits)
    tagged = bm.join(src, "uid", "left")
    cells = tagged.groupBy("source_id", "cohort_month", "lifetime").agg(
        F.sum("revenue_rub").alias("revenue_rub")
    )
    last = bm.agg(F.max("month").alias("_last")).withColumn("_one", F.lit(1))
    # Every month with cost up to the last month with orders, buyers or not, times its lifetimes.
    paid_grid = (
        paid_cohorts(ad_spend).withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one")
        .where(F.col("_last") >= F.col("cohort_month"))
        .withColumn("lifetime", F.explode(
            F.sequence(F.lit(0), months_between_starts("cohort_month", "_last"))))
    )
    cum = cumulative_per_cohort(paid_grid, cells, ["source_id", "cohort_month"])
    return cum.select(
        "source_id",
        "cohort_month",
        "lifetime",
        F.col("cum_revenue_rub").alias("revenue_rub"),
        "cost",
        ratio("cum_revenue_rub", "cost").alias("romi"),
    )


def romi_by_source_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Return on marketing: cumulative rouble revenue of a source's buyer cohort up to each
    lifetime month, divided by the source's ad cost in the cohort month."""
    t = Tables(spark, root)
    return marketing_return(
        dated_visits(t.visits), valid_orders(t.purchases, t.fx_rates), t.ad_spend
    )


_ROMI_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_RUB_SQL, FINAL_COSTS_SQL,
    body=_FIRST_TOUCH_SQL + """,
bm AS (SELECT uid, CAST(date_trunc('month', buy_date) AS DATE) AS month,
              sum(revenue_rub) AS revenue_rub FROM orders_rub GROUP BY 1, 2),
bf AS (SELECT uid, min(month) AS cohort_month FROM bm GROUP BY uid),
cell AS (SELECT ft.source_id, bf.cohort_month,
                CAST(date_diff('month', bf.cohort_month, bm.month) AS INTEGER) AS lifetime,
                sum(bm.revenue_rub) AS revenue_rub
         FROM bm JOIN bf USING (uid) LEFT JOIN ft USING (uid) GROUP BY 1, 2, 3),
c AS (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS cohort_month, source_id,
             sum(cost) AS cost FROM final_costs GROUP BY 1, 2),
paid AS (SELECT * FROM c WHERE cost > 0),
g AS (SELECT paid.source_id, paid.cohort_month, paid.cost,
             CAST(unnest(range(0, date_diff('month', paid.cohort_month,
                  (SELECT max(month) FROM bm)) + 1)) AS INTEGER) AS lifetime FROM paid),
romi AS (
  SELECT g.source_id, g.cohort_month, g.lifetime,
         coalesce(sum(cell.revenue_rub) OVER (PARTITION BY g.source_id, g.cohort_month
                  ORDER BY g.lifetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)
           AS revenue_rub,
         g.cost
  FROM g LEFT JOIN cell USING (source_id, cohort_month, lifetime))""",
)

ROMI_BY_SOURCE_COHORT_SQL = _ROMI_SQL + """
SELECT source_id, cohort_month, lifetime, revenue_rub, cost, revenue_rub / cost AS romi
FROM romi"""


def payback(romi: DataFrame, paid: DataFrame) -> DataFrame:
    covered = romi.where(F.col("romi") >= 1).groupBy("source_id", "cohort_month").agg(
        F.min("lifetime").cast("int").alias("payback_lifetime"))
    return paid.select("source_id", "cohort_month").join(
        covered, ["source_id", "cohort_month"], "left")


def payback_month_by_source(spark: SparkSession, root: str) -> DataFrame:
    """First lifetime month in which a source cohort's cumulative revenue covers its cost; NULL
    for cohorts that have not paid back."""
    return payback(romi_by_source_cohort(spark, root), paid_cohorts(Tables(spark, root).ad_spend))


PAYBACK_MONTH_BY_SOURCE_SQL = _ROMI_SQL + """
SELECT paid.source_id, paid.cohort_month,
       CAST(min(lifetime) FILTER (WHERE revenue_rub / romi.cost >= 1) AS INTEGER)
         AS payback_lifetime
FROM paid LEFT JOIN romi USING (source_id, cohort_month) GROUP BY 1, 2"""


# --- attribution -----------------------------------------------------------------------------

def first_touch_attribution(visits: DataFrame, orders: DataFrame) -> DataFrame:
    tagged = orders.join(buyer_sources(visits), "uid", "left")
    per = breakdown(
        tagged, ["source_id"],
        {"buyers": F.count_distinct("uid"), "orders": F.count(F.lit(1)),
         "revenue_rub": F.sum("revenue_rub")},
    )
    return with_share(per, "revenue_rub")


def first_touch_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders and revenue credited to the source of each buyer's first visit."""
    t = Tables(spark, root)
    return first_touch_attribution(
        dated_visits(t.visits), valid_orders(t.purchases, t.fx_rates)
    ).select("source_id", "buyers", "orders", "revenue_rub", "share")


FIRST_TOUCH_REVENUE_ATTRIBUTION_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_RUB_SQL,
    body=_FIRST_TOUCH_SQL + """
SELECT ft.source_id, count(DISTINCT o.uid) AS buyers, count(*) AS orders,
       sum(o.revenue_rub) AS revenue_rub,
       sum(o.revenue_rub) / sum(sum(o.revenue_rub)) OVER () AS share
FROM orders_rub o LEFT JOIN ft USING (uid) GROUP BY ft.source_id""",
)


def last_touch_attribution(visits: DataFrame, orders: DataFrame) -> DataFrame:
    touch = visits.select(
        F.col("visit_id").alias("_vid"), clean_source_id("source_id").alias("source_id")
    )
    tagged = orders.join(touch, orders["visit_id"] == touch["_vid"], "left")
    per = breakdown(
        tagged, ["source_id"],
        {"orders": F.count(F.lit(1)), "revenue_rub": F.sum("revenue_rub")},
    )
    return with_share(per, "revenue_rub")


def last_touch_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders and revenue credited to the source of the session they were placed in."""
    t = Tables(spark, root)
    return last_touch_attribution(
        sessions(t.visits), valid_orders(t.purchases, t.fx_rates)
    ).select("source_id", "orders", "revenue_rub", "share")


LAST_TOUCH_REVENUE_ATTRIBUTION_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_RUB_SQL,
    body="""
SELECT CASE WHEN v.source_id <> 99 THEN v.source_id END AS source_id, count(*) AS orders,
       sum(o.revenue_rub) AS revenue_rub,
       sum(o.revenue_rub) / sum(sum(o.revenue_rub)) OVER () AS share
FROM orders_rub o LEFT JOIN clean_visits v ON o.visit_id = v.visit_id
GROUP BY 1""",
)


# --- conversion ------------------------------------------------------------------------------

def with_converted(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean visits with ``converted`` = 1 when some valid order names the visit."""
    bought = (
        orders.where(F.col("visit_id").isNotNull())
        .select(F.col("visit_id").alias("_vid"))
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    return visits.join(bought, visits["visit_id"] == bought["_vid"], "left").drop("_vid").fillna(
        {"converted": 0}
    )


def conversion_by_source_device(visits: DataFrame, orders: DataFrame) -> DataFrame:
    groups = visits.select(
        "visit_id", F.coalesce(clean_source_id("source_id"), F.lit(0)).alias("source_id"),
        device_or_unknown("device").alias("device"))
    per = breakdown(
        with_converted(groups, orders), ["source_id", "device"],
        {"sessions": F.count(F.lit(1)), "converted": F.sum("converted").cast("bigint")},
    )
    return per.withColumn("conversion", ratio("converted", "sessions"))


def session_conversion_by_source_device(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions containing a valid order, by traffic source (0 = unknown) and device."""
    t = Tables(spark, root)
    return conversion_by_source_device(sessions(t.visits), valid_orders(t.purchases))


SESSION_CONVERSION_BY_SOURCE_DEVICE_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_SQL,
    body="""
, m AS (SELECT v.*, v.visit_id IN (SELECT visit_id FROM valid_orders WHERE visit_id IS NOT NULL)
                 AS conv FROM clean_visits v)
SELECT coalesce(CASE WHEN source_id <> 99 THEN source_id END, 0) AS source_id,
       CASE WHEN lower(trim(device)) IN ('desktop', 'touch') THEN lower(trim(device))
            ELSE 'unknown' END AS device,
       count(*) AS sessions, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS conversion
FROM m GROUP BY 1, 2""",
)


def entry_conversion(visits: DataFrame, orders: DataFrame) -> DataFrame:
    # Sections are shorter than the paths, so they are cut out before the join's shuffle.
    groups = visits.select("visit_id", landing_section("entry_path").alias("section"))
    per = breakdown(
        with_converted(groups, orders), ["section"],
        {"sessions": F.count(F.lit(1)), "converted": F.sum("converted").cast("bigint")},
    )
    return per.withColumn("conversion", ratio("converted", "sessions"))


def entry_page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and converted sessions per landing section (first path segment)."""
    t = Tables(spark, root)
    return entry_conversion(sessions(t.visits), valid_orders(t.purchases))


ENTRY_PAGE_CONVERSION_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_SQL,
    body="""
, m AS (SELECT regexp_extract(entry_path, '^(/[^/?]*)', 1) AS section,
               visit_id IN (SELECT visit_id FROM valid_orders WHERE visit_id IS NOT NULL) AS conv
        FROM clean_visits)
SELECT section, count(*) AS sessions, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS conversion
FROM m GROUP BY 1""",
)


# --- new buyers --------------------------------------------------------------------------------

def new_buyers_per_day(orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    firsts = orders.groupBy("uid").agg(F.min("buy_date").alias("day")).select(
        "day", F.lit(1).alias("new"))
    # Days with orders but no new buyer are days of the series too.
    order_days = orders.select(F.col("buy_date").alias("day"), F.lit(0).alias("new"))
    new = firsts.unionByName(order_days).groupBy("day").agg(F.sum("new").alias("new_buyers"))
    costs = (
        final_costs(ad_spend)
        .where(F.col("cost").isNotNull())
        .groupBy(F.col("spend_date").alias("day"))
        .agg(F.sum("cost").alias("cost"))
    )
    both = new.join(costs, "day", "full")
    filled = gap_filled(both, "day", "day", {"new_buyers": 0, "cost": 0.0})
    return filled.select(
        "day", "new_buyers", "cost", ratio("cost", "new_buyers").alias("cost_per_new_buyer")
    )


def new_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    """New buyers per day (date of their first valid order), the day's ad cost and the cost
    per new buyer."""
    t = Tables(spark, root)
    return new_buyers_per_day(valid_orders(t.purchases), t.ad_spend)


NEW_BUYERS_DAILY_SQL = with_ctes(
    VALID_ORDERS_SQL, FINAL_COSTS_SQL,
    body="""
, n AS (SELECT day, count(*) AS new_buyers
        FROM (SELECT uid, min(buy_date) AS day FROM valid_orders GROUP BY uid) GROUP BY day),
c AS (SELECT spend_date AS day, sum(cost) AS cost FROM final_costs WHERE cost IS NOT NULL
      GROUP BY 1),
d AS (SELECT buy_date AS day FROM valid_orders UNION SELECT day FROM c),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)
SELECT cal.day, coalesce(n.new_buyers, 0) AS new_buyers, coalesce(c.cost, 0.0) AS cost,
       CASE WHEN coalesce(n.new_buyers, 0) > 0 THEN coalesce(c.cost, 0.0) / n.new_buyers END
         AS cost_per_new_buyer
FROM cal LEFT JOIN n USING (day) LEFT JOIN c USING (day)""",
)
