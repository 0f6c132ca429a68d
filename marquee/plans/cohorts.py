"""Cohort panels: visitor retention, buyer cohorts, lifetime value, repeat purchases and RFM.

A visitor's cohort is the period of their first clean visit; a buyer's cohort is the calendar
month of their first valid order, and an order's lifetime is the number of calendar months
from the cohort month to the order's month. Facts are reduced to one row per (uid, period)
before any per-visitor join, so a visitor with millions of rows costs a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import months_between_starts, period_start
from marquee.functions.normalize import whole_seconds
from marquee.operators.cubes import cross_tab
from marquee.operators.measures import ratio
from marquee.operators.ranking import global_ntile
from marquee.plans.audience import dated_visits, first_touch
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    VALID_ORDERS_RUB_SQL,
    VALID_ORDERS_SQL,
    valid_orders,
    with_ctes,
)
from marquee.session import saved
from marquee.sources.tables import Tables

MATRIX_MONTHS = 12  # lifetime months shown in the cohort revenue matrix (m0..m11)


# --- visitor retention -----------------------------------------------------------------------

def retention(visits: DataFrame, grain: str, cohort_col: str) -> DataFrame:
    periods = visits.select("uid", period_start("visit_date", grain).alias("_period")).distinct()
    firsts = periods.groupBy("uid").agg(F.min("_period").alias(cohort_col))
    marked = periods.join(firsts, "uid")
    if grain == "month":
        lifetime = months_between_starts(cohort_col, "_period")
    else:
        lifetime = (F.datediff("_period", cohort_col) / 7).cast("int")
    active = marked.groupBy(cohort_col, lifetime.alias("lifetime")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = firsts.groupBy(cohort_col).agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, cohort_col)
    return out.select(
        cohort_col, "lifetime", "cohort_size", "active",
        ratio("active", "cohort_size").alias("retention"),
    )


def monthly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-visit month cohort active in each later calendar month."""
    return retention(dated_visits(Tables(spark, root).visits), "month", "cohort_month")


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-visit week cohort (Monday start) active in each later week."""
    return retention(dated_visits(Tables(spark, root).visits), "week", "cohort_week")


def _retention_sql(trunc: str, col: str, lifetime: str) -> str:
    return with_ctes(
        CLEAN_VISITS_SQL,
        body=f"""
, p AS (SELECT DISTINCT uid, CAST(date_trunc('{trunc}', start_ts) AS DATE) AS period
        FROM clean_visits),
f AS (SELECT uid, min(period) AS {col} FROM p GROUP BY uid),
s AS (SELECT {col}, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.{col}, CAST({lifetime} AS INTEGER) AS lifetime, count(*) AS active
      FROM p JOIN f USING (uid) GROUP BY 1, 2)
SELECT a.{col}, a.lifetime, s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM a JOIN s USING ({col})""",
    )


MONTHLY_RETENTION_COHORTS_SQL = _retention_sql(
    "month", "cohort_month", "date_diff('month', f.cohort_month, p.period)"
)
WEEKLY_RETENTION_COHORTS_SQL = _retention_sql(
    "week", "cohort_week", "date_diff('day', f.cohort_week, p.period) / 7"
)


# --- visit to purchase -----------------------------------------------------------------------

def first_order_delay(visits: DataFrame, orders: DataFrame) -> DataFrame:
    first_visit = visits.groupBy("uid").agg(F.min("start_ts").alias("first_visit_ts"))
    first_order = orders.groupBy("uid").agg(F.min("buy_ts").alias("first_order_ts"))
    return first_visit.join(first_order, "uid").withColumn(
        "seconds", whole_seconds("first_visit_ts", "first_order_ts"))


def time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer with a visit: first visit, first valid order and the whole seconds between them,
    negative when the order came before any recorded visit."""
    t = Tables(spark, root)
    return first_order_delay(dated_visits(t.visits), valid_orders(t.purchases))


TIME_TO_FIRST_PURCHASE_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_SQL,
    body="""
, v AS (SELECT uid, min(start_ts) AS first_visit_ts FROM clean_visits GROUP BY uid),
o AS (SELECT uid, min(buy_ts) AS first_order_ts FROM valid_orders GROUP BY uid)
SELECT uid, first_visit_ts, first_order_ts,
       CAST(trunc((epoch_us(first_order_ts) - epoch_us(first_visit_ts)) / 1000000.0) AS BIGINT)
         AS seconds
FROM v JOIN o USING (uid)""",
)


def conversion_curve(visits: DataFrame, orders: DataFrame, max_days: int = 30) -> DataFrame:
    spark = visits.sparkSession
    d0 = visits.groupBy("uid").agg(F.min("visit_date").alias("d0"))
    d1 = orders.groupBy("uid").agg(F.min("buy_date").alias("d1"))
    lag = d0.join(d1, "uid").select(
        F.greatest(F.datediff("d1", "d0"), F.lit(0)).alias("lag_days")
    ).where(F.col("lag_days") <= max_days)
    per_lag = lag.groupBy("lag_days").agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(max_days + 1).select(F.col("id").cast("int").alias("days"))
    # Both sides hold at most max_days + 1 rows.
    cum = (
        days.join(F.broadcast(per_lag), F.col("lag_days") <= F.col("days"), "left")
        .groupBy("days")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("buyers"))
    )
    visitors = d0.agg(F.count(F.lit(1)).alias("visitors")).withColumn("_one", F.lit(1))
    out = cum.withColumn("_one", F.lit(1)).join(F.broadcast(visitors), "_one").drop("_one")
    return out.select(
        "days", "buyers", "visitors", ratio("buyers", "visitors").alias("conversion")
    )


def conversion_by_days_since_first_visit(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of visitors whose first valid order came within N days of their first
    visit, for N = 0..30 (orders before the first visit count at N = 0)."""
    t = Tables(spark, root)
    return conversion_curve(dated_visits(t.visits), valid_orders(t.purchases))


CONVERSION_BY_DAYS_SINCE_FIRST_VISIT_SQL = with_ctes(
    CLEAN_VISITS_SQL, VALID_ORDERS_SQL,
    body="""
, v AS (SELECT uid, min(CAST(start_ts AS DATE)) AS d0 FROM clean_visits GROUP BY uid),
o AS (SELECT uid, min(buy_date) AS d1 FROM valid_orders GROUP BY uid),
l AS (SELECT greatest(date_diff('day', d0, d1), 0) AS lag_days FROM v JOIN o USING (uid)),
n AS (SELECT CAST(range AS INTEGER) AS days FROM range(0, 31))
SELECT n.days, (SELECT count(*) FROM l WHERE lag_days <= n.days) AS buyers,
       (SELECT count(*) FROM v) AS visitors,
       (SELECT count(*) FROM l WHERE lag_days <= n.days) / (SELECT count(*) FROM v) AS conversion
FROM n""",
)


# --- buyer cohorts ---------------------------------------------------------------------------

def buyer_months(orders: DataFrame) -> DataFrame:
    """Valid orders reduced to one row per (uid, month) with the buyer's cohort and lifetime.

    ``priced`` counts orders with a known rouble amount, for averages.
    """
    amount = F.col("revenue_rub") if "revenue_rub" in orders.columns else F.lit(None).cast("double")
    per_month = orders.groupBy("uid", period_start("buy_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(amount).alias("revenue_rub"),
        F.count(amount).alias("priced"),
    )
    firsts = per_month.groupBy("uid").agg(F.min("month").alias("cohort_month"))
    return per_month.join(firsts, "uid").withColumn(
        "lifetime", months_between_starts("cohort_month", "month")
    )


def cohort_summary(orders: DataFrame) -> DataFrame:
    months = buyer_months(orders)
    return months.groupBy("cohort_month").agg(
        F.count_distinct("uid").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("lifetime") == 0, F.col("orders"))), F.lit(0))
        .cast("bigint").alias("first_month_orders"),
        F.sum(F.when(F.col("lifetime") == 0, F.col("revenue_rub"))).alias(
            "first_month_revenue_rub"
        ),
    )


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase: buyers, and their orders and revenue in that month."""
    t = Tables(spark, root)
    return cohort_summary(valid_orders(t.purchases, t.fx_rates))


_BUYER_MONTHS_SQL = """
, bm AS (SELECT uid, CAST(date_trunc('month', buy_date) AS DATE) AS month, count(*) AS orders,
                sum(revenue_rub) AS revenue_rub, count(revenue_rub) AS priced
         FROM orders_rub GROUP BY 1, 2),
bf AS (SELECT uid, min(month) AS cohort_month FROM bm GROUP BY uid),
bl AS (SELECT bm.*, bf.cohort_month,
              CAST(date_diff('month', bf.cohort_month, bm.month) AS INTEGER) AS lifetime
       FROM bm JOIN bf USING (uid))"""

BUYER_COHORTS_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_BUYER_MONTHS_SQL + """
SELECT cohort_month, count(DISTINCT uid) AS buyers,
       CAST(coalesce(sum(orders) FILTER (WHERE lifetime = 0), 0) AS BIGINT) AS first_month_orders,
       sum(revenue_rub) FILTER (WHERE lifetime = 0) AS first_month_revenue_rub
FROM bl GROUP BY cohort_month""",
)


def orders_per_buyer(orders: DataFrame, months: int = 6) -> DataFrame:
    bm = buyer_months(orders)
    out = bm.groupBy("cohort_month").agg(
        F.count_distinct("uid").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("lifetime") < months, F.col("orders"))), F.lit(0))
        .cast("bigint").alias("orders"),
    )
    return out.withColumn("orders_per_buyer", ratio("orders", "buyers"))


def purchases_per_buyer_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid orders per buyer in lifetime months 0 to 5, per buyer cohort."""
    return orders_per_buyer(valid_orders(Tables(spark, root).purchases))


PURCHASES_PER_BUYER_BY_COHORT_SQL = with_ctes(
    VALID_ORDERS_SQL,
    body=", orders_rub AS (SELECT *, revenue AS revenue_rub FROM valid_orders)"
    + _BUYER_MONTHS_SQL + """
SELECT cohort_month, count(DISTINCT uid) AS buyers,
       CAST(coalesce(sum(orders) FILTER (WHERE lifetime < 6), 0) AS BIGINT) AS orders,
       coalesce(sum(orders) FILTER (WHERE lifetime < 6), 0) / count(DISTINCT uid)
         AS orders_per_buyer
FROM bl GROUP BY cohort_month""",
)


def cohort_checks(orders: DataFrame) -> DataFrame:
    bm = buyer_months(orders)
    out = bm.groupBy("cohort_month", "lifetime").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_rub").alias("revenue_rub"),
        F.sum("priced").alias("_priced"),
    )
    return out.select(
        "cohort_month", "lifetime", "orders", "revenue_rub",
        ratio("revenue_rub", "_priced").alias("avg_check"),
    )


def average_check_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Mean rouble order value per buyer cohort and lifetime month."""
    t = Tables(spark, root)
    return cohort_checks(valid_orders(t.purchases, t.fx_rates))


AVERAGE_CHECK_BY_COHORT_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_BUYER_MONTHS_SQL + """
SELECT cohort_month, lifetime, CAST(sum(orders) AS BIGINT) AS orders,
       sum(revenue_rub) AS revenue_rub,
       CASE WHEN sum(priced) > 0 THEN sum(revenue_rub) / sum(priced) END AS avg_check
FROM bl GROUP BY 1, 2""",
)


def cohort_lifetime_grid(bm: DataFrame) -> DataFrame:
    """Every (cohort_month, lifetime) from 0 to the last month with an order.

    Its size is cohorts x months of the span; it is derived from the aggregated rows.
    """
    last = bm.agg(F.max("month").alias("_last")).withColumn("_one", F.lit(1))
    cohorts = bm.groupBy("cohort_month").agg(F.count_distinct("uid").alias("buyers"))
    spans = cohorts.withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one")
    return spans.select(
        "cohort_month",
        "buyers",
        F.explode(
            F.sequence(F.lit(0), months_between_starts("cohort_month", "_last"))
        ).alias("lifetime"),
    )


def cumulative_per_cohort(grid: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-cell revenue onto a grid and add its running sum over lifetime per key.

    Each window partition is one cohort (and source): at most the months of the span.
    """
    joined = grid.join(cells, [*keys, "lifetime"], "left")
    w = Window.partitionBy(*keys).orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("cum_revenue_rub", F.coalesce(F.sum("revenue_rub").over(w), F.lit(0.0)))


def lifetime_value(orders: DataFrame) -> DataFrame:
    bm = buyer_months(orders)
    cells = bm.groupBy("cohort_month", "lifetime").agg(F.sum("revenue_rub").alias("revenue_rub"))
    cum = cumulative_per_cohort(cohort_lifetime_grid(bm), cells, ["cohort_month"])
    return cum.select(
        "cohort_month", "lifetime", "buyers",
        ratio("cum_revenue_rub", "buyers").alias("ltv"),
    )


def ltv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative rouble revenue per buyer of each cohort, for every lifetime month up to the
    last month with data."""
    t = Tables(spark, root)
    return lifetime_value(valid_orders(t.purchases, t.fx_rates))


LTV_BY_COHORT_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_BUYER_MONTHS_SQL + """,
c AS (SELECT cohort_month, count(DISTINCT uid) AS buyers FROM bl GROUP BY 1),
g AS (SELECT c.cohort_month, c.buyers, CAST(unnest(range(0, date_diff('month', c.cohort_month,
             (SELECT max(month) FROM bm)) + 1)) AS INTEGER) AS lifetime FROM c),
cell AS (SELECT cohort_month, lifetime, sum(revenue_rub) AS revenue_rub FROM bl GROUP BY 1, 2)
SELECT g.cohort_month, g.lifetime, g.buyers,
       coalesce(sum(cell.revenue_rub) OVER (PARTITION BY g.cohort_month ORDER BY g.lifetime
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) / g.buyers AS ltv
FROM g LEFT JOIN cell USING (cohort_month, lifetime)""",
)


def revenue_matrix(orders: DataFrame, months: int = MATRIX_MONTHS) -> DataFrame:
    bm = buyer_months(orders).where(F.col("lifetime") < months)
    names = [f"m{i}" for i in range(months)]
    table = cross_tab(
        bm, ["cohort_month"], "lifetime", list(range(months)),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)), fill=0.0, names=names,
    )
    return table.select("cohort_month", *[F.col(n).cast("double").alias(n) for n in names])


def cohort_revenue_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Buyer cohort against lifetime month 0..11, rouble revenue in each cell (0 if none)."""
    t = Tables(spark, root)
    return revenue_matrix(valid_orders(t.purchases, t.fx_rates))


COHORT_REVENUE_MATRIX_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_BUYER_MONTHS_SQL + "\nSELECT cohort_month, "
    + ", ".join(
        f"CAST(coalesce(sum(revenue_rub) FILTER (WHERE lifetime = {i}), 0.0) AS DOUBLE) AS m{i}"
        for i in range(MATRIX_MONTHS)
    )
    + "\nFROM bl GROUP BY cohort_month",
)


# --- repeat purchases and RFM ----------------------------------------------------------------

def repeat_rate(orders: DataFrame, window_days: int = 90) -> DataFrame:
    firsts = orders.groupBy("uid").agg(
        F.min(F.struct("buy_ts", "purchase_id")).alias("_f")
    ).select("uid", F.col("_f.buy_ts").alias("_first_ts"), F.col("_f.purchase_id").alias("_first_id"))
    later = (
        orders.select("uid", "buy_ts", "purchase_id")
        .join(firsts, "uid")
        .where(
            (F.col("purchase_id") != F.col("_first_id"))
            & (F.col("buy_ts") > F.col("_first_ts"))
            & (F.col("buy_ts") <= F.col("_first_ts") + F.expr(f"INTERVAL {window_days} DAYS"))
        )
        .select("uid")
        .distinct()
        .withColumn("_repeat", F.lit(1))
    )
    marked = firsts.join(later, "uid", "left")
    out = marked.groupBy(period_start(F.to_date("_first_ts"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count("_repeat").alias("repeaters")
    )
    return out.withColumn("repeat_rate", ratio("repeaters", "buyers"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's first-time buyers with another valid order within 90 days."""
    return repeat_rate(valid_orders(Tables(spark, root).purchases))


REPEAT_PURCHASE_RATE_SQL = with_ctes(
    VALID_ORDERS_SQL,
    body="""
, f AS (SELECT uid, buy_ts AS first_ts, purchase_id AS first_id FROM valid_orders
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY buy_ts, purchase_id) = 1),
r AS (SELECT DISTINCT o.uid FROM valid_orders o JOIN f USING (uid)
      WHERE o.purchase_id <> f.first_id AND o.buy_ts > f.first_ts
        AND o.buy_ts <= f.first_ts + INTERVAL 90 DAY)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, count(*) AS buyers,
       count(r.uid) AS repeaters, count(r.uid) / count(*) AS repeat_rate
FROM f LEFT JOIN r USING (uid) GROUP BY 1""",
)


def rfm(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    per_uid = saved(orders.groupBy("uid").agg(
        F.max("buy_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("monetary"),
    ), "buyers")
    if as_of is None:
        ref = per_uid.agg(F.date_add(F.max("_last"), 1).alias("_as_of"))
    else:
        ref = orders.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    # The reference date is a single row.
    dated = per_uid.withColumn("_one", F.lit(1)).join(
        F.broadcast(ref.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
    base = dated.select(
        "uid",
        F.datediff("_as_of", "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    scored = global_ntile(base, [F.col("recency_days").asc(), F.col("uid").asc()], 5, "_r")
    scored = scored.withColumn("r_score", (6 - F.col("_r")).cast("int")).drop("_r")
    scored = global_ntile(scored, [F.col("frequency").asc(), F.col("uid").asc()], 5, "f_score")
    scored = global_ntile(scored, [F.col("monetary").asc(), F.col("uid").asc()], 5, "m_score")
    return scored.select(
        "uid", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def rfm_segments(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buyer as of ``as_of``.

    ``as_of`` defaults to the day after the last valid buy date. Each score cuts buyers,
    sorted by the value and then uid, into five groups of sizes differing by at most one,
    larger groups first; the most recent buyers get recency 5, the lowest frequency and
    monetary values get 1.
    """
    t = Tables(spark, root)
    return rfm(valid_orders(t.purchases, t.fx_rates), as_of)


RFM_SEGMENTS_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
, u AS (SELECT uid, CAST(date_diff('day', max(buy_date),
                         (SELECT max(buy_date) + INTERVAL 1 DAY FROM orders_rub)) AS INTEGER)
                  AS recency_days,
               count(*) AS frequency, coalesce(sum(revenue_rub), 0.0) AS monetary
        FROM orders_rub GROUP BY uid)
SELECT uid, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, uid) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, uid) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, uid) AS INTEGER) AS m_score
FROM u""",
)


# --- retention by first source ---------------------------------------------------------------

def retention_by_source(visits: DataFrame, sources: DataFrame) -> DataFrame:
    """Monthly retention of first-visit cohorts split by the traffic source of the first visit.

    The first visit comes from a partial min per uid (see ``first_touch``). A visitor is
    always active in their cohort month, so the cohort size is the lifetime-0 count, taken with
    a window over each (cohort, source) group of at most a few dozen rows; this keeps a NULL
    source (missing or unknown) as a group of its own without a null-safe join.
    """
    periods = visits.select("uid", period_start("visit_date", "month").alias("_period")).distinct()
    firsts = first_touch(visits).select("uid", "cohort_month", "source_id")
    lifetime = months_between_starts("cohort_month", "_period").alias("lifetime")
    active = (
        periods.join(firsts, "uid")
        .groupBy("cohort_month", "source_id", lifetime)
        .agg(F.count(F.lit(1)).alias("active"))
    )
    group = Window.partitionBy("cohort_month", "source_id")
    sized = active.withColumn(
        "cohort_size", F.max(F.when(F.col("lifetime") == 0, F.col("active"))).over(group)
    )
    named = sized.join(sources.select("source_id", "source_name"), "source_id", "left")
    return named.select(
        "cohort_month", "source_id", "source_name", "lifetime", "cohort_size", "active",
        ratio("active", "cohort_size").alias("retention"),
    )


def cohort_retention_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-visit month cohort active in each later month, per first source."""
    t = Tables(spark, root)
    return retention_by_source(dated_visits(t.visits), t.sources)


COHORT_RETENTION_BY_SOURCE_SQL = with_ctes(
    CLEAN_VISITS_SQL,
    body="""
, p AS (SELECT DISTINCT uid, CAST(date_trunc('month', start_ts) AS DATE) AS period
        FROM clean_visits),
f AS (SELECT uid, CAST(date_trunc('month', start_ts) AS DATE) AS cohort_month,
             CASE WHEN source_id <> 99 THEN source_id END AS source_id
      FROM clean_visits
      QUALIFY row_number() OVER (PARTITION BY uid ORDER BY start_ts, visit_id) = 1),
s AS (SELECT cohort_month, source_id, count(*) AS cohort_size FROM f GROUP BY 1, 2),
a AS (SELECT f.cohort_month, f.source_id,
             CAST(date_diff('month', f.cohort_month, p.period) AS INTEGER) AS lifetime,
             count(*) AS active
      FROM p JOIN f USING (uid) GROUP BY 1, 2, 3)
SELECT a.cohort_month, a.source_id, src.source_name, a.lifetime, s.cohort_size, a.active,
       a.active / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
             AND a.source_id IS NOT DISTINCT FROM s.source_id
LEFT JOIN sources src ON src.source_id = a.source_id""",
)
