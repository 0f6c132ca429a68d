"""Show panels: sell-through, sales lead time, the sales curve, refunds and weekly rankings.

Orders are matched to the current catalogue (latest version per show, withdrawn shows absent).
The catalogue holds one row per show, so every join here is keyed by show_id and sized by the
catalogue, not by the orders; the orders are aggregated per show before they meet it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import period_start
from marquee.operators.asof import attach_as_of
from marquee.operators.dedup import latest_per_key
from marquee.operators.measures import ratio
from marquee.operators.ranking import ranked_within
from marquee.plans.clean import (
    ALL_ORDERS_SQL,
    CATALOGUE_SQL,
    VALID_ORDERS_SQL,
    current_catalogue,
    dedup_orders,
    valid_orders,
    with_ctes,
)
from marquee.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000
# Longest lead, in days before the show, drawn on the sales curve.
CURVE_DAYS = 90


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, rounded down (negative if it is earlier)."""
    first, last = [F.col(c) if isinstance(c, str) else c for c in (start, end)]
    micros = F.unix_micros(last.cast("timestamp")) - F.unix_micros(first.cast("timestamp"))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def lead_days(starts_at: str = "starts_at", buy_ts: str = "buy_ts") -> Column:
    """Whole days from purchase to show start, rounded down (negative after the start)."""
    return days_between(buy_ts, starts_at)


# --- sell-through ------------------------------------------------------------------------------

def sell_through(orders: DataFrame, catalogue: DataFrame, venues: DataFrame) -> DataFrame:
    sold = orders.groupBy("show_id").agg(F.sum("tickets").cast("bigint").alias("tickets_sold"))
    shows = catalogue.select("show_id", "venue_id")
    out = (
        shows.join(sold, "show_id", "left")
        .join(venues.select("venue_id", "capacity"), "venue_id", "left")
        .fillna({"tickets_sold": 0})
    )
    return out.select(
        "show_id", "venue_id", "capacity", "tickets_sold",
        ratio("tickets_sold", "capacity").alias("sell_through"),
    )


def show_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold per live show against its venue capacity (above 1 means oversold)."""
    t = Tables(spark, root)
    return sell_through(valid_orders(t.purchases), current_catalogue(t.show_changes), t.venues)


SHOW_SELL_THROUGH_SQL = with_ctes(
    VALID_ORDERS_SQL, CATALOGUE_SQL,
    body="""
, sold AS (SELECT show_id, sum(tickets) AS tickets_sold FROM valid_orders GROUP BY show_id)
SELECT k.show_id, k.venue_id, v.capacity, coalesce(s.tickets_sold, 0)::BIGINT AS tickets_sold,
       CASE WHEN v.capacity <> 0 THEN coalesce(s.tickets_sold, 0) / v.capacity END
         AS sell_through
FROM catalogue k LEFT JOIN sold s USING (show_id) LEFT JOIN venues v USING (venue_id)""",
)


# --- lead time ---------------------------------------------------------------------------------

def orders_with_lead(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Valid orders of live shows with the show's genre and the order's lead time in days.

    The catalogue side is the small one; adaptive execution broadcasts it when its measured
    size allows and otherwise sort-merges, splitting a headliner show's hot partition.
    """
    shows = catalogue.select("show_id", "genre", "starts_at")
    return orders.select("show_id", "buy_ts", "tickets").join(shows, "show_id").withColumn(
        "lead_days", lead_days()
    )


def lead_time_histogram(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    return orders_with_lead(orders, catalogue).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets").cast("bigint").alias("tickets")
    )


def sales_lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders and tickets by whole days between purchase and show start."""
    t = Tables(spark, root)
    return lead_time_histogram(valid_orders(t.purchases), current_catalogue(t.show_changes))


_LEAD_SQL = """
, lead AS (
  SELECT o.tickets, k.genre,
         CAST(floor((epoch_us(k.starts_at) - epoch_us(o.buy_ts)) / 86400000000.0) AS INTEGER)
           AS lead_days
  FROM valid_orders o JOIN catalogue k USING (show_id))"""

SALES_LEAD_TIME_HISTOGRAM_SQL = with_ctes(
    VALID_ORDERS_SQL, CATALOGUE_SQL,
    body=_LEAD_SQL + """
SELECT lead_days, count(*) AS orders, sum(tickets)::BIGINT AS tickets FROM lead GROUP BY 1""",
)


def sales_curve(orders: DataFrame, catalogue: DataFrame, max_days: int = CURVE_DAYS) -> DataFrame:
    """Per genre and d in 0..max_days, the share of kept tickets sold d or more days ahead.

    Orders are reduced to (genre, lead_days) cells first; the grid of genres times days and the
    suffix sums then work on at most (genres x (max_days + 1)) rows.
    """
    kept = orders_with_lead(orders, catalogue).where(F.col("lead_days").between(0, max_days))
    cells = kept.groupBy("genre", "lead_days").agg(F.sum("tickets").alias("tickets"))
    grid = cells.select(F.col("genre").alias("g")).distinct().select(
        "g", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("d")
    )
    joined = grid.join(
        cells, F.col("g").eqNullSafe(F.col("genre")) & (F.col("d") == F.col("lead_days")), "left"
    ).select(
        F.col("g").alias("genre"), F.col("d").alias("lead_days"),
        F.coalesce(F.col("tickets"), F.lit(0)).alias("t"),
    )
    ahead = Window.partitionBy("genre").orderBy(F.col("lead_days").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.partitionBy("genre")
    return joined.select(
        "genre",
        "lead_days",
        ratio(F.sum("t").over(ahead), F.sum("t").over(everything)).alias("cum_share"),
    )


def sales_curve_before_show(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the cumulative share of tickets sold by each number of days before the show."""
    t = Tables(spark, root)
    return sales_curve(valid_orders(t.purchases), current_catalogue(t.show_changes))


SALES_CURVE_BEFORE_SHOW_SQL = with_ctes(
    VALID_ORDERS_SQL, CATALOGUE_SQL,
    body=_LEAD_SQL + """,
kept AS (SELECT genre, lead_days, tickets FROM lead WHERE lead_days BETWEEN 0 AND 90),
g AS (SELECT DISTINCT genre FROM kept),
d AS (SELECT CAST(range AS INTEGER) AS lead_days FROM range(0, 91))
SELECT g.genre, d.lead_days,
       coalesce((SELECT sum(tickets) FROM kept k
         WHERE k.genre IS NOT DISTINCT FROM g.genre AND k.lead_days >= d.lead_days), 0)
       / (SELECT sum(tickets) FROM kept k WHERE k.genre IS NOT DISTINCT FROM g.genre)
       AS cum_share
FROM g CROSS JOIN d""",
)


# --- refunds -----------------------------------------------------------------------------------

def refund_rates(all_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    settled = all_orders.where(F.col("status").isin("paid", "refunded", "cancelled"))
    per_show = settled.groupBy(
        "show_id", period_start("buy_date", "month").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )
    tagged = per_show.join(catalogue.select("show_id", "genre"), "show_id", "left")
    per = tagged.groupBy("genre", "month_start").agg(
        F.sum("orders").alias("orders"),
        F.sum("refunded").alias("refunded"),
        F.sum("cancelled").alias("cancelled"),
    )
    return per.withColumn(
        "refund_rate", ratio(F.col("refunded") + F.col("cancelled"), "orders")
    )


def refund_rate_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Share of settled orders (paid, refunded, cancelled) refunded or cancelled, per genre and
    month; orders of shows no longer in the catalogue count under a NULL genre."""
    t = Tables(spark, root)
    return refund_rates(dedup_orders(t.purchases), current_catalogue(t.show_changes))


REFUND_RATE_BY_GENRE_SQL = with_ctes(
    ALL_ORDERS_SQL, CATALOGUE_SQL,
    body="""
SELECT k.genre, CAST(date_trunc('month', o.buy_date) AS DATE) AS month_start,
       count(*) AS orders,
       count(*) FILTER (WHERE o.status = 'refunded') AS refunded,
       count(*) FILTER (WHERE o.status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE o.status IN ('refunded', 'cancelled')) / count(*) AS refund_rate
FROM all_orders o LEFT JOIN catalogue k USING (show_id)
WHERE o.status IN ('paid', 'refunded', 'cancelled')
GROUP BY 1, 2""",
)


# --- weekly ranking ----------------------------------------------------------------------------

def weekly_rank_change(orders: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` shows by tickets per Monday-start week with their rank the week before.

    Ranks are taken over all shows of a week (a window per week over one row per show), so a
    show outside the previous week's top n still gets its true previous rank.
    """
    per = orders.groupBy(
        period_start("buy_date", "week").alias("week_start"), "show_id"
    ).agg(F.sum("tickets").cast("bigint").alias("tickets"))
    ranked = ranked_within(per, ["week_start"], "tickets", "show_id")
    prev = ranked.select(
        F.date_add("week_start", 7).alias("week_start"), "show_id",
        F.col("rank").alias("prev_rank"),
    )
    top = ranked.where(F.col("rank") <= n)
    out = top.join(prev, ["week_start", "show_id"], "left")
    return out.select(
        "week_start", "rank", "show_id", "tickets", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


def show_rank_change_weekly(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Weekly top-n shows by tickets and their change in rank from the previous week."""
    t = Tables(spark, root)
    return weekly_rank_change(valid_orders(t.purchases), n)


SHOW_RANK_CHANGE_WEEKLY_SQL = with_ctes(
    VALID_ORDERS_SQL,
    body="""
, per AS (SELECT CAST(date_trunc('week', buy_date) AS DATE) AS week_start, show_id,
                 sum(tickets)::BIGINT AS tickets FROM valid_orders GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                     ORDER BY tickets DESC, show_id) AS INTEGER) AS rank FROM per)
SELECT r.week_start, r.rank, r.show_id, r.tickets, p.rank AS prev_rank,
       p.rank - r.rank AS rank_change
FROM r LEFT JOIN r p ON p.show_id = r.show_id AND p.week_start = r.week_start - INTERVAL 7 DAY
WHERE r.rank <= 20""",
)


# --- venue utilisation -------------------------------------------------------------------------

def venue_utilisation(orders: DataFrame, catalogue: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue and calendar month of the performance: live shows, seats offered (shows times
    capacity), tickets sold and the share of seats sold.

    Orders are summed per show before they meet the catalogue, so the join and the grouping by
    venue and month see one row per show whatever the number of orders.
    """
    sold = orders.groupBy("show_id").agg(F.sum("tickets").alias("tickets_sold"))
    shows = catalogue.select(
        "show_id", "venue_id", period_start(F.to_date("starts_at"), "month").alias("show_month")
    )
    per_month = (
        shows.join(sold, "show_id", "left")
        .groupBy("venue_id", "show_month")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
        )
    )
    out = per_month.join(venues.select("venue_id", "capacity"), "venue_id", "left")
    seats = (F.col("shows") * F.col("capacity")).cast("bigint")
    return out.select(
        "venue_id", "show_month", "shows", "capacity", seats.alias("seats"), "tickets_sold",
        ratio("tickets_sold", seats).alias("utilisation"),
    )


def venue_utilisation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold against seats offered per venue and month of the show (above 1: oversold;
    NULL where the venue's capacity is unknown)."""
    t = Tables(spark, root)
    return venue_utilisation(valid_orders(t.purchases), current_catalogue(t.show_changes), t.venues)


VENUE_UTILISATION_MONTHLY_SQL = with_ctes(
    VALID_ORDERS_SQL, CATALOGUE_SQL,
    body="""
, sold AS (SELECT show_id, sum(tickets) AS tickets_sold FROM valid_orders GROUP BY show_id),
per_month AS (
  SELECT k.venue_id, CAST(date_trunc('month', k.starts_at) AS DATE) AS show_month,
         count(*) AS shows, CAST(coalesce(sum(s.tickets_sold), 0) AS BIGINT) AS tickets_sold
  FROM catalogue k LEFT JOIN sold s USING (show_id) GROUP BY 1, 2)
SELECT p.venue_id, p.show_month, p.shows, v.capacity,
       CAST(p.shows * v.capacity AS BIGINT) AS seats, p.tickets_sold,
       CASE WHEN p.shows * v.capacity <> 0 THEN p.tickets_sold / (p.shows * v.capacity) END
         AS utilisation
FROM per_month p LEFT JOIN venues v USING (venue_id)""",
)


# --- slow sellers ------------------------------------------------------------------------------

# A show sells slowly below this share of what its genre had sold by the same day.
SLOW_PACE = 0.5


def tickets_by_day(sales: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (show_id, day, ...) with the tickets sold in the show's first ``day`` days.

    ``sales`` holds tickets per (show_id, day on sale). Both are merged per show and summed
    along the days, so a show is read once however many days are asked for.
    """
    asked = F.struct(*[c for c in days.columns if c not in ("show_id", "day")])
    rows = sales.select(
        "show_id", (F.col("day") + 1).alias("day"), "tickets",
        F.lit(None).cast(days.select(asked.alias("a")).schema["a"].dataType).alias("asked"),
    ).unionByName(days.select("show_id", "day", F.lit(0).cast("bigint").alias("tickets"),
                              asked.alias("asked")))
    so_far = Window.partitionBy("show_id").orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("sold", F.sum("tickets").over(so_far)).where(
        F.col("asked").isNotNull()).select("show_id", "day", "sold", "asked.*")


def selling_pace(orders: DataFrame, catalogue: DataFrame, openings: DataFrame,
                 as_of: dt.datetime, threshold: float = SLOW_PACE) -> DataFrame:
    """Tickets of each show on sale at ``as_of`` against past shows equally long on sale.

    Past shows are matched with the distinct numbers of days asked for in their genre, which
    the calendar bounds, not with the shows on sale.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    opened = openings.where(F.col("on_sale_at").isNotNull()).groupBy("show_id").agg(
        F.min("on_sale_at").alias("on_sale_at"))
    shows = catalogue.select("show_id", "genre", "starts_at").join(opened, "show_id")
    sales = orders.join(opened, "show_id").groupBy(
        "show_id", days_between("on_sale_at", "buy_ts").alias("day")
    ).agg(F.sum("tickets").cast("bigint").alias("tickets"))

    selling = shows.where((F.col("on_sale_at") <= now) & (now < F.col("starts_at"))).select(
        "show_id", "genre", days_between("on_sale_at", now).alias("day"))
    asked = selling.select(F.col("genre").alias("_genre"), "day").distinct()
    past = shows.where(F.col("starts_at") <= now).select(
        "show_id", "genre", days_between("on_sale_at", "starts_at").alias("_days"))
    peers = past.join(
        asked, F.col("genre").eqNullSafe(F.col("_genre")) & (F.col("day") <= F.col("_days"))
    ).select("show_id", "day", "genre")
    usual = tickets_by_day(sales, peers).groupBy(
        F.col("genre").alias("_genre"), F.col("day").alias("_day")
    ).agg(F.count(F.lit(1)).alias("peers"), F.percentile("sold", F.lit(0.5)).alias("expected"))
    return tickets_by_day(sales, selling).join(
        usual, F.col("genre").eqNullSafe(F.col("_genre")) & (F.col("day") == F.col("_day")), "left"
    ).withColumn("pace", ratio("sold", "expected")).select(
        "show_id", "genre", F.col("day").cast("int").alias("days_on_sale"),
        F.col("sold").alias("tickets"), F.coalesce("peers", F.lit(0)).alias("peers"),
        "expected", "pace",
        F.coalesce(F.col("pace") < threshold, F.lit(False)).alias("slow"),
    )


def slow_selling_shows(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       threshold: float = SLOW_PACE) -> DataFrame:
    """Shows on sale at ``as_of`` (default: the last valid order) and how well they sell."""
    t = Tables(spark, root)
    orders = valid_orders(t.purchases)
    now = as_of or orders.agg(F.max("buy_ts")).first()[0] or dt.datetime.min
    return selling_pace(orders, current_catalogue(t.show_changes), t.sale_openings, now, threshold)


SLOW_SELLING_SHOWS_SQL = with_ctes(VALID_ORDERS_SQL, CATALOGUE_SQL, body="""
, now AS (SELECT max(buy_ts) AS as_of FROM valid_orders),
s AS (SELECT DISTINCT c.show_id, c.genre, c.starts_at, o.on_sale_at, as_of
      FROM catalogue c JOIN sale_openings o ON c.show_id = o.show_id, now
      WHERE o.on_sale_at IS NOT NULL),
cur AS (SELECT *, (epoch_us(as_of) - epoch_us(on_sale_at)) // 86400000000 AS d
        FROM s WHERE on_sale_at <= as_of AND as_of < starts_at),
own AS (SELECT c.show_id, sum(v.tickets) AS tickets FROM cur c JOIN valid_orders v
          ON v.show_id = c.show_id AND v.buy_ts < c.on_sale_at + to_days(c.d::INT) GROUP BY 1),
pairs AS (SELECT c.show_id, p.show_id AS peer, c.d, p.on_sale_at FROM cur c JOIN s p
            ON c.genre IS NOT DISTINCT FROM p.genre AND p.starts_at <= p.as_of
           AND p.on_sale_at + to_days(c.d::INT) <= p.starts_at),
sold AS (SELECT q.show_id, q.peer, coalesce(sum(v.tickets), 0) AS n FROM pairs q
         LEFT JOIN valid_orders v
           ON v.show_id = q.peer AND v.buy_ts < q.on_sale_at + to_days(q.d::INT) GROUP BY 1, 2),
usual AS (SELECT show_id, count(*) AS peers, median(n)::DOUBLE AS expected FROM sold GROUP BY 1)
SELECT c.show_id, c.genre, c.d::INT AS days_on_sale,
       coalesce(o.tickets, 0)::BIGINT AS tickets, coalesce(u.peers, 0) AS peers, u.expected,
       coalesce(o.tickets, 0) / nullif(u.expected, 0) AS pace,
       coalesce(coalesce(o.tickets, 0) / nullif(u.expected, 0) < 0.5, false) AS slow
FROM cur c LEFT JOIN own o ON c.show_id = o.show_id LEFT JOIN usual u ON c.show_id = u.show_id""")


# --- orders whose show has changed ---------------------------------------------------------------

def show_notices(orders: DataFrame, show_changes: DataFrame) -> DataFrame:
    """Orders whose show was withdrawn, or has another time or venue than when it was bought.

    What was bought is the version that held at the time of the order, or the first one if the
    order came before it. Changes that were taken back since are none.
    """
    sold = attach_as_of(
        orders.select("purchase_id", "uid", "show_id", "buy_ts"),
        show_changes.where(F.col("op") == "upsert"),
        "show_id", "buy_ts", "updated_at", ["starts_at", "venue_id"], "sold", else_first=True)
    now = latest_per_key(show_changes, ["show_id"], "updated_at").select(
        "show_id", (F.col("op") == "delete").alias("gone"), "starts_at", "venue_id")
    moved = ~F.col("starts_at").eqNullSafe(F.col("sold.starts_at"))
    elsewhere = ~F.col("venue_id").eqNullSafe(F.col("sold.venue_id"))
    change = (
        F.when(F.col("gone"), "withdrawn").when(moved & elsewhere, "time and venue")
        .when(moved, "time").when(elsewhere, "venue"))
    return sold.join(now, "show_id").withColumn("change", change).where(
        "change is not null").select(
        "purchase_id", "uid", "show_id", "change",
        F.col("sold.starts_at").alias("old_starts_at"),
        F.when(~F.col("gone"), F.col("starts_at")).alias("new_starts_at"),
        F.col("sold.venue_id").alias("old_venue_id"),
        F.when(~F.col("gone"), F.col("venue_id")).alias("new_venue_id"))


def changed_show_notices(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders whose buyers must hear of a withdrawn show, a new time or a new venue."""
    t = Tables(spark, root)
    return show_notices(valid_orders(t.purchases), t.show_changes)


CHANGED_SHOW_NOTICES_SQL = with_ctes(VALID_ORDERS_SQL, body="""
, b AS (
  SELECT o.purchase_id, u.starts_at, u.venue_id
  FROM valid_orders o JOIN show_changes u ON o.show_id = u.show_id AND u.op = 'upsert'
  QUALIFY row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY u.updated_at <= o.buy_ts DESC,
             CASE WHEN u.updated_at <= o.buy_ts THEN -epoch_us(u.updated_at)
                  ELSE epoch_us(u.updated_at) END) = 1
),
n AS (SELECT * FROM show_changes
      QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC) = 1)
SELECT o.purchase_id, o.uid, o.show_id,
       CASE WHEN n.op = 'delete' THEN 'withdrawn'
            WHEN n.starts_at = b.starts_at THEN 'venue'
            WHEN n.venue_id = b.venue_id THEN 'time' ELSE 'time and venue' END AS change,
       b.starts_at AS old_starts_at, CASE WHEN n.op <> 'delete' THEN n.starts_at END AS new_starts_at,
       b.venue_id AS old_venue_id, CASE WHEN n.op <> 'delete' THEN n.venue_id END AS new_venue_id
FROM valid_orders o JOIN n ON o.show_id = n.show_id LEFT JOIN b ON o.purchase_id = b.purchase_id
WHERE n.op = 'delete' OR n.starts_at <> b.starts_at OR n.venue_id <> b.venue_id""")
