"""Sales panels: headline tiles, revenue breakdowns, time series, rankings and distributions.

All of them start from the valid orders (paid, one per purchase_id) with revenue in roubles, or
from the order facts that add the current show's genre, venue and city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import period_start
from marquee.functions.normalize import STATUSES, clean_genre
from marquee.operators.cubes import cross_tab, histogram, subtotals
from marquee.operators.lookups import attach_dimensions
from marquee.operators.measures import breakdown, kpi_summary as summarise, ratio, with_share
from marquee.operators.ranking import ranked_within, top_n
from marquee.operators.timeseries import period_change, time_series, trailing_stats
from marquee.plans.clean import (
    ALL_ORDERS_SQL,
    CATALOGUE_SQL,
    VALID_ORDERS_RUB_SQL,
    current_catalogue,
    dedup_orders,
    valid_orders,
    with_ctes,
)
from marquee.plans.facts import PURCHASE_FACTS_CTE, purchase_facts_of
from marquee.sources.tables import Tables


def order_measures() -> dict[str, F.Column]:
    """Orders, buyers and rouble revenue of a set of valid orders."""
    return {
        "orders": F.count(F.lit(1)),
        "buyers": F.count_distinct("uid"),
        "revenue_rub": F.sum("revenue_rub"),
    }


def avg_check(revenue: str = "revenue_rub") -> F.Column:
    """Mean order value over orders whose rouble revenue is known."""
    return F.avg(revenue)


# --- headline tiles ------------------------------------------------------------------------

def kpi_tiles(orders: DataFrame) -> DataFrame:
    return summarise(
        orders,
        {
            "orders": F.count(F.lit(1)),
            "buyers": F.count_distinct("uid"),
            "tickets": F.sum("tickets").cast("bigint"),
            "revenue_rub": F.sum("revenue_rub"),
            "avg_check": avg_check(),
        },
    )


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers, tickets, revenue and average check over all valid orders."""
    t = Tables(spark, root)
    return kpi_tiles(valid_orders(t.purchases, t.fx_rates))


KPI_SUMMARY_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
SELECT count(*) AS orders, count(DISTINCT uid) AS buyers, CAST(sum(tickets) AS BIGINT) AS tickets,
       sum(revenue_rub) AS revenue_rub, avg(revenue_rub) AS avg_check
FROM orders_rub""",
)


# --- breakdowns ----------------------------------------------------------------------------

def genre_revenue(facts: DataFrame) -> DataFrame:
    grouped = breakdown(facts, ["genre"], order_measures())
    return with_share(grouped, "revenue_rub")


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and revenue per genre with its share of revenue (NULL genre included)."""
    return genre_revenue(purchase_facts_of(Tables(spark, root))).select(
        "genre", "orders", "buyers", "revenue_rub", "share"
    )


REVENUE_BY_GENRE_SQL = with_ctes(
    PURCHASE_FACTS_CTE,
    body="""
SELECT genre, count(*) AS orders, count(DISTINCT uid) AS buyers, sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / sum(sum(revenue_rub)) OVER () AS share
FROM purchase_facts GROUP BY genre""",
)


def city_revenue(facts: DataFrame) -> DataFrame:
    grouped = breakdown(
        facts,
        ["city_id"],
        {
            "city_name": F.first("city_name", ignorenulls=True),
            "orders": F.count(F.lit(1)),
            "revenue_rub": F.sum("revenue_rub"),
        },
    )
    return with_share(grouped, "revenue_rub")


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per venue city with its share; unknown venue or city is NULL."""
    return city_revenue(purchase_facts_of(Tables(spark, root))).select(
        "city_id", "city_name", "orders", "revenue_rub", "share"
    )


REVENUE_BY_CITY_SQL = with_ctes(
    PURCHASE_FACTS_CTE,
    body="""
SELECT city_id, any_value(city_name) AS city_name, count(*) AS orders,
       sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / sum(sum(revenue_rub)) OVER () AS share
FROM purchase_facts GROUP BY city_id""",
)


def promo_usage(orders: DataFrame) -> DataFrame:
    return breakdown(
        orders,
        ["promo_code"],
        {
            "orders": F.count(F.lit(1)),
            "buyers": F.count_distinct("uid"),
            "revenue_rub": F.sum("revenue_rub"),
            "avg_check": avg_check(),
        },
    )


def promo_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers, revenue and average check per promo code; no code is the NULL group."""
    t = Tables(spark, root)
    return promo_usage(valid_orders(t.purchases, t.fx_rates))


PROMO_CODE_USAGE_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
SELECT promo_code, count(*) AS orders, count(DISTINCT uid) AS buyers,
       sum(revenue_rub) AS revenue_rub, avg(revenue_rub) AS avg_check
FROM orders_rub GROUP BY promo_code""",
)


# --- time series ---------------------------------------------------------------------------

def revenue_series(orders: DataFrame, grain: str) -> DataFrame:
    series = time_series(
        orders,
        "buy_date",
        grain,
        {"orders": F.count(F.lit(1)), "revenue_rub": F.sum("revenue_rub")},
        fill={"orders": 0, "revenue_rub": 0.0},
    )
    return series.select("period_start", "orders", "revenue_rub")


def revenue_time_series(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Orders and revenue per day, Monday-start week or month, empty periods filled with 0."""
    t = Tables(spark, root)
    return revenue_series(valid_orders(t.purchases, t.fx_rates), grain)


def _series_sql(grain: str) -> str:
    label = {
        "day": "buy_date",
        "week": "CAST(date_trunc('week', buy_date) AS DATE)",
        "month": "CAST(date_trunc('month', buy_date) AS DATE)",
    }[grain]
    step = {"day": "1 DAY", "week": "7 DAY", "month": "1 MONTH"}[grain]
    return with_ctes(
        VALID_ORDERS_RUB_SQL,
        body=f"""
, per AS (SELECT {label} AS period_start, count(*) AS orders, sum(revenue_rub) AS revenue_rub
          FROM orders_rub GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period_start), max(period_start),
                                           INTERVAL {step})) AS DATE) AS period_start FROM per)
SELECT cal.period_start, coalesce(per.orders, 0) AS orders,
       coalesce(per.revenue_rub, 0.0) AS revenue_rub
FROM cal LEFT JOIN per USING (period_start)""",
    )


REVENUE_TIME_SERIES_SQL = _series_sql("day")
REVENUE_TIME_SERIES_WEEK_SQL = _series_sql("week")
REVENUE_TIME_SERIES_MONTH_SQL = _series_sql("month")


def revenue_change(orders: DataFrame) -> DataFrame:
    monthly = time_series(
        orders, "buy_date", "month", {"revenue_rub": F.sum("revenue_rub")},
        fill={"revenue_rub": 0.0}, period_col="month_start",
    )
    out = period_change(monthly, "month_start", "revenue_rub")
    return out.select("month_start", "revenue_rub", "change", "pct_change", "running_total")


def monthly_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, change and percent change from the previous month, running total."""
    t = Tables(spark, root)
    return revenue_change(valid_orders(t.purchases, t.fx_rates))


MONTHLY_REVENUE_CHANGE_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
, per AS (SELECT CAST(date_trunc('month', buy_date) AS DATE) AS month_start,
                 sum(revenue_rub) AS revenue_rub FROM orders_rub GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start),
                                           INTERVAL 1 MONTH)) AS DATE) AS month_start FROM per),
filled AS (SELECT cal.month_start, coalesce(per.revenue_rub, 0.0) AS revenue_rub
           FROM cal LEFT JOIN per USING (month_start))
SELECT month_start, revenue_rub,
       revenue_rub - lag(revenue_rub) OVER w AS change,
       CASE WHEN lag(revenue_rub) OVER w <> 0
            THEN (revenue_rub - lag(revenue_rub) OVER w) / lag(revenue_rub) OVER w END
         AS pct_change,
       sum(revenue_rub) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_total
FROM filled WINDOW w AS (ORDER BY month_start)""",
)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Gap-filled daily revenue from the first to the last buy date."""
    return time_series(
        orders, "buy_date", "day", {"revenue_rub": F.sum("revenue_rub")},
        fill={"revenue_rub": 0.0}, period_col="day",
    )


def moving_average(orders: DataFrame, days: int = 7) -> DataFrame:
    stats = trailing_stats(daily_revenue(orders), "day", "revenue_rub", days - 1, True)
    return stats.select("day", "revenue_rub", F.col("_mean").alias(f"ma{days}"))


def revenue_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and its mean over the day and the six days before it."""
    t = Tables(spark, root)
    return moving_average(valid_orders(t.purchases, t.fx_rates), 7)


_DAILY_FILLED_SQL = """
, per AS (SELECT buy_date AS day, sum(revenue_rub) AS revenue_rub FROM orders_rub GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM per),
filled AS (SELECT cal.day, coalesce(per.revenue_rub, 0.0) AS revenue_rub
           FROM cal LEFT JOIN per USING (day))"""

REVENUE_MOVING_AVERAGE_7D_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_DAILY_FILLED_SQL + """
SELECT day, revenue_rub,
       avg(revenue_rub) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM filled""",
)


def anomaly_flags(orders: DataFrame, threshold: float = 3.0, history: int = 28) -> DataFrame:
    stats = trailing_stats(daily_revenue(orders), "day", "revenue_rub", history, False)
    z = F.try_divide(F.col("revenue_rub") - F.col("_mean"), F.col("_sd"))
    return (
        stats.where(F.col("_n") == history)
        .select(
            "day",
            "revenue_rub",
            F.col("_mean").alias(f"mean_{history}"),
            F.col("_sd").alias(f"sd_{history}"),
            F.when(F.col("_sd") != 0, z).alias("z"),
        )
        .withColumn("flagged", F.coalesce(F.abs("z") > F.lit(threshold), F.lit(False)))
    )


def revenue_anomaly_flags(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations off the last 28 days."""
    t = Tables(spark, root)
    return anomaly_flags(valid_orders(t.purchases, t.fx_rates), threshold)


REVENUE_ANOMALY_FLAGS_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body=_DAILY_FILLED_SQL + """,
stats AS (
  SELECT day, revenue_rub,
         count(*) OVER w AS n, avg(revenue_rub) OVER w AS mean_28,
         stddev_samp(revenue_rub) OVER w AS sd_28
  FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, revenue_rub, mean_28, sd_28,
       CASE WHEN sd_28 <> 0 THEN (revenue_rub - mean_28) / sd_28 END AS z,
       coalesce(abs(CASE WHEN sd_28 <> 0 THEN (revenue_rub - mean_28) / sd_28 END) > 3, false)
         AS flagged
FROM stats WHERE n = 28""",
)


# --- rankings ------------------------------------------------------------------------------

def top_shows(orders: DataFrame, catalogue: DataFrame, n: int) -> DataFrame:
    top = top_n(
        orders,
        "show_id",
        {
            "orders": F.count(F.lit(1)),
            "tickets": F.sum("tickets").cast("bigint"),
            "revenue_rub": F.sum("revenue_rub"),
        },
        by="revenue_rub",
        n=n,
    )
    names = catalogue.select("show_id", "title")
    return attach_dimensions(top, [(names, "show_id", "show_id")]).select(
        "rank", "show_id", "title", "orders", "tickets", "revenue_rub"
    )


def top_shows_by_revenue(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` shows with the most rouble revenue, with orders and tickets.

    Ties go to the smaller show_id. The title comes from the current catalogue and is
    NULL for withdrawn shows; it is looked up for the n winners only.
    """
    t = Tables(spark, root)
    return top_shows(
        valid_orders(t.purchases, t.fx_rates), current_catalogue(t.show_changes), n
    )


TOP_SHOWS_BY_REVENUE_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL + "," + CATALOGUE_SQL,
    body="""
, per AS (SELECT show_id, count(*) AS orders, CAST(sum(tickets) AS BIGINT) AS tickets,
                 sum(revenue_rub) AS revenue_rub FROM orders_rub GROUP BY show_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue_rub DESC NULLS LAST,
                                             show_id ASC NULLS LAST) AS INTEGER) AS rank
           FROM per)
SELECT r.rank, r.show_id, k.title, r.orders, r.tickets, r.revenue_rub
FROM ranked r LEFT JOIN catalogue k ON r.show_id = k.show_id WHERE r.rank <= 20""",
)


def city_top_shows(facts: DataFrame, n: int) -> DataFrame:
    top = top_n(
        facts,
        "show_id",
        {
            "tickets": F.sum("tickets").cast("bigint"),
            "revenue_rub": F.sum("revenue_rub"),
        },
        by=["tickets", "revenue_rub"],
        n=n,
        within=["city_id"],
    )
    return top.select("city_id", "rank", "show_id", "tickets", "revenue_rub")


def top_shows_per_city(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling shows by tickets, then revenue, in each venue city (NULL city
    included)."""
    return city_top_shows(purchase_facts_of(Tables(spark, root)), n)


TOP_SHOWS_PER_CITY_SQL = with_ctes(
    PURCHASE_FACTS_CTE,
    body="""
, per AS (SELECT city_id, show_id,
                 CAST(sum(tickets) AS BIGINT) AS tickets, sum(revenue_rub) AS revenue_rub
          FROM purchase_facts GROUP BY city_id, show_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id
                          ORDER BY tickets DESC NULLS LAST, revenue_rub DESC NULLS LAST,
                                   show_id ASC NULLS LAST) AS INTEGER)
                     AS rank FROM per)
SELECT city_id, rank, show_id, tickets, revenue_rub FROM ranked
WHERE rank <= 5""",
)


def venue_ranking(orders: DataFrame, catalogue: DataFrame, venues: DataFrame) -> DataFrame:
    shows = catalogue.select("show_id", "venue_id")
    with_venue = attach_dimensions(orders, [(shows, "show_id", "show_id")]).where(
        F.col("venue_id").isNotNull()
    )
    per_venue = breakdown(
        with_venue, ["venue_id"],
        {"orders": F.count(F.lit(1)), "tickets": F.sum("tickets").cast("bigint"),
         "revenue_rub": F.sum("revenue_rub")},
    )
    dim = venues.select("venue_id", "venue_type")
    named = attach_dimensions(per_venue, [(dim, "venue_id", "venue_id")])
    ranked = ranked_within(named, ["venue_type"], "revenue_rub", "venue_id")
    return ranked.select("venue_type", "venue_id", "rank", "orders", "tickets", "revenue_rub")


def venue_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every venue with valid orders, ranked by rouble revenue within its venue type.

    Orders reach a venue through the current catalogue; orders of withdrawn shows have no
    venue and are left out. Ties go to the smaller venue_id.
    """
    t = Tables(spark, root)
    return venue_ranking(
        valid_orders(t.purchases, t.fx_rates), current_catalogue(t.show_changes), t.venues
    )


VENUE_REVENUE_RANKING_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL + "," + CATALOGUE_SQL,
    body="""
, per AS (SELECT k.venue_id, count(*) AS orders, CAST(sum(o.tickets) AS BIGINT) AS tickets,
                 sum(o.revenue_rub) AS revenue_rub
          FROM orders_rub o JOIN catalogue k ON o.show_id = k.show_id
          WHERE k.venue_id IS NOT NULL GROUP BY k.venue_id),
named AS (SELECT p.*, v.venue_type
          FROM per p LEFT JOIN venues v ON p.venue_id = v.venue_id)
SELECT venue_type, venue_id,
       CAST(row_number() OVER (PARTITION BY venue_type ORDER BY revenue_rub DESC NULLS LAST,
                               venue_id ASC NULLS LAST) AS INTEGER) AS rank,
       orders, tickets, revenue_rub
FROM named""",
)


# --- subtotals, cross-tab, histogram --------------------------------------------------------

def geo_subtotals(facts: DataFrame) -> DataFrame:
    out = subtotals(facts, ["country_code", "city_id"], order_measures())
    return out.select("country_code", "city_id", "grouping_id", "orders", "buyers", "revenue_rub")


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and revenue per country and city, per country, and the grand total."""
    return geo_subtotals(purchase_facts_of(Tables(spark, root)))


REVENUE_SUBTOTALS_SQL = with_ctes(
    PURCHASE_FACTS_CTE,
    body="""
SELECT country_code, city_id, CAST(grouping(country_code, city_id) AS INTEGER) AS grouping_id,
       count(*) AS orders, count(DISTINCT uid) AS buyers, sum(revenue_rub) AS revenue_rub
FROM purchase_facts GROUP BY ROLLUP (country_code, city_id)""",
)


def genre_status_table(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    shows = catalogue.select("show_id", "genre")
    with_genre = attach_dimensions(orders, [(shows, "show_id", "show_id")])
    table = cross_tab(with_genre, ["genre"], "status", STATUSES, F.count(F.lit(1)), fill=0)
    return table.select("genre", *STATUSES)


def orders_by_genre_and_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders of every status per genre of the current catalogue; unknown statuses ignored."""
    t = Tables(spark, root)
    return genre_status_table(dedup_orders(t.purchases), current_catalogue(t.show_changes))


ORDERS_BY_GENRE_AND_STATUS_SQL = with_ctes(
    ALL_ORDERS_SQL + "," + CATALOGUE_SQL,
    body="""
SELECT k.genre,
       count(*) FILTER (WHERE o.status = 'paid') AS paid,
       count(*) FILTER (WHERE o.status = 'refunded') AS refunded,
       count(*) FILTER (WHERE o.status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE o.status = 'pending') AS pending
FROM all_orders o LEFT JOIN catalogue k ON o.show_id = k.show_id
GROUP BY k.genre""",
)


def order_values(orders: DataFrame, width: float) -> DataFrame:
    return histogram(orders, "revenue_rub", width, lower_col="lower_rub", count_col="orders").select(
        "bin", F.col("lower_rub").cast("double").alias("lower_rub"), "orders"
    )


def order_value_histogram(spark: SparkSession, root: str, width: float = 500.0) -> DataFrame:
    """Valid orders per rouble revenue bin ``[k * width, (k + 1) * width)``."""
    t = Tables(spark, root)
    return order_values(valid_orders(t.purchases, t.fx_rates), width)


ORDER_VALUE_HISTOGRAM_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
SELECT CAST(floor(revenue_rub / 500.0) AS BIGINT) AS bin,
       CAST(floor(revenue_rub / 500.0) AS BIGINT) * 500.0 AS lower_rub, count(*) AS orders
FROM orders_rub WHERE revenue_rub IS NOT NULL GROUP BY 1""",
)


# --- audience of buyers ---------------------------------------------------------------------

AGE_BANDS = (  # label, lowest age, highest age (inclusive)
    ("<18", 5, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55+", 55, 100),
)


def age_band(age: F.Column) -> F.Column:
    band = F.lit("unknown")
    for label, lo, hi in reversed(AGE_BANDS):
        band = F.when((age >= lo) & (age <= hi), F.lit(label)).otherwise(band)
    return band


def age_segments(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    births = profiles.select("uid", "birth_year")
    joined = attach_dimensions(orders, [(births, "uid", "uid")])
    banded = joined.withColumn("age_band", age_band(F.year("buy_ts") - F.col("birth_year")))
    return breakdown(
        banded,
        ["age_band"],
        {
            "buyers": F.count_distinct("uid"),
            "orders": F.count(F.lit(1)),
            "revenue_rub": F.sum("revenue_rub"),
            "avg_check": avg_check(),
        },
    )


def revenue_by_age_segment(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, orders, revenue and average check per buyer age band at the time of the order."""
    t = Tables(spark, root)
    return age_segments(valid_orders(t.purchases, t.fx_rates), t.profiles)


REVENUE_BY_AGE_SEGMENT_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
, banded AS (
  SELECT o.*, CASE
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 5 AND 17 THEN '<18'
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 18 AND 24 THEN '18-24'
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 25 AND 34 THEN '25-34'
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 35 AND 44 THEN '35-44'
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 45 AND 54 THEN '45-54'
      WHEN year(o.buy_ts) - p.birth_year BETWEEN 55 AND 100 THEN '55+'
      ELSE 'unknown' END AS age_band
  FROM orders_rub o LEFT JOIN profiles p ON o.uid = p.uid)
SELECT age_band, count(DISTINCT uid) AS buyers, count(*) AS orders,
       sum(revenue_rub) AS revenue_rub, avg(revenue_rub) AS avg_check
FROM banded GROUP BY age_band""",
)


# --- price bands ---------------------------------------------------------------------------

# Lower edges, in roubles, of the show base-price bands; the last band has no upper edge.
PRICE_BAND_EDGES = (0, 500, 1000, 2000, 3000, 5000)


def band_bounds(value: str, edges: tuple[float, ...]) -> tuple[F.Column, F.Column]:
    """(lower edge, upper edge) of the band holding ``value``; NULL below the first edge."""
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for i, edge in enumerate(edges):
        above = F.col(value) >= F.lit(float(edge))
        lo = F.when(above, F.lit(float(edge))).otherwise(lo)
        nxt = F.lit(float(edges[i + 1])) if i + 1 < len(edges) else F.lit(None).cast("double")
        hi = F.when(above, nxt).otherwise(hi)
    return lo, hi


def price_band_sales(
    orders: DataFrame, catalogue: DataFrame, edges: tuple[float, ...] = PRICE_BAND_EDGES
) -> DataFrame:
    """Orders, tickets and revenue per base-price band of the current show.

    The measures are additive, so orders are summed per show first (combined map-side, which
    also splits a headliner show's orders over every partition) and only one row per show
    meets the catalogue. Orders of withdrawn shows or shows without a price form the NULL band.
    """
    per_show = orders.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets").alias("tickets"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    priced = per_show.join(catalogue.select("show_id", "base_price"), "show_id", "left")
    lo, hi = band_bounds("base_price", edges)
    grouped = breakdown(
        priced,
        [lo.alias("band_from_rub"), hi.alias("band_to_rub")],
        {
            "shows": F.count(F.lit(1)),
            "orders": F.sum("orders").cast("bigint"),
            "tickets": F.sum("tickets").cast("bigint"),
            "revenue_rub": F.sum("revenue_rub"),
        },
    )
    return with_share(grouped, "revenue_rub").select(
        "band_from_rub", "band_to_rub", "shows", "orders", "tickets", "revenue_rub", "share"
    )


def price_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Shows sold, orders, tickets and revenue per base-price band, with each band's share."""
    t = Tables(spark, root)
    return price_band_sales(
        valid_orders(t.purchases, t.fx_rates), current_catalogue(t.show_changes)
    )


def _band_sql(value: str, edges: tuple[float, ...]) -> tuple[str, str]:
    lo = "CASE " + " ".join(
        f"WHEN {value} >= {float(e)} THEN {float(e)}" for e in reversed(edges)
    ) + " END"
    hi = "CASE " + " ".join(
        f"WHEN {value} >= {float(e)} THEN "
        + (f"{float(edges[i + 1])}" if i + 1 < len(edges) else "CAST(NULL AS DOUBLE)")
        for i, e in reversed(list(enumerate(edges)))
    ) + " END"
    return lo, hi


_BAND_LO_SQL, _BAND_HI_SQL = _band_sql("k.base_price", PRICE_BAND_EDGES)

PRICE_BAND_REVENUE_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL, CATALOGUE_SQL,
    body=f"""
, per_show AS (SELECT show_id, count(*) AS orders, sum(tickets) AS tickets,
                      sum(revenue_rub) AS revenue_rub
               FROM orders_rub GROUP BY show_id),
banded AS (SELECT s.*, CAST({_BAND_LO_SQL} AS DOUBLE) AS band_from_rub,
                  CAST({_BAND_HI_SQL} AS DOUBLE) AS band_to_rub
           FROM per_show s LEFT JOIN catalogue k USING (show_id))
SELECT band_from_rub, band_to_rub, count(*) AS shows, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(tickets) AS BIGINT) AS tickets, sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / sum(sum(revenue_rub)) OVER () AS share
FROM banded GROUP BY 1, 2""",
)


# --- promo code lift -----------------------------------------------------------------------

def used_code(col: str = "promo_code") -> F.Column:
    """True when an order carries a non-blank promo code."""
    return F.coalesce(F.trim(F.col(col)) != F.lit(""), F.lit(False))


def promo_lift(orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Buyers split by whether their first valid order used a promo code.

    Per group: buyers, their valid orders and revenue over the whole span, average check,
    orders per buyer, and the share who ordered again within ``window_days`` of the first
    order. Per-buyer figures are one partial aggregate by uid (a heavy buyer costs one row per
    partition); the repeat check joins the orders to one row per buyer.
    """
    per_buyer = orders.groupBy("uid").agg(
        F.min(F.struct("buy_ts", "purchase_id", "promo_code")).alias("_f"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("revenue_rub").alias("_revenue"),
        F.count("revenue_rub").alias("_priced"),
    ).select(
        "uid", "_orders", "_revenue", "_priced",
        F.col("_f.buy_ts").alias("_first_ts"),
        F.col("_f.purchase_id").alias("_first_id"),
        used_code("_f.promo_code").alias("first_order_promo"),
    )
    later = (
        orders.select("uid", "buy_ts", "purchase_id")
        .join(per_buyer.select("uid", "_first_ts", "_first_id"), "uid")
        .where(
            (F.col("purchase_id") != F.col("_first_id"))
            & (F.col("buy_ts") > F.col("_first_ts"))
            & (F.col("buy_ts") <= F.col("_first_ts") + F.expr(f"INTERVAL {window_days} DAYS"))
        )
        .select("uid")
        .distinct()
        .withColumn("_repeat", F.lit(1))
    )
    grouped = per_buyer.join(later, "uid", "left").groupBy("first_order_promo").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").alias("revenue_rub"),
        F.sum("_priced").alias("_priced"),
        F.count("_repeat").alias("repeaters"),
    )
    return grouped.select(
        "first_order_promo", "buyers", "orders", "revenue_rub",
        ratio("revenue_rub", "_priced").alias("avg_check"),
        ratio("orders", "buyers").alias("orders_per_buyer"),
        "repeaters",
        ratio("repeaters", "buyers").alias("repeat_rate"),
    )


def promo_code_lift(spark: SparkSession, root: str) -> DataFrame:
    """Average check, orders per buyer and 90-day repeat rate of buyers whose first order used
    a promo code against those whose first order did not."""
    t = Tables(spark, root)
    return promo_lift(valid_orders(t.purchases, t.fx_rates))


PROMO_CODE_LIFT_SQL = with_ctes(
    VALID_ORDERS_RUB_SQL,
    body="""
, f AS (SELECT uid, buy_ts AS first_ts, purchase_id AS first_id,
               coalesce(trim(promo_code) <> '', false) AS first_order_promo
        FROM orders_rub
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY buy_ts, purchase_id) = 1),
b AS (SELECT uid, count(*) AS n, sum(revenue_rub) AS revenue, count(revenue_rub) AS priced
      FROM orders_rub GROUP BY uid),
r AS (SELECT DISTINCT o.uid FROM orders_rub o JOIN f USING (uid)
      WHERE o.purchase_id <> f.first_id AND o.buy_ts > f.first_ts
        AND o.buy_ts <= f.first_ts + INTERVAL 90 DAY)
SELECT f.first_order_promo, count(*) AS buyers, CAST(sum(b.n) AS BIGINT) AS orders,
       sum(b.revenue) AS revenue_rub,
       CASE WHEN sum(b.priced) <> 0 THEN sum(b.revenue) / sum(b.priced) END AS avg_check,
       sum(b.n) / count(*) AS orders_per_buyer, count(r.uid) AS repeaters,
       count(r.uid) / count(*) AS repeat_rate
FROM f JOIN b USING (uid) LEFT JOIN r USING (uid) GROUP BY 1""",
)


# --- realised list price -----------------------------------------------------------------------

def price_versions(show_changes: DataFrame) -> DataFrame:
    """Genre and price of each show with the time they hold for, deletes left out.

    The first version also holds for earlier times (``valid_from`` NULL), the last one for all
    later ones (``valid_to`` NULL).
    """
    versions = show_changes.where(F.col("op") == "upsert").select(
        "show_id", "updated_at", clean_genre("genre").alias("genre"), "base_price",
    ).dropDuplicates(["show_id", "updated_at"])
    per_show = Window.partitionBy("show_id").orderBy("updated_at")
    return versions.select(
        "show_id", "genre", "base_price",
        F.when(F.lag("updated_at").over(per_show).isNotNull(), F.col("updated_at"))
        .alias("valid_from"),
        F.lead("updated_at").over(per_show).alias("valid_to"),
    )


def price_realisation(orders: DataFrame, versions: DataFrame) -> DataFrame:
    at = F.col("buy_ts")
    held = (F.col("valid_from").isNull() | (at >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    priced = orders.join(versions, "show_id").where(
        held & F.col("base_price").isNotNull() & F.col("revenue_rub").isNotNull())
    return priced.groupBy(period_start("buy_date", "month").alias("buy_month"), "genre").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum(F.col("tickets") * F.col("base_price")).alias("list_rub"),
        F.sum("revenue_rub").alias("revenue_rub"),
    ).withColumn("realised", ratio("revenue_rub", "list_rub"))


def price_realisation_of(tables: Tables) -> DataFrame:
    return price_realisation(
        valid_orders(tables.purchases, tables.fx_rates), price_versions(tables.show_changes))


def list_price_realisation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue against the list price valid at the time of each order, per month and genre."""
    return price_realisation_of(Tables(spark, root))


LIST_PRICE_REALISATION_SQL = with_ctes(VALID_ORDERS_RUB_SQL, body="""
, u AS (SELECT DISTINCT * FROM show_changes WHERE op = 'upsert'),
p AS (
  SELECT o.*, u.genre, u.base_price FROM orders_rub o JOIN u ON o.show_id = u.show_id
  QUALIFY row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY u.updated_at <= o.buy_ts DESC,
             CASE WHEN u.updated_at <= o.buy_ts THEN -epoch_us(u.updated_at)
                  ELSE epoch_us(u.updated_at) END) = 1
)
SELECT CAST(date_trunc('month', buy_ts) AS DATE) AS buy_month, lower(trim(genre)) AS genre,
       count(*) AS orders, sum(tickets)::BIGINT AS tickets,
       sum(tickets * base_price) AS list_rub, sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / nullif(sum(tickets * base_price), 0) AS realised
FROM p WHERE base_price IS NOT NULL AND revenue_rub IS NOT NULL GROUP BY 1, 2""")
