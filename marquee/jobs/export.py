"""Dashboard extract: every panel table written to one dated folder, published all at once.

Each panel is written to ``{out_root}/{day}/run-{id}/{panel}/``. Only when all of them are
written does the run commit the folder's ``manifest`` (``marquee.sources.store``), one row per
panel with its path and row count. The dashboard tool reads the latest manifest of a day and
opens the panels it lists, so it never sees a half-written extract. The raw tables are cleaned and
published once (``marquee.jobs.publish``) and the panels read that version. Only panels about the
deliveries themselves read the raw tables, with the files that were there at the start. So data that
arrives meanwhile is in none of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.jobs.daily import daily_metrics_refresh
from marquee.jobs.publish import publish
from marquee.plans import (
    approx,
    audience,
    cohorts,
    health,
    journeys,
    marketing,
    sales,
    shows,
)
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import SCHEMAS, Tables

# The panels of the dashboard, by the name the dashboard tool looks them up under.
PANELS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "kpi_summary": sales.kpi_summary,
    "revenue_by_genre": sales.revenue_by_genre,
    "revenue_by_city": sales.revenue_by_city,
    "revenue_time_series": sales.revenue_time_series,
    "monthly_revenue_change": sales.monthly_revenue_change,
    "revenue_moving_average_7d": sales.revenue_moving_average_7d,
    "revenue_anomaly_flags": sales.revenue_anomaly_flags,
    "top_shows_by_revenue": sales.top_shows_by_revenue,
    "top_shows_per_city": sales.top_shows_per_city,
    "venue_revenue_ranking": sales.venue_revenue_ranking,
    "revenue_subtotals": sales.revenue_subtotals,
    "orders_by_genre_and_status": sales.orders_by_genre_and_status,
    "order_value_histogram": sales.order_value_histogram,
    "revenue_by_age_segment": sales.revenue_by_age_segment,
    "promo_code_usage": sales.promo_code_usage,
    "daily_active_users": audience.daily_active_users,
    "weekly_active_users": audience.weekly_active_users,
    "monthly_active_users": audience.monthly_active_users,
    "sticky_factor": audience.sticky_factor,
    "sessions_per_user_daily": audience.sessions_per_user_daily,
    "session_length_histogram": audience.session_length_histogram,
    "typical_session_length": audience.typical_session_length,
    "new_vs_returning_daily": audience.new_vs_returning_daily,
    "device_share_monthly": audience.device_share_monthly,
    "source_mix_monthly": audience.source_mix_monthly,
    "hourly_traffic_heatmap": audience.hourly_traffic_heatmap,
    "city_audience_penetration": audience.city_audience_penetration,
    "monthly_retention_cohorts": cohorts.monthly_retention_cohorts,
    "weekly_retention_cohorts": cohorts.weekly_retention_cohorts,
    "conversion_by_days_since_first_visit": cohorts.conversion_by_days_since_first_visit,
    "buyer_cohorts": cohorts.buyer_cohorts,
    "purchases_per_buyer_by_cohort": cohorts.purchases_per_buyer_by_cohort,
    "average_check_by_cohort": cohorts.average_check_by_cohort,
    "ltv_by_cohort": cohorts.ltv_by_cohort,
    "cohort_revenue_matrix": cohorts.cohort_revenue_matrix,
    "repeat_purchase_rate": cohorts.repeat_purchase_rate,
    "rfm_segments": cohorts.rfm_segments,
    "marketing_cost_monthly": marketing.marketing_cost_monthly,
    "cac_by_source": marketing.cac_by_source,
    "romi_by_source_cohort": marketing.romi_by_source_cohort,
    "payback_month_by_source": marketing.payback_month_by_source,
    "first_touch_revenue_attribution": marketing.first_touch_revenue_attribution,
    "last_touch_revenue_attribution": marketing.last_touch_revenue_attribution,
    "session_conversion_by_source_device": marketing.session_conversion_by_source_device,
    "entry_page_conversion": marketing.entry_page_conversion,
    "new_buyers_daily": marketing.new_buyers_daily,
    "show_sell_through": shows.show_sell_through,
    "sales_lead_time_histogram": shows.sales_lead_time_histogram,
    "sales_curve_before_show": shows.sales_curve_before_show,
    "refund_rate_by_genre": shows.refund_rate_by_genre,
    "show_rank_change_weekly": shows.show_rank_change_weekly,
    "venue_utilisation_monthly": shows.venue_utilisation_monthly,
    "slow_selling_shows": shows.slow_selling_shows,
    "price_band_revenue": sales.price_band_revenue,
    "promo_code_lift": sales.promo_code_lift,
    "cohort_retention_by_source": cohorts.cohort_retention_by_source,
    "session_funnel": journeys.session_funnel,
    "journey_attribution": journeys.journey_attribution,
    "daily_metrics": daily_metrics_refresh,
    "approx_daily_unique_visitors": approx.approx_daily_unique_visitors,
    "approx_session_length_quantiles": approx.approx_session_length_quantiles,
    "approx_top_entry_paths": approx.approx_top_entry_paths,
}

# Panels on the records as delivered: repeats, late loads and every version of a show.
DELIVERY_PANELS: dict[str, Callable[[Tables], DataFrame]] = {
    "late_arrival_report": health.late_arrivals_of,
    "data_quality_report": health.quality_counts,
    "list_price_realisation": sales.price_realisation_of,
}

# Tables that panels read besides the cleaned feeds.
CARRIED = ("fx_rates", "cities", "sources", "venues", "profiles", "sale_openings", "page_events")
# Panels written at the same time; most are too small to keep a cluster busy alone.
PANELS_AT_ONCE = 4

_MANIFEST = T.StructType([
    T.StructField("panel", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def export_panels(
    spark: SparkSession, root: str, out_root: str, day: str | None = None
) -> store.Commit:
    """Write the panels of one extract and commit its manifest; returns the commit.

    ``day`` labels the folder (default: the UTC date of the latest visit record loaded).
    """
    raw = Tables(spark, root).opened(*SCHEMAS)
    if day is None:
        day = str(raw.visits.agg(F.to_date(F.max("loaded_at"))).first()[0])
    base = f"{out_root.rstrip('/')}/{day}"
    run = f"{base}/run-{uuid.uuid4().hex[:12]}"
    version = publish(spark, root, f"{out_root.rstrip('/')}/clean", CARRIED, raw)

    def write(panel: tuple[str, Callable[[], DataFrame]]) -> tuple:
        name, query = panel
        path = f"{run}/{name}"
        # Small panels end up in one file, large ones in several of even size.
        query().hint("rebalance").write.parquet(path)
        return name, path, spark.read.parquet(path).count()

    panels = [(name, partial(query, spark, version)) for name, query in PANELS.items()]
    panels += [(name, partial(query, raw)) for name, query in DELIVERY_PANELS.items()]
    with ThreadPoolExecutor(PANELS_AT_ONCE) as pool:
        listed = list(pool.map(write, panels))
    manifest = spark.createDataFrame(listed, _MANIFEST)
    return store.commit(manifest, f"{base}/manifest", "snapshot", {"run": run})


def latest_extract(spark: SparkSession, out_root: str, day: str) -> DataFrame | None:
    """The manifest of the latest complete extract of ``day``."""
    return store.read_table(spark, f"{out_root.rstrip('/')}/{day}/manifest")


def dashboard_extract_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export every dashboard panel as one published extract and return its manifest."""
    target = (out_root or fresh_work_dir(spark, "dashboard-extract")).rstrip("/")
    done = export_panels(spark, root, target)
    day = done.props["run"].rsplit("/", 2)[-2]
    return latest_extract(spark, target, day)
