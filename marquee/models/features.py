"""Per-visitor and per-session features for the models, built with aggregations only.

Every feature is an aggregate per uid (or a column of one session), computed with partial
aggregation before the shuffle, so a crawler id holding a large share of all sessions adds
rows to one hash bucket's partial sums, never a whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.normalize import clean_source_id, device_or_unknown, landing_page

MICROS_PER_SECOND = 1_000_000


def visitor_features(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per visitor with a clean visit: activity, device and source mix, and spend.

    ``visits`` are clean visits (with ``visit_date``); ``orders`` valid orders with
    ``revenue_rub``. Visitors without orders get 0 orders and 0 spend.
    """
    timed = visits.withColumn(
        "_dur", F.unix_timestamp(F.col("end_ts").cast("timestamp"))
        - F.unix_timestamp(F.col("start_ts").cast("timestamp"))
    )
    per_uid = timed.groupBy("uid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visit_date").alias("active_days"),
        F.avg(F.when(device_or_unknown("device") == "touch", 1.0).otherwise(0.0)).alias(
            "touch_share"
        ),
        F.count_distinct(clean_source_id("source_id")).alias("sources"),
        F.avg(F.when(F.col("_dur") >= 0, F.col("_dur"))).alias("mean_duration_s"),
        F.avg(F.when(F.col("_dur") == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.count_distinct(landing_page("entry_path")).alias("pages"),
        F.min("start_ts").alias("first_ts"),
        F.max("start_ts").alias("last_ts"),
    )
    spend = orders.groupBy("uid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("spend_rub"),
    )
    out = per_uid.join(spend, "uid", "left").fillna({"orders": 0, "spend_rub": 0.0})
    span_s = (
        F.unix_micros(F.col("last_ts").cast("timestamp"))
        - F.unix_micros(F.col("first_ts").cast("timestamp"))
    ) / MICROS_PER_SECOND
    return out.withColumn("sessions_per_day", F.col("sessions") / F.col("active_days")).withColumn(
        "mean_gap_s",
        F.when(F.col("sessions") > 1, span_s / (F.col("sessions") - 1)).otherwise(F.lit(0.0)),
    ).withColumn("page_variety", F.col("pages") / F.col("sessions")).fillna(
        {"mean_duration_s": 0.0}
    )
