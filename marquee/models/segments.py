"""Visitor segments: k-means over standardised behaviour features.

Features are log-scaled counts and shares (sessions, active days, sessions per day, devices,
sources, orders and spend), standardised so that no unit dominates. Spark ML's k-means runs
its iterations as distributed aggregations over the feature rows; only the k centres travel
between iterations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.models.features import visitor_features
from marquee.plans.audience import sessions
from marquee.plans.clean import valid_orders
from marquee.session import saved
from marquee.sources.tables import Tables

SEGMENT_FEATURES = (
    "log_sessions", "log_active_days", "log_sessions_per_day", "touch_share", "sources",
    "log_orders", "log_spend",
)
SEGMENT_SCHEMA = (
    "uid bigint, segment int, sessions bigint, active_days bigint, touch_share double, "
    "sources bigint, orders bigint, spend_rub double")


def segment_inputs(features: DataFrame) -> DataFrame:
    return features.select(
        "uid", "sessions", "active_days", "touch_share", "sources", "orders", "spend_rub",
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("active_days").alias("log_active_days"),
        F.log1p("sessions_per_day").alias("log_sessions_per_day"),
        F.log1p("orders").alias("log_orders"),
        F.log1p("spend_rub").alias("log_spend"),
    )


def cluster_visitors(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign every visitor to one of ``k`` segments (0..k-1) with its distance to the centre."""
    # Scaling, clustering and the final assignment each read the rows.
    rows = saved(segment_inputs(features), "segment-inputs")
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw").transform(rows)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features",
                   predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "uid", F.col("segment").cast("int").alias("segment"), "sessions", "active_days",
        "touch_share", "sources", "orders", "spend_rub", "features",
    )


def visitor_segments(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Behavioural segment of every visitor, by k-means over activity, mix and spend."""
    t = Tables(spark, root)
    if t.visits.isEmpty():
        return spark.createDataFrame([], SEGMENT_SCHEMA)
    features = visitor_features(sessions(t.visits), valid_orders(t.purchases, t.fx_rates))
    return cluster_visitors(features, k).drop("features")
