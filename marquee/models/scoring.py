"""Scores learned with logistic regression: buyer churn, session conversion, crawler ids.

Each model is a Spark ML pipeline (feature assembly, scaling, logistic regression) fitted on
all labelled rows of the cluster; training iterations are distributed aggregations, and only
the coefficient vector goes back and forth. ``*_quality`` functions report the area under the
ROC curve on a held-out part of the labelled rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.normalize import clean_source_id, device_or_unknown, landing_section
from marquee.models.features import visitor_features
from marquee.plans.audience import sessions
from marquee.plans.clean import valid_orders
from marquee.plans.marketing import with_converted
from marquee.session import saved
from marquee.sources.tables import Tables

HORIZON_DAYS = 90
CURRENT_DAYS = 7
SEED = 11


def _fit(rows: DataFrame, features: list[str], label: str, categorical: list[str] = (),
         weight: str | None = None) -> PipelineModel:
    stages = []
    inputs = [*features, *[f"{c}_vec" for c in categorical]]
    if categorical:  # one indexer counts the values of all columns in one pass
        indices = [f"{c}_ix" for c in categorical]
        stages = [
            StringIndexer(inputCols=list(categorical), outputCols=indices, handleInvalid="keep"),
            OneHotEncoder(inputCols=indices, outputCols=[f"{c}_vec" for c in categorical],
                          handleInvalid="keep"),
        ]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    if weight:
        lr = lr.setWeightCol(weight)
    stages.append(lr)
    return Pipeline(stages=stages).fit(rows)


def _p1(scored: DataFrame, name: str) -> Column:
    return vector_to_array("probability")[1].alias(name)


def _auc(model: PipelineModel, held_out: DataFrame, label: str) -> float:
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
    return float(ev.evaluate(model.transform(held_out)))


# --- churn -------------------------------------------------------------------------------------

CHURN_SCHEMA = (
    "uid bigint, as_of date, recency_days double, frequency bigint, monetary_rub double, "
    "churn_probability double")
CHURN_FEATURES = ["recency_days", "log_frequency", "log_monetary", "tenure_days",
                  "log_recent_sessions", "has_profile", "age_known", "age"]


def buyer_state(visits: DataFrame, orders: DataFrame, profiles: DataFrame,
                as_of: dt.date) -> DataFrame:
    """Per buyer with a valid order on or before ``as_of``: their history up to that day."""
    day = F.lit(as_of).cast("date")
    past = orders.where(F.col("buy_date") <= day).groupBy("uid").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("monetary_rub"),
        F.min("buy_date").alias("first_buy"),
        F.max("buy_date").alias("last_buy"),
    )
    recent = visits.where(
        (F.col("visit_date") <= day) & (F.col("visit_date") > F.date_sub(day, HORIZON_DAYS))
    ).groupBy("uid").agg(F.count(F.lit(1)).alias("recent_sessions"))
    year = F.year(day)
    prof = profiles.select(
        "uid", F.lit(1.0).alias("has_profile"),
        F.when((year - F.col("birth_year")).between(14, 100), year - F.col("birth_year"))
        .alias("_age"),
    )
    out = past.join(recent, "uid", "left").join(prof, "uid", "left")
    return out.select(
        "uid", "frequency", "monetary_rub",
        F.datediff(day, "last_buy").cast("double").alias("recency_days"),
        F.datediff(day, "first_buy").cast("double").alias("tenure_days"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary_rub"), F.lit(0.0))).alias("log_monetary"),
        F.log1p(F.coalesce(F.col("recent_sessions"), F.lit(0))).alias("log_recent_sessions"),
        F.coalesce(F.col("has_profile"), F.lit(0.0)).alias("has_profile"),
        F.col("_age").isNotNull().cast("double").alias("age_known"),
        F.coalesce(F.col("_age"), F.lit(0)).cast("double").alias("age"),
    )


def churn_training_rows(visits: DataFrame, orders: DataFrame, profiles: DataFrame,
                        end: dt.date) -> DataFrame:
    """Buyers as of ``end - 90 days``, labelled 1 when they made no valid order afterwards."""
    cut = end - dt.timedelta(days=HORIZON_DAYS)
    state = buyer_state(visits, orders, profiles, cut)
    came_back = orders.where(
        (F.col("buy_date") > F.lit(cut)) & (F.col("buy_date") <= F.lit(end))
    ).select("uid").distinct().withColumn("_back", F.lit(1))
    return state.join(came_back, "uid", "left").withColumn(
        "churned", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0)
    ).drop("_back")


def _churn_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    visits = sessions(t.visits)
    orders = valid_orders(t.purchases, t.fx_rates)
    end = orders.agg(F.max("buy_date")).first()[0]
    return visits, orders, t.profiles, end


def churn_scores(visits: DataFrame, orders: DataFrame, profiles: DataFrame,
                 end: dt.date) -> DataFrame:
    train = churn_training_rows(visits, orders, profiles, end)
    model = _fit(train, CHURN_FEATURES, "churned")
    now = buyer_state(visits, orders, profiles, end)
    scored = model.transform(now)
    return scored.select(
        "uid", F.lit(end).cast("date").alias("as_of"), "recency_days", "frequency",
        "monetary_rub", _p1(scored, "churn_probability"),
    )


def buyer_churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's probability of no valid order in the 90 days after the last data day.

    The model learns from the same buyers 90 days earlier: their history up to then and
    whether they bought again within the following 90 days.
    """
    visits, orders, profiles, end = _churn_inputs(spark, root)
    if end is None:  # no order yet, so no buyer
        return spark.createDataFrame([], CHURN_SCHEMA)
    return churn_scores(visits, orders, profiles, end)


def churn_quality(spark: SparkSession, root: str) -> float:
    """Held-out ROC AUC of the churn model (a fifth of the labelled buyers held out)."""
    visits, orders, profiles, end = _churn_inputs(spark, root)
    rows = churn_training_rows(visits, orders, profiles, end)
    train, test = rows.randomSplit([0.8, 0.2], seed=SEED)
    return _auc(_fit(train, CHURN_FEATURES, "churned"), test, "churned")


# --- session conversion ------------------------------------------------------------------------

# Only what is known when a session starts: its length isn't while it can still lead to an order.
SESSION_NUMERIC = ["hour", "weekday"]
SESSION_CATEGORICAL = ["device", "source", "section"]
PROPENSITY_SCHEMA = (
    "visit_id bigint, uid bigint, start_ts timestamp_ntz, device string, source string, "
    "section string, p_convert double")


def session_rows(visits: DataFrame, orders: DataFrame) -> DataFrame:
    marked = with_converted(visits, orders)
    return marked.select(
        "visit_id", "uid", "start_ts",
        F.col("converted").cast("double").alias("label"),
        F.hour("start_ts").cast("double").alias("hour"),
        F.dayofweek("start_ts").cast("double").alias("weekday"),
        device_or_unknown("device").alias("device"),
        F.coalesce(clean_source_id("source_id"), F.lit(0)).cast("string").alias("source"),
        landing_section("entry_path").alias("section"),
    )


def _split_current(rows: DataFrame, current_days: int):
    last = rows.agg(F.max("start_ts")).first()[0]
    cut = F.lit((last - dt.timedelta(days=current_days)).isoformat(sep=" ")).cast("timestamp_ntz")
    return rows.where(F.col("start_ts") <= cut), rows.where(F.col("start_ts") > cut)


def _session_inputs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_rows(sessions(t.visits), valid_orders(t.purchases))


def purchase_propensity_scoring(
    spark: SparkSession, root: str, current_days: int = CURRENT_DAYS
) -> DataFrame:
    """Conversion probability of each session of the last ``current_days`` days, from a model
    trained on all earlier sessions labelled by whether a valid order names them."""
    if Tables(spark, root).visits.isEmpty():
        return spark.createDataFrame([], PROPENSITY_SCHEMA)
    past, current = _split_current(_session_inputs(spark, root), current_days)
    model = _fit(past, SESSION_NUMERIC, "label", SESSION_CATEGORICAL)
    scored = model.transform(current)
    return scored.select("visit_id", "uid", "start_ts", "device", "source", "section",
                         _p1(scored, "p_convert"))


def propensity_quality(spark: SparkSession, root: str) -> float:
    past, _ = _split_current(_session_inputs(spark, root), CURRENT_DAYS)
    train, test = past.randomSplit([0.8, 0.2], seed=SEED)
    return _auc(_fit(train, SESSION_NUMERIC, "label", SESSION_CATEGORICAL), test, "label")


# --- crawler score -----------------------------------------------------------------------------

# How an id behaves within and between sessions. The number of sessions decides the labels, so it
# is not among them: the model would only learn the rule again.
CRAWLER_SCHEMA = (
    "uid bigint, sessions bigint, peak_daily bigint, flagged_by_rule boolean, "
    "crawler_score double")
CRAWLER_FEATURES = ["zero_share", "log_mean_duration", "page_variety", "log_mean_gap"]
# Rules that label obvious automation for training: more clean sessions on one day than
# RULE_MAX_DAILY, or at least RULE_TRAFFIC_SHARE of all clean sessions under one id (no person
# holds a percent of a site's traffic, whatever its size).
RULE_MAX_DAILY = 50
RULE_TRAFFIC_SHARE = 0.01


def crawler_rows(visits: DataFrame, orders: DataFrame) -> DataFrame:
    feats = saved(visitor_features(visits, orders), "visitor-features")
    peak = visits.groupBy("uid", "visit_date").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "uid"
    ).agg(F.max("n").alias("peak_daily"))
    total = feats.agg(F.sum("sessions").alias("_all")).withColumn("_one", F.lit(1))
    rows = feats.join(peak, "uid").withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    automated = (F.col("peak_daily") > RULE_MAX_DAILY) | (
        F.col("sessions") >= F.col("_all") * RULE_TRAFFIC_SHARE
    )
    label = F.when(automated, 1.0).when(F.col("orders") > 0, 0.0)
    return rows.select(
        "uid", "sessions", "peak_daily", "orders", automated.alias("flagged_by_rule"),
        "zero_share",
        F.log1p("mean_duration_s").alias("log_mean_duration"),
        "page_variety",
        F.log1p("mean_gap_s").alias("log_mean_gap"),
        label.alias("label"),
    )


def _balanced(labelled: DataFrame) -> DataFrame:
    """Weight each crawler row by negatives / positives so that a handful of ids counts.

    The class counts are one aggregate row, joined to every row on a constant key.
    """
    counts = labelled.agg(
        F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_one", F.lit(1))
    return labelled.withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one").withColumn(
        "weight",
        F.when(F.col("label") == 1.0, F.try_divide(F.col("_n") - F.col("_pos"), F.col("_pos")))
        .otherwise(F.lit(1.0)),
    ).drop("_one", "_pos", "_n")


def crawler_scores(visits: DataFrame, orders: DataFrame) -> DataFrame:
    # Balancing, training and scoring each read the rows.
    rows = saved(crawler_rows(visits, orders), "crawler-rows")
    labelled = _balanced(rows.where(F.col("label").isNotNull()))
    model = _fit(labelled, CRAWLER_FEATURES, "label", weight="weight")
    scored = model.transform(rows)
    return scored.select(
        "uid", "sessions", "peak_daily", "flagged_by_rule", _p1(scored, "crawler_score"),
    )


def crawler_score_model(spark: SparkSession, root: str) -> DataFrame:
    """A 0-1 score per visitor id for looking automated, learned from session rhythm, length
    and landing-page variety. Training labels: ids caught by the automation rules are
    automated, other ids with a valid order are people; every id is then scored."""
    t = Tables(spark, root)
    if t.visits.isEmpty():
        return spark.createDataFrame([], CRAWLER_SCHEMA)
    return crawler_scores(sessions(t.visits), valid_orders(t.purchases, t.fx_rates))
