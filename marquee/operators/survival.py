"""Survival curves: how long it takes until something happens, with cases still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(cases: DataFrame, group: str, wait: str, ended: str) -> DataFrame:
    """(group, wait, at_risk, ended, surviving) for each wait at which a case of the group ended.

    ``cases`` has one row per case: how long it has run, and whether it ended then or is still
    open. An open case counts as at risk up to its own wait and never as ended (the product-limit
    estimate). Cases are counted per group and wait first, so the windows see a row per wait.
    """
    counts = cases.groupBy(group, wait).agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if(ended).alias(ended))
    by_wait = Window.partitionBy(group).orderBy(wait)
    later = Window.partitionBy(group).orderBy(F.desc(wait)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    past = by_wait.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = counts.withColumn("at_risk", F.sum("_cases").over(later)).where(F.col(ended) > 0)
    return known.select(group, wait, "at_risk", ended, F.product(
        1 - F.col(ended) / F.col("at_risk")).over(past).alias("surviving"))
