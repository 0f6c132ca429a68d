"""Confidence intervals for means, by a bootstrap whose draws are sums and so need no resampling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 1000


def _draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict = defaultdict(lambda: np.zeros((2, DRAWS), np.int64))
        for group, units, n, seed in zip(*(c.to_pylist() for c in batch.columns)):
            weights = np.random.default_rng(seed % 2**64).poisson(n, DRAWS)
            sums[group] += np.stack([weights, weights * units])
        for group, (weights, totals) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * DRAWS, batch.schema[0].type),
                 pa.array(np.arange(DRAWS, dtype=np.int32)), pa.array(weights), pa.array(totals)],
                ["group", "draw", "weight", "total"])


def mean_intervals(rows: DataFrame, group: str, value: str, unit: float = 0.01,
                   least: int = 30) -> DataFrame:
    """(group, n, mean, low, high): the mean of ``value`` per group with its 95% interval.

    In each draw every row counts a Poisson number of times with mean 1. Equal values of a group
    are drawn at once, as their counts add up to one Poisson number, so many rows of value 0 cost
    no more than one. Draws are seeded by group and value and added up as whole ``unit``s: the
    result is the same for any order and partitioning of the rows. A null value counts as 0, null
    is a group of its own, and groups of fewer than ``least`` rows get no interval. Groups are the
    few rows of a report.
    """
    held = rows.groupBy(F.col(group).alias("group"), F.coalesce(value, F.lit(0)).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    kind = held.schema["group"].dataType.simpleString()
    units = F.round(F.col("value") / unit).cast("bigint")
    drawn = held.select("group", units.alias("units"), "n",
                        F.xxhash64("group", "value").alias("seed")).mapInArrow(
        _draw, f"group {kind}, draw int, weight bigint, total bigint")
    means = drawn.groupBy("group", "draw").agg(
        F.try_divide(F.sum("total"), F.sum("weight")).alias("mean"))
    ends = means.groupBy(F.col("group").alias("drawn_group")).agg(
        (F.percentile("mean", F.lit(0.025)) * unit).alias("low"),
        (F.percentile("mean", F.lit(0.975)) * unit).alias("high"))
    exact = held.groupBy("group").agg(
        F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).cast("double").alias("total"))
    enough = F.col("n") >= least
    return exact.join(ends, F.col("group").eqNullSafe(F.col("drawn_group"))).select(
        F.col("group").alias(group), "n", (F.col("total") / F.col("n")).alias("mean"),
        F.when(enough, F.col("low")).alias("low"), F.when(enough, F.col("high")).alias("high"))
