"""Connected components of a link table, with no component gathered in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import saved


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the pairs (left, right): the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b: bigint).

    ``component`` is the smallest node that links lead to. Large-star and small-star steps
    alternate until nothing moves: each hangs the neighbours of a node on the smallest of them,
    so a component of any size shrinks to a star through joins and minima alone. Links with a
    null end are ignored, and so are links from a node to itself; an empty table gives none.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        hung = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(
            hung.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
