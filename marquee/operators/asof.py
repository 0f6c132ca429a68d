"""Attaching the version of a dimension row that held at the time of each fact.

Facts and versions are sorted together by key and time, and the sorted rows are cut into slices
of even size wherever the cut falls. Within a slice, each fact takes the last version before it.
What a slice cannot see is the version that was in force when it began: that state is carried from
slice to slice in a small table with one row per slice and key. A key with most of the facts just
fills many slices, so it is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import saved


def attach_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    columns: Sequence[str],
    name: str = "version",
    else_first: bool = False,
) -> DataFrame:
    """``facts`` with a struct ``name`` of ``columns`` from the version valid at ``fact_time``.

    That is the version of the same ``key`` with the greatest ``version_time`` not after the
    fact's time. Earlier facts get NULL, or the key's first version with ``else_first``; so do
    facts whose key is NULL or has no version. Every fact stays, repeated ones too.
    """
    version = F.struct(version_time, *columns)
    held = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(version_time).alias("at"), F.lit(False).alias("is_fact"),
        version.alias("version"))
    asked = facts.select(
        F.col(key).alias("key"), F.col(fact_time).alias("at"), F.lit(True).alias("is_fact"),
        F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("fact"))
    # The sort picks its bounds by sampling, so slices are numbered where they are written.
    order = ["key", "at", "is_fact"]
    rows = saved(held.unionByName(asked, allowMissingColumns=True).orderBy(*order).withColumn(
        "slice", F.spark_partition_id()), "as-of")

    dated = F.when(~F.col("is_fact"), F.struct("at", "version"))
    slices = Window.partitionBy("key").orderBy("slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("slice", "key").agg(
        F.max(dated).alias("end"), F.min(dated).alias("start")
    ).select(
        "slice", "key",
        F.last("end", ignorenulls=True).over(earlier)["version"].alias("carried"),
        F.min("start").over(Window.partitionBy("key"))["version"].alias("first"))

    seen = Window.partitionBy("slice", "key").orderBy(*order[1:]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("here", F.last("version", ignorenulls=True).over(seen)).where(
        "is_fact").join(carried, ["slice", "key"], "left")
    choices = [F.col("here"), F.col("carried")] + ([F.col("first")] if else_first else [])
    chosen = found.withColumn("chosen", F.coalesce(*choices))
    return chosen.select("fact.*", F.when(F.col("chosen").isNotNull(), F.struct(
        *[F.col("chosen")[c].alias(c) for c in columns])).alias(name))
