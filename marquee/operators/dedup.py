"""De-duplication of delivered records.

Re-sent records share a key and differ in their load time (and sometimes in a corrected field),
so "the earliest load" or "the latest version" of each key is the clean row. Both are a
``row_number() == 1`` filter over a window partitioned by the key: Spark plans it as one shuffle
by key with a partial per-partition group limit before the exchange, and no group is ever
collected whole. Keys here are record ids with a handful of copies each, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (use ``F.desc`` for latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    return first_per_key(df, keys, [F.col(ts).asc()])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    return first_per_key(df, keys, [F.col(ts).desc()])
