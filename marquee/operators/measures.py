"""Headline measures, breakdowns and shares.

Measures are named aggregate Columns. Non-additive measures (distinct counts, ratios) are always
computed from the facts of each group, never by adding finer results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double; NULL when den is 0 or NULL (never raises under ANSI mode)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def kpi_summary(facts: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of measures over all facts; on empty input counts are 0 and sums NULL."""
    return facts.agg(*[col.alias(name) for name, col in measures.items()])


def breakdown(
    facts: DataFrame,
    dims: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Measures per group; a NULL dimension value is a group of its own."""
    return facts.groupBy(*dims).agg(*[col.alias(name) for name, col in measures.items()])


def with_share(
    grouped: DataFrame,
    value: str,
    within: Sequence[str] = (),
    name: str = "share",
) -> DataFrame:
    """Add ``name`` = value / total of value over the rows with the same ``within`` keys.

    ``grouped`` is already aggregated (one row per group), and the total is a window sum over
    it, so the facts behind the groups are computed once. With ``within`` (e.g. a month) the
    window is partitioned by those keys; without it, it sees every group in one partition,
    which holds one row per dimension member (genre, city, source, code), not facts. A zero or
    NULL total gives a NULL share.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return grouped.withColumn(name, ratio(F.col(value), F.sum(value).over(w)))
