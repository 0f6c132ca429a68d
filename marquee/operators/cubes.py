"""Subtotals, cross-tabs and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtotals(
    facts: DataFrame,
    hierarchy: Sequence[str],
    measures: Mapping[str, Column],
    level_col: str = "grouping_id",
) -> DataFrame:
    """Every level of ``hierarchy`` plus the grand total, via ROLLUP.

    ``level_col`` is Spark's grouping id: 0 for the finest level, with one bit set for each
    rolled-up column (for two levels: 0, 1 and 3), so a subtotal row is told apart from a real
    NULL group. Distinct counts are recomputed at every level.
    """
    aggs = [c.alias(k) for k, c in measures.items()]
    return facts.rollup(*hierarchy).agg(*aggs, F.grouping_id().cast("int").alias(level_col))


def cross_tab(
    facts: DataFrame,
    rows: Sequence[str],
    column: str | Column,
    values: Sequence[object],
    measure: Column,
    fill: object | None = 0,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """A two-way table of one measure: one row per ``rows`` group, one column per value.

    The pivot values are given explicitly, which bounds the width and spares Spark the extra
    job that would find them. Values of ``column`` not listed are not counted.
    """
    col = F.col(column) if isinstance(column, str) else column
    out = facts.withColumn("_pivot", col).groupBy(*rows).pivot("_pivot", list(values)).agg(
        measure
    )
    labels = [str(v) for v in values]
    if names:
        for old, new in zip(labels, names):
            out = out.withColumnRenamed(old, new)
        labels = list(names)
    return out.fillna(fill, subset=labels) if fill is not None else out


def histogram(
    facts: DataFrame,
    value: str | Column,
    width: float,
    bin_col: str = "bin",
    lower_col: str = "lower",
    count_col: str = "count",
) -> DataFrame:
    """Row counts in bins ``[k * width, (k + 1) * width)``; NULLs and empty bins omitted."""
    if not width > 0:
        raise ValueError("width must be positive")
    v = F.col(value) if isinstance(value, str) else value
    binned = facts.where(v.isNotNull()).select(F.floor(v / F.lit(width)).cast("bigint").alias(bin_col))
    out = binned.groupBy(bin_col).agg(F.count(F.lit(1)).alias(count_col))
    return out.withColumn(lower_col, F.col(bin_col) * F.lit(width)).select(
        bin_col, lower_col, count_col
    )
