"""Time series: measures per period with empty periods filled, and changes between periods.

Per-period series hold one row per day, week or month of the observed span, so their size is
bounded by the calendar and not by the data. Windows that order a whole series (lag, running
totals, trailing means) are therefore safe to run without a partition key: they see one row per
period, after the facts have been aggregated in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import gap_filled, period_start
from marquee.operators.measures import ratio


def time_series(
    facts: DataFrame,
    date_col: str,
    grain: str,
    measures: Mapping[str, Column],
    fill: Mapping[str, object] | None = None,
    period_col: str = "period_start",
) -> DataFrame:
    """Measures per period of ``date_col`` from the first to the last observed period.

    NULL dates are dropped. Empty periods take the values in ``fill`` (0 for counts and sums;
    leave ratios out so they stay NULL).
    """
    dated = facts.where(F.col(date_col).isNotNull()).withColumn(
        period_col, period_start(date_col, grain)
    )
    grouped = dated.groupBy(period_col).agg(*[c.alias(n) for n, c in measures.items()])
    return gap_filled(grouped, period_col, grain, dict(fill or {}))


def period_change(
    series: DataFrame,
    period_col: str,
    value: str,
    offset: int = 1,
    change: str = "change",
    pct_change: str | None = "pct_change",
    running_total: str | None = "running_total",
) -> DataFrame:
    """Change from ``offset`` periods earlier and running total, on a gap-filled series.

    ``lag`` counts rows, so the series must already contain every period (see
    :func:`time_series`). The first periods have no earlier value and get a NULL change.
    """
    order = Window.orderBy(period_col)
    prev = F.lag(value, offset).over(order)
    out = series.withColumn(change, F.col(value) - prev)
    if pct_change:
        out = out.withColumn(pct_change, ratio(F.col(change), prev))
    if running_total:
        run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running_total, F.sum(value).over(run))
    return out


def trailing_stats(
    series: DataFrame,
    day_col: str,
    value: str,
    preceding: int,
    include_current: bool,
) -> DataFrame:
    """Count, mean and sample standard deviation of ``value`` over a trailing day window.

    The window covers the ``preceding`` calendar days before each day, plus the day itself
    when ``include_current``; days outside the series do not count.
    """
    day_num = F.unix_date(F.col(day_col))
    hi = 0 if include_current else -1
    w = Window.orderBy(day_num).rangeBetween(-preceding, hi)
    return (
        series.withColumn("_n", F.count(value).over(w))
        .withColumn("_mean", F.avg(value).over(w))
        .withColumn("_sd", F.stddev_samp(value).over(w))
    )
