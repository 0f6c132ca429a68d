"""Calendar helpers: period labels, month distances and gap-free calendars.

A period is labelled by its first day; weeks start on Monday. The business day is the UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")
_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(date: Column | str, grain: str) -> Column:
    """First day of the day, Monday-start week or calendar month containing ``date``."""
    d = _col(date).cast("date")
    if grain == "day":
        return d
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def month_index(date: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def months_between_starts(earlier: Column | str, later: Column | str) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return (month_index(later) - month_index(earlier)).cast("int")


def gap_filled(
    grouped: DataFrame, period_col: str, grain: str, fill: dict[str, object]
) -> DataFrame:
    """Every period from the first to the last observed one, empty periods filled.

    ``grouped`` has one row per observed period (NULL periods are dropped). Each row is
    expanded to itself plus the empty periods before the next observed one, found with
    ``lead`` over the periods: a single pass over the grouped rows, so the facts behind them
    are computed once. The window has no partition key, which is safe because it sees one row
    per calendar period, after the facts were aggregated in parallel. Empty periods take the
    values in ``fill`` and NULL in the other columns; NULLs of observed periods in the
    ``fill`` columns are filled as well.
    """
    step = F.expr(_STEP[grain])
    nxt = F.lead(period_col).over(Window.orderBy(period_col))
    spans = grouped.where(F.col(period_col).isNotNull()).withColumn("_next", nxt)
    last = F.coalesce(F.col("_next"), F.col(period_col))
    rows = spans.withColumn(
        "_p", F.explode(F.sequence(F.col(period_col), last, step))
    ).where(F.col("_next").isNull() | (F.col("_p") < F.col("_next")))
    observed = F.col("_p") == F.col(period_col)
    types = dict(grouped.dtypes)
    cols = []
    for name in grouped.columns:
        if name == period_col:
            cols.append(F.col("_p").cast(types[name]).alias(name))
            continue
        gap_value = F.lit(fill.get(name)).cast(types[name])
        value = F.coalesce(F.col(name), gap_value) if name in fill else F.col(name)
        cols.append(F.when(observed, value).otherwise(gap_value).alias(name))
    return rows.select(*cols)
