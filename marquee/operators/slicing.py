"""Dashboard filters: a date range and chosen members of dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_filter(col: Column, members: Sequence[object] | None) -> Column:
    """True where ``col`` is one of ``members``; ``None`` in the list matches NULL.

    ``members=None`` means no filter; an empty list matches nothing.
    """
    if members is None:
        return F.lit(True)
    values = [m for m in members if m is not None]
    cond = col.isin(*values) if values else F.lit(False)
    if len(values) != len(members):
        cond = cond | col.isNull()
    return cond


def slice_facts(
    facts: DataFrame,
    date_col: str,
    start: object | None = None,
    end: object | None = None,
    members: Mapping[str | Column, Sequence[object] | None] | None = None,
) -> DataFrame:
    """Keep ``start <= date_col < end`` and, per dimension, rows whose value is listed.

    Values are ORed within a dimension and dimensions are ANDed. The predicate is a plain
    Column expression, so Spark pushes what it can down to the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) < F.lit(end).cast("date"))
    for dim, values in (members or {}).items():
        col = F.col(dim) if isinstance(dim, str) else dim
        cond = cond & member_filter(col, values)
    return facts.where(cond)
