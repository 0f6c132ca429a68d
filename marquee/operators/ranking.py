"""Top-n items, overall or within groups, and rank changes between periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import saved


def rank_order(measures: str | Sequence[str], item: str) -> list[Column]:
    """Measures descending, one after the other, then item ascending; NULLs last in all."""
    measures = [measures] if isinstance(measures, str) else measures
    return [*[F.col(m).desc_nulls_last() for m in measures], F.col(item).asc_nulls_last()]


def top_n(
    facts: DataFrame,
    item: str,
    measures: Mapping[str, Column],
    by: str | Sequence[str],
    n: int,
    within: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` leading items by measure ``by``, overall or per ``within`` group.

    Of several measures, later ones decide between items that are equal in the earlier ones.

    Facts are aggregated per item first (partial aggregation before the shuffle). Overall,
    ``orderBy().limit()`` becomes a distributed take-ordered. Per group, ``row_number() <= n``
    lets Spark apply a partial per-partition group limit before the exchange, so only n rows
    per group and partition move.
    """
    grouped = facts.groupBy(*within, item).agg(*[c.alias(k) for k, c in measures.items()])
    order = rank_order(by, item)
    if not within:
        w = Window.orderBy(*order)
        top = grouped.orderBy(*order).limit(n)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*within).orderBy(*order)
    ranked = grouped.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)


def ranked_within(
    grouped: DataFrame, within: Sequence[str], by: str, item: str, rank_col: str = "rank"
) -> DataFrame:
    """Rank 1..k with no gaps (row_number) inside each ``within`` group."""
    w = Window.partitionBy(*within).orderBy(*rank_order(by, item))
    return grouped.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the global ``order``, distributed."""
    return _positions(df, order, name).drop("_n")


def _positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add the position ``name`` of each row in ``order`` and the number of rows, ``_n``.

    Rows are sorted in parallel and written with the number of their sort partition. Both the
    numbering inside a partition and the row counts of earlier partitions come from that one
    written sort: a sort chooses its partition bounds by sampling, so two runs of it can part the
    rows differently. No task ever holds more than one sort partition.
    """
    parted = saved(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "sorted")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    every = Window.orderBy("_pid")
    # One row per sort partition.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(every) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(every.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    return parted.withColumn("_local", local).join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_local")
    ).drop("_pid", "_local", "_offset")


def global_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Exact ``ntile(buckets)`` over the whole frame without a single-partition window.

    With the global position p of n rows (``global_position``), the group follows ntile's
    rule: the first ``n % buckets`` groups get one row more than the others.
    """
    pos = _positions(df, order, "_p")
    q = F.floor(F.col("_n") / buckets)
    r = F.col("_n") % buckets
    big = r * (q + 1)
    group = F.when(F.col("_p") < big, F.floor(F.col("_p") / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(F.col("_p") - big, q)) + 1
    )
    return pos.withColumn(name, group.cast("int")).drop("_n", "_p")
