"""Attaching dimension attributes to facts through many-to-one lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach_dimensions(
    facts: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]
) -> DataFrame:
    """Left-join each ``(table, fact_key, table_key)`` in order, keeping unmatched facts.

    Lookup keys must be unique in their table, so the output has as many rows as ``facts``.
    Only the table's own columns other than its key are added; a later lookup may use a column
    that an earlier one added as its ``fact_key``. No broadcast is forced: Spark broadcasts a
    dimension when its measured size is under the broadcast threshold (re-checked at run time
    by adaptive execution) and falls back to a sort-merge join otherwise.
    """
    out = facts
    for table, fact_key, table_key in lookups:
        key_alias = f"_lk_{table_key}"
        right = table.withColumnRenamed(table_key, key_alias)
        out = out.join(right, out[fact_key] == right[key_alias], "left").drop(key_alias)
    return out
