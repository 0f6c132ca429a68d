"""Column expressions that normalise the dirty text and codes of the raw records.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device classes the site reports.
DEVICES = ("desktop", "touch")
# Order statuses the ticket system knows.
STATUSES = ("paid", "refunded", "cancelled", "pending")
# Source id the tracker writes when it cannot tell the traffic source.
UNKNOWN_SOURCE_ID = 99


def norm_text(col: Column | str) -> Column:
    """Trimmed and lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def clean_device(col: Column | str = "device") -> Column:
    """``desktop`` or ``touch`` after trim and lower-case; anything else becomes NULL."""
    value = norm_text(col)
    return F.when(value.isin(*DEVICES), value)


def device_or_unknown(col: Column | str = "device") -> Column:
    """Like :func:`clean_device`, with ``unknown`` in place of NULL."""
    return F.coalesce(clean_device(col), F.lit("unknown"))


def clean_source_id(col: Column | str = "source_id") -> Column:
    """The tracker's "unknown" source id 99 becomes NULL."""
    value = F.col(col) if isinstance(col, str) else col
    return F.when(value != UNKNOWN_SOURCE_ID, value)


def clean_status(col: Column | str = "status") -> Column:
    return norm_text(col)


def clean_genre(col: Column | str = "genre") -> Column:
    return norm_text(col)


def clean_name(col: Column | str) -> Column:
    """Trimmed display text (titles, city names); case kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def landing_page(col: Column | str = "entry_path") -> Column:
    """The path before the first ``?``, with a trailing ``/`` dropped except for the root."""
    path = F.substring_index(F.col(col) if isinstance(col, str) else col, "?", 1)
    stripped = F.regexp_replace(path, "/+$", "")
    return F.when(stripped == "", F.lit("/")).otherwise(stripped)


def landing_section(col: Column | str = "entry_path") -> Column:
    """The first path segment, e.g. ``/show`` for ``/show/123?utm=x``; ``/`` for the root."""
    return F.regexp_extract(F.col(col) if isinstance(col, str) else col, r"^(/[^/?]*)", 1)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero), NULL if either is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)
    ).cast("bigint")
