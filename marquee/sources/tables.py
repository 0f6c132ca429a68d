"""Declared schemas of the raw ticket-service tables and readers for them.

Tables are read with a fixed schema, never inferred, so that a changed upstream file fails fast
instead of silently changing types. Timestamps carry no zone (UTC wall clock), hence
``TimestampNTZType``. Each table lives at ``{root}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "visits": _schema(
        ("visit_id", T.LongType()),
        ("uid", T.LongType()),
        ("device", T.StringType()),
        ("source_id", T.IntegerType()),
        ("city_id", T.IntegerType()),
        ("start_ts", _NTZ),
        ("end_ts", _NTZ),
        ("entry_path", T.StringType()),
        ("loaded_at", _NTZ),
    ),
    "purchases": _schema(
        ("purchase_id", T.LongType()),
        ("uid", T.LongType()),
        ("visit_id", T.LongType()),
        ("show_id", T.LongType()),
        ("buy_ts", _NTZ),
        ("tickets", T.IntegerType()),
        ("revenue", T.DoubleType()),
        ("currency", T.StringType()),
        ("status", T.StringType()),
        ("promo_code", T.StringType()),
        ("loaded_at", _NTZ),
    ),
    "page_events": _schema(
        ("visit_id", T.LongType()),
        ("seq", T.IntegerType()),
        ("event_ts", _NTZ),
        ("page", T.StringType()),
        ("show_id", T.LongType()),
        ("loaded_at", _NTZ),
    ),
    "sale_openings": _schema(
        ("show_id", T.LongType()),
        ("on_sale_at", _NTZ),
    ),
    "show_changes": _schema(
        ("show_id", T.LongType()),
        ("updated_at", _NTZ),
        ("op", T.StringType()),
        ("title", T.StringType()),
        ("genre", T.StringType()),
        ("venue_id", T.IntegerType()),
        ("starts_at", _NTZ),
        ("base_price", T.DoubleType()),
        ("age_limit", T.IntegerType()),
    ),
    "ad_spend": _schema(
        ("source_id", T.IntegerType()),
        ("spend_date", T.DateType()),
        ("campaign", T.StringType()),
        ("cost", T.DoubleType()),
        ("loaded_at", _NTZ),
    ),
    "profiles": _schema(
        ("uid", T.LongType()),
        ("signup_ts", _NTZ),
        ("birth_year", T.IntegerType()),
        ("home_city_id", T.IntegerType()),
        ("marketing_opt_in", T.BooleanType()),
    ),
    "fx_rates": _schema(
        ("currency", T.StringType()),
        ("rate_date", T.DateType()),
        ("rate_to_rub", T.DoubleType()),
    ),
    "cities": _schema(
        ("city_id", T.IntegerType()),
        ("city_name", T.StringType()),
        ("country_code", T.StringType()),
        ("utc_offset_min", T.IntegerType()),
        ("population", T.LongType()),
    ),
    "sources": _schema(
        ("source_id", T.IntegerType()),
        ("source_name", T.StringType()),
        ("channel", T.StringType()),
    ),
    "venues": _schema(
        ("venue_id", T.IntegerType()),
        ("venue_name", T.StringType()),
        ("city_id", T.IntegerType()),
        ("venue_type", T.StringType()),
        ("capacity", T.IntegerType()),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Readers for every raw table under one folder, e.g. ``Tables(spark, root).visits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def opened(self, *names: str) -> Tables:
        """These tables with the files that they have now; later ones are not read."""
        fixed = Tables(self.spark, self.root)
        for name in names:
            setattr(fixed, name, getattr(self, name))
        return fixed

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
