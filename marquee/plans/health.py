"""Data-health panels: late arrivals and validation-rule violations of the raw tables.

Both read the rows as delivered, repeats included, because they describe the feed itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.normalize import DEVICES, STATUSES, norm_text, whole_seconds
from marquee.session import fresh_work_dir
from marquee.sources import store
from marquee.sources.tables import SCHEMAS, Tables

# A record is late when it reached storage more than this long after its event time.
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000
# Traffic source ids the tracker defines.
KNOWN_SOURCE_IDS = (1, 10)


# --- late arrivals ----------------------------------------------------------------------------

def arrival_delays(df: DataFrame, table_name: str, event_ts: str) -> DataFrame:
    delay = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(
        F.col(event_ts).cast("timestamp")
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.to_date(event_ts).alias("event_date"),
        (delay > LATE_AFTER_MICROS).alias("late"),
        whole_seconds(event_ts, "loaded_at").alias("delay_s"),
    )


def late_arrivals(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    rows = arrival_delays(visits, "visits", "start_ts").unionByName(
        arrival_delays(purchases, "purchases", "buy_ts")
    )
    return rows.groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.max("delay_s").alias("max_delay_s"),
    )


def late_arrivals_of(tables: Tables) -> DataFrame:
    return late_arrivals(tables.visits, tables.purchases)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC event day: rows, rows loaded more than 24 h late, and the worst delay."""
    return late_arrivals_of(Tables(spark, root))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT 'visits' AS table_name, CAST(start_ts AS DATE) AS event_date,
         epoch_us(loaded_at) - epoch_us(start_ts) AS us FROM visits
  UNION ALL
  SELECT 'purchases', CAST(buy_ts AS DATE), epoch_us(loaded_at) - epoch_us(buy_ts) FROM purchases
)
SELECT table_name, event_date, count(*) AS rows,
       count(*) FILTER (WHERE us > 86400000000) AS late_rows,
       CAST(max(trunc(us / 1000000.0)) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2"""


# --- validation rules -------------------------------------------------------------------------

def _rules(table: str) -> dict[str, Column]:
    """Each rule of a table as a boolean Column that is true on a violating row."""
    if table == "visits":
        device = norm_text("device")
        lo, hi = KNOWN_SOURCE_IDS
        return {
            "null_end": F.col("end_ts").isNull(),
            "end_before_start": F.coalesce(F.col("end_ts") < F.col("start_ts"), F.lit(False)),
            "bad_device": F.coalesce(~device.isin(*DEVICES), F.lit(True)),
            "unknown_source": F.coalesce(~F.col("source_id").between(lo, hi), F.lit(True)),
        }
    if table == "purchases":
        return {
            "bad_status": F.coalesce(~norm_text("status").isin(*STATUSES), F.lit(True)),
            "null_revenue": F.col("revenue").isNull(),
        }
    if table == "show_changes":
        return {"null_genre": F.col("genre").isNull()}
    if table == "ad_spend":
        return {
            "null_cost": F.col("cost").isNull(),
            "negative_cost": F.coalesce(F.col("cost") < 0, F.lit(False)),
        }
    raise ValueError(table)


QUALITY_TABLES = ("visits", "purchases", "show_changes", "ad_spend")


def rule_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, violations, rows) for one table, in one aggregation.

    Equal rows are grouped: a group of c rows adds c - 1 repeats. Their first column, an id, and
    a 64-bit hash of the whole row stand for the row, so texts and times are not shuffled. The
    hash skips NULLs; which columns are NULL is hashed too.
    """
    rules = _rules(table)
    cols = list(SCHEMAS[table].fieldNames())
    content = F.xxhash64(*cols, *[F.isnull(c) for c in cols]).alias("_content")
    copies = df.groupBy(cols[0], content).agg(
        F.count(F.lit(1)).alias("_c"), *[F.count_if(cond).alias(n) for n, cond in rules.items()])
    sums = [F.sum(F.col("_c") - 1).alias("repeated_row"), *[F.sum(n).alias(n) for n in rules]]
    wide = copies.agg(F.sum("_c").alias("rows"), *sums)
    names = ["repeated_row", *rules]
    long = wide.unpivot("rows", names, "rule", "violations")
    return long.select(
        F.lit(table).alias("table_name"),
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def quality_counts(tables: Tables) -> DataFrame:
    out = None
    for name in QUALITY_TABLES:
        part = rule_violations(getattr(tables, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_report(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Rows breaking each validation rule per raw table, written as this run's quality table.

    Each run commits its report to the table at ``out_dir`` (by default a new folder under the
    session's checkpoint root), where earlier reports remain, and returns it as read back, so the
    dashboard and the caller see the same rows.
    """
    target = out_dir or fresh_work_dir(spark, "data-quality")
    done = store.commit(quality_counts(Tables(spark, root)).coalesce(1), target)
    return store.read_commit(spark, target, done)


def _repeat_sql(table: str, rules: dict[str, str]) -> str:
    cols = ", ".join(SCHEMAS[table].fieldNames())
    parts = [f"sum(c - 1) AS repeated_row"] + [
        f"sum(CASE WHEN {cond} THEN c ELSE 0 END) AS {name}" for name, cond in rules.items()
    ]
    names = ["repeated_row", *rules]
    unpivot = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{n}' AS rule, CAST({n} AS BIGINT) AS violations, "
        f"CAST(rows AS BIGINT) AS rows FROM w_{table}" for n in names
    )
    return (
        f"w_{table} AS (SELECT sum(c) AS rows, {', '.join(parts)} FROM "
        f"(SELECT {cols}, count(*) AS c FROM {table} GROUP BY ALL)), u_{table} AS ({unpivot})"
    )


DATA_QUALITY_REPORT_SQL = "WITH " + ",\n".join([
    _repeat_sql("visits", {
        "null_end": "end_ts IS NULL",
        "end_before_start": "end_ts < start_ts",
        "bad_device": "coalesce(lower(trim(device)) NOT IN ('desktop', 'touch'), true)",
        "unknown_source": "coalesce(source_id NOT BETWEEN 1 AND 10, true)",
    }),
    _repeat_sql("purchases", {
        "bad_status": "coalesce(lower(trim(status)) NOT IN "
                      "('paid', 'refunded', 'cancelled', 'pending'), true)",
        "null_revenue": "revenue IS NULL",
    }),
    _repeat_sql("show_changes", {"null_genre": "genre IS NULL"}),
    _repeat_sql("ad_spend", {"null_cost": "cost IS NULL", "negative_cost": "cost < 0"}),
]) + "\nSELECT * FROM u_visits UNION ALL SELECT * FROM u_purchases " \
     "UNION ALL SELECT * FROM u_show_changes UNION ALL SELECT * FROM u_ad_spend"
