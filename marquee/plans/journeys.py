"""Panels on the way to an order: the funnel inside a session, and channels along a journey.

Both order events in time. A crawler id holds a tenth of all sessions, so journeys are cut into
hours before they are ordered: each window sees one visitor's hour, or one row per hour.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.normalize import clean_device
from marquee.operators.measures import ratio
from marquee.plans.clean import (
    CLEAN_VISITS_SQL,
    VALID_ORDERS_SQL,
    dedup_visits,
    valid_orders,
    with_ctes,
)
from marquee.sources.tables import Tables

FUNNEL_STEPS = ("visit", "show", "seats", "checkout", "order")
UNKNOWN_CHANNEL = "unknown"
START, BOUGHT, LOST = 0, 1, 2


# --- session funnel ----------------------------------------------------------------------------

def checkout_progress(page_events: DataFrame) -> DataFrame:
    """Per (visit_id, show_id): when show page, seat choice and checkout were reached, in order.

    A page counts from its earliest view that is not before the previous step; NULL if none is.
    """
    views = page_events.where(
        F.col("show_id").isNotNull() & F.col("page").isin("show", "seats", "checkout")
    ).select("visit_id", "show_id", "page", "event_ts")
    group = Window.partitionBy("visit_id", "show_id")
    previous = None
    for page in ("show", "seats", "checkout"):
        counts = F.col("page") == page
        if previous:
            counts = counts & (F.col("event_ts") >= F.col(previous))
        previous = f"{page}_ts"
        views = views.withColumn(previous, F.min(F.when(counts, F.col("event_ts"))).over(group))
    return views.groupBy("visit_id", "show_id").agg(
        *[F.first(f"{page}_ts").alias(f"{page}_ts") for page in ("show", "seats", "checkout")])


def funnel(visits: DataFrame, page_events: DataFrame, orders: DataFrame) -> DataFrame:
    last_order = orders.where(
        F.col("visit_id").isNotNull() & F.col("show_id").isNotNull()
    ).groupBy("visit_id", "show_id").agg(F.max("buy_ts").alias("last_buy"))
    reached = (
        F.when(F.col("last_buy") >= F.col("checkout_ts"), 5)
        .when(F.col("checkout_ts").isNotNull(), 4)
        .when(F.col("seats_ts").isNotNull(), 3)
        .when(F.col("show_ts").isNotNull(), 2)
        .otherwise(1)
    )
    per_visit = (
        checkout_progress(page_events).join(last_order, ["visit_id", "show_id"], "left")
        .groupBy("visit_id").agg(F.max(reached).alias("reached"))
    )
    sessions = dedup_visits(visits).select("visit_id", "device")
    depth = F.coalesce(F.col("reached"), F.lit(1))
    steps = range(1, len(FUNNEL_STEPS) + 1)
    per_device = sessions.join(per_visit, "visit_id", "left").groupBy(
        clean_device("device").alias("device")
    ).agg(*[F.count(F.when(depth >= k, 1)).alias(f"n{k}") for k in steps])
    rows = F.array(*[
        F.struct(
            F.lit(k).alias("step"),
            F.lit(FUNNEL_STEPS[k - 1]).alias("step_name"),
            F.col(f"n{k}").alias("sessions"),
            F.col("n1").alias("visits"),
            (F.col(f"n{k - 1}") if k > 1 else F.lit(None).cast("bigint")).alias("previous"),
        ) for k in steps
    ])
    return per_device.select("device", F.inline(rows)).select(
        "device", "step", "step_name", "sessions",
        ratio("sessions", "visits").alias("share_of_visits"),
        ratio("sessions", "previous").alias("share_of_previous"),
    )


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device that got as far as the show page, seats, checkout and the order."""
    t = Tables(spark, root)
    return funnel(t.visits, t.page_events, valid_orders(t.purchases))


SESSION_FUNNEL_SQL = with_ctes(CLEAN_VISITS_SQL, VALID_ORDERS_SQL, body="""
, e AS (SELECT DISTINCT visit_id, show_id, page, event_ts FROM page_events
        WHERE show_id IS NOT NULL),
s2 AS (SELECT visit_id, show_id, min(event_ts) AS ts FROM e WHERE page = 'show' GROUP BY 1, 2),
s3 AS (SELECT e.visit_id, e.show_id, min(event_ts) AS ts FROM e JOIN s2 p
         ON e.visit_id = p.visit_id AND e.show_id = p.show_id AND event_ts >= p.ts
       WHERE page = 'seats' GROUP BY 1, 2),
s4 AS (SELECT e.visit_id, e.show_id, min(event_ts) AS ts FROM e JOIN s3 p
         ON e.visit_id = p.visit_id AND e.show_id = p.show_id AND event_ts >= p.ts
       WHERE page = 'checkout' GROUP BY 1, 2),
s5 AS (SELECT o.visit_id FROM valid_orders o JOIN s4 p
         ON o.visit_id = p.visit_id AND o.show_id = p.show_id AND o.buy_ts >= p.ts),
v AS (SELECT visit_id, CASE WHEN lower(trim(device)) IN ('desktop', 'touch')
                            THEN lower(trim(device)) END AS device FROM clean_visits),
n AS (
  SELECT device, 1 AS step, 'visit' AS step_name, count(*) AS sessions FROM v GROUP BY 1
  UNION ALL SELECT device, 2, 'show', count(*) FILTER (visit_id IN (SELECT visit_id FROM s2))
  FROM v GROUP BY 1
  UNION ALL SELECT device, 3, 'seats', count(*) FILTER (visit_id IN (SELECT visit_id FROM s3))
  FROM v GROUP BY 1
  UNION ALL SELECT device, 4, 'checkout', count(*) FILTER (visit_id IN (SELECT visit_id FROM s4))
  FROM v GROUP BY 1
  UNION ALL SELECT device, 5, 'order', count(*) FILTER (visit_id IN (SELECT visit_id FROM s5))
  FROM v GROUP BY 1
)
SELECT device, step, step_name, sessions,
       sessions / first_value(sessions) OVER w AS share_of_visits,
       sessions / nullif(lag(sessions) OVER w, 0) AS share_of_previous
FROM n WINDOW w AS (PARTITION BY device ORDER BY step)""")


# --- journeys ----------------------------------------------------------------------------------

def journey_steps(visits: DataFrame, orders: DataFrame, sources: DataFrame) -> DataFrame:
    """How often journeys go from one state to the next: ``origin``, ``target``, ``steps``.

    A state is a struct of ``end`` (0 start, 1 bought, 2 lost, NULL for a channel) and
    ``channel``. A journey is a visitor's sessions in order of start; a buyer's ends with the
    first order.
    """
    first_buy = orders.groupBy("uid").agg(F.min("buy_ts").alias("first_buy"))
    channels = sources.select("source_id", "channel")
    # First orders are joined by visitor and hour here, and to whole hours by visitor below, so a
    # crawler's sessions never meet in one task.
    bought_in = first_buy.select(
        "uid", _hour("first_buy").alias("hour"), F.col("first_buy").alias("until"))
    hops = (
        dedup_visits(visits).select("visit_id", "uid", "source_id", "start_ts")
        .withColumn("hour", _hour("start_ts"))
        .join(bought_in, ["uid", "hour"], "left")
        .where(F.col("until").isNull() | (F.col("start_ts") <= F.col("until")))
        .join(channels, "source_id", "left")
        .select(
            "uid", "start_ts", "visit_id", "hour",
            _state(channel=F.coalesce("channel", F.lit(UNKNOWN_CHANNEL))).alias("state"),
        )
    )

    def until_bought(hourly: DataFrame) -> DataFrame:
        return hourly.join(first_buy, "uid", "left").where(
            F.col("first_buy").isNull() | (F.col("hour") <= F.col("first_buy")))

    within = until_bought(hops.select(
        "uid", "hour",
        F.lag("state").over(
            Window.partitionBy("uid", "hour").orderBy("start_ts", "visit_id")).alias("origin"),
        F.col("state").alias("target"),
    ).where(F.col("origin").isNotNull()).groupBy("uid", "hour", "origin", "target").agg(
        F.count(F.lit(1)).alias("steps"))).select("origin", "target", "steps")
    when = F.struct("start_ts", "visit_id")
    hours = until_bought(hops.groupBy("uid", "hour").agg(
        F.min_by("state", when).alias("first"), F.max_by("state", when).alias("last"))
    ).withColumn("buyer", F.col("first_buy").isNotNull())
    by_hour = Window.partitionBy("uid").orderBy("hour")
    ends = F.when(F.col("buyer"), _state(BOUGHT)).otherwise(_state(LOST))
    between = hours.select(
        F.coalesce(F.lag("last").over(by_hour), _state(START)).alias("origin"),
        F.col("first").alias("target"),
        F.when(F.lead("hour").over(by_hour).isNull(), F.struct(
            F.col("last").alias("origin"), ends.alias("target"))).alias("end"),
    )
    both = between.select(F.explode(F.array(F.struct("origin", "target"), "end")).alias("hop"))
    return within.unionByName(
        both.where(F.col("hop").isNotNull()).select("hop.*", F.lit(1).cast("bigint").alias("steps"))
    ).groupBy("origin", "target").agg(F.sum("steps").alias("steps"))


def _hour(ts: str):
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _state(end: int | None = None, channel=None):
    return F.struct(
        F.lit(end).cast("int").alias("end"),
        (F.lit(None).cast("string") if channel is None else channel).alias("channel"))


def chance_to_buy(steps: np.ndarray, removed: int | None = None) -> float:
    """Chance that a walk from state 0 ends in state 1; state 2 is the other end.

    ``steps[a, b]`` counts the steps from a to b. Steps into ``removed`` end in state 2.
    """
    moves = steps / np.maximum(steps.sum(axis=1, keepdims=True), 1)
    if removed is not None:
        moves[:, removed] = 0.0
    inner = [i for i in range(len(steps)) if i not in (BOUGHT, LOST, removed)]
    walk = np.eye(len(inner)) - moves[np.ix_(inner, inner)]
    return float(np.linalg.solve(walk, moves[inner, BOUGHT])[inner.index(START)])


def removal_effects(counted: list[tuple[tuple, tuple, int]]) -> list[tuple]:
    """(channel, removal, share, credited_buyers) from the counted steps between states."""
    channels = sorted({s[1] for a, b, _ in counted for s in (a, b) if s[0] is None})
    place = {channel: i + 3 for i, channel in enumerate(channels)}
    steps = np.zeros((len(channels) + 3, len(channels) + 3))
    for a, b, n in counted:
        steps[tuple(place[s[1]] if s[0] is None else s[0] for s in (a, b))] += n
    base = chance_to_buy(steps) if channels else 0.0
    if not base:
        return [(channel, None, None, None) for channel in channels]
    removal = {c: 1.0 - chance_to_buy(steps, place[c]) / base for c in channels}
    total, buyers = sum(removal.values()), steps[:, BOUGHT].sum()
    return [(c, r, r / total, float(r / total * buyers)) for c, r in removal.items()]


def journey_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's credit for buyers: how far buying falls when its visits lead nowhere.

    Journeys are reduced on the cluster to the counts of steps between channels; only that
    table, channels by channels in size, is solved on the driver.
    """
    t = Tables(spark, root)
    steps = journey_steps(t.visits, valid_orders(t.purchases), t.sources).collect()
    return spark.createDataFrame(
        removal_effects([(tuple(r.origin), tuple(r.target), r.steps) for r in steps]),
        "channel string, removal double, share double, credited_buyers double")
