"""How new visitors and revenue respond to ad spend, and what that means for the next budget.

Spend of one day works on over the following ones and its effect flattens as it grows. Each source
gets the curve ``most * carried / (carried + half)``: ``carried`` is daily spend smoothed with the
share ``carry`` that lasts to the next day, ``half`` the spend at which half of ``most`` is reached.
Curves are compared on what spend can explain: each day's difference from the four weeks before, so
that slow growth or decline is not taken for an effect of advertising.

Days are summed up in Spark first. What remains is one number per source and day, so a source's
days fit in one task however many visits there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.audience import first_touch, sessions
from marquee.plans.clean import final_costs, valid_orders
from marquee.sources.tables import Tables

# Days that a forecast reaches ahead, and that changes are measured against.
MONTH = 28
# Numbers of last months whose means make up the level that a forecast starts from.
LEVEL_MONTHS = (1, 2, 3)
# Months at the end whose forecasts are compared with what happened.
TEST_MONTHS = 3
CARRIES = np.array([0.0, 0.15, 0.3, 0.45, 0.6, 0.7, 0.8, 0.87, 0.93])
# Spend at half of the effect, as multiples of the source's mean spend.
HALVES = np.array([0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0])
OUTCOMES = ("new_visitors", "revenue_rub")
FIT_SCHEMA = (
    "source_id int, outcome string, carry double, half_spend double, most double, "
    "daily_cost double, error double, level_error double")


def spend_and_outcomes(visits: DataFrame, orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """(source_id, day, cost, new_visitors, revenue_rub) for days on which a source has any.

    Visitors count for the source of their first visit, orders for that of their session. Missing
    and negative costs count as none. Sources that never cost anything are left out.
    """
    zero = F.lit(0.0)
    cost = final_costs(ad_spend).select(
        "source_id", F.col("spend_date").alias("day"),
        F.greatest(F.coalesce("cost", zero), zero).alias("cost"), zero.alias("new_visitors"),
        zero.alias("revenue_rub"))
    came = first_touch(visits).select(
        "source_id", F.to_date("first_ts").alias("day"), zero.alias("cost"),
        F.lit(1.0).alias("new_visitors"), zero.alias("revenue_rub"))
    sold = orders.where("revenue_rub is not null").join(
        visits.select("visit_id", "source_id"), "visit_id").select(
        "source_id", F.col("buy_date").alias("day"), zero.alias("cost"),
        zero.alias("new_visitors"), "revenue_rub")
    paid = cost.where("cost > 0").select("source_id").distinct()
    return cost.unionByName(came).unionByName(sold).join(paid, "source_id", "left_semi").groupBy(
        "source_id", "day").agg(*[F.sum(c).alias(c) for c in ("cost", *OUTCOMES)])


def carried_spend(cost: np.ndarray, carry: float) -> np.ndarray:
    """Spend smoothed over time; steady spend keeps its value."""
    out, held = np.empty(len(cost)), 0.0
    for day, spend in enumerate(cost):
        held = carry * held + (1 - carry) * spend
        out[day] = held
    return out


def response_curves(cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of the full effect on each day for every (carry, half), and those pairs."""
    halves = HALVES * max(cost.mean(), 1e-9)
    carried = [carried_spend(cost, c) for c in CARRIES]
    return (np.array([x / (x + h) for x in carried for h in halves]),
            np.array([(c, h) for c in CARRIES for h in halves]))


def over_level(values: np.ndarray) -> np.ndarray:
    """Each day's value less the mean of the ``MONTH`` days before, from day ``MONTH`` on."""
    sums = np.cumsum(np.insert(values, 0, 0.0, axis=-1), axis=-1)
    return values[..., MONTH:] - (sums[..., MONTH:-1] - sums[..., :-MONTH - 1]) / MONTH


def by_weekday(values: np.ndarray) -> np.ndarray:
    """The mean of every seventh value, from the first seven on."""
    return np.stack([values[..., d::7].mean(-1) for d in range(7)], -1)


def fit_curve(curves: np.ndarray, outcome: np.ndarray) -> tuple[int, float, np.ndarray]:
    """The curve that explains ``outcome`` best, its weight, and the effect of each weekday.

    Weights are never negative. A curve must explain more than three free numbers would in plain
    noise, and weekdays more than six; else their weight is 0.
    """
    y, x = over_level(outcome), over_level(curves)
    week = np.arange(len(y)) % 7
    y_week, x_week = by_weekday(y), by_weekday(x)
    flat = ((y - y.mean()) ** 2).sum()
    if len(y) * np.log(max(flat, 1e-12) / max(((y - y_week[week]) ** 2).sum(), 1e-12)) < \
            6 * np.log(len(y)):
        y_week, x_week = np.full(7, y.mean()), np.repeat(x.mean(1)[:, None], 7, 1)
    y, x = y - y_week[week], x - x_week[:, week]
    power = (x * x).sum(1)
    weights = np.maximum(x @ y, 0) / np.where(power > 1e-12, power, np.inf)
    left = ((y - weights[:, None] * x) ** 2).sum(1)
    best, whole = int(left.argmin()), float(y @ y)
    if whole <= 0 or len(y) * np.log(whole / max(left[best], 1e-12)) < 3 * np.log(len(y)):
        return best, 0.0, y_week - y_week.mean()
    week_effect = y_week - weights[best] * x_week[best]
    return best, float(weights[best]), week_effect - week_effect.mean()


def steady_level(values: np.ndarray) -> np.ndarray:
    """The level at the end of ``values``: the mean of the means over the last months, which is
    steadier than one month's and still follows a trend."""
    return np.mean([values[..., -MONTH * n:].mean(-1) for n in LEVEL_MONTHS], 0)


def forecast_errors(curves: np.ndarray, outcome: np.ndarray) -> tuple[float, float]:
    """Root mean square error by day over the last months, each forecast from the days before it:
    of the model with the month's spend, and of repeating the mean of the month before."""
    own, level = [], []
    for ahead in range(TEST_MONTHS, 0, -1):
        start = len(outcome) - ahead * MONTH
        if start < 3 * MONTH:
            continue
        best, weight, week = fit_curve(curves[:, :start], outcome[:start])
        days = slice(start, start + MONTH)
        added = weight * (curves[best, days] - steady_level(curves[best, :start]))
        forecast = steady_level(outcome[:start]) + added + week[np.arange(start - MONTH, start) % 7]
        own.append(((outcome[days] - np.maximum(forecast, 0)) ** 2).mean())
        level.append(((outcome[days] - outcome[start - MONTH:start].mean()) ** 2).mean())
    return (float(np.mean(own) ** 0.5), float(np.mean(level) ** 0.5)) if own else (np.nan, np.nan)


def fit_source(days: pd.DataFrame) -> pd.DataFrame:
    """One row per outcome of a source from its days (source_id, day, cost, outcomes, span)."""
    first, last = days["first_day"].iloc[0], days["last_day"].iloc[0]
    whole = days.set_index(pd.to_datetime(days["day"])).reindex(pd.date_range(first, last))
    cost = whole["cost"].fillna(0).to_numpy(float)
    rows = []
    curves, pairs = response_curves(cost)
    for name in OUTCOMES:
        outcome = whole[name].fillna(0).to_numpy(float)
        best, weight, errors = 0, 0.0, (np.nan, np.nan)
        if len(cost) >= 3 * MONTH:
            best, weight, _ = fit_curve(curves, outcome)
            errors = forecast_errors(curves, outcome)
        carry, half = pairs[best] if weight else (np.nan, np.nan)
        rows.append((days["source_id"].iloc[0], name, carry, half, weight,
                     cost[-MONTH:].mean(), *errors))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FIT_SCHEMA.split(", ")])


def split_budget(total: float, most: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Spend per source that brings the most in all: where money goes, one more unit of it brings
    the same everywhere."""
    low, high = 0.0, float((most / half).max())
    for _ in range(200):
        price = (low + high) / 2
        spend = np.maximum(np.sqrt(most * half / max(price, 1e-300)) - half, 0)
        low, high = (price, high) if spend.sum() > total else (low, price)
    return spend * (total / spend.sum() if spend.sum() else 0)


def plan_budget(sources: pd.DataFrame) -> pd.DataFrame:
    """Add each source's ``planned_cost`` per day. Sources whose spend shows no effect keep
    theirs, as there is nothing to judge them by."""
    sources = sources.assign(planned_cost=sources["daily_cost"])
    known = (sources["most"] > 0).to_numpy()
    if known.any():
        part = sources[known]
        sources.loc[known, "planned_cost"] = split_budget(
            part["daily_cost"].sum(), part["most"].to_numpy(), part["half_spend"].to_numpy())
    return sources


def ad_responses(days: DataFrame) -> DataFrame:
    """Fitted curve, forecast errors and planned spend for each source and outcome of ``days``."""
    span = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    fitted = days.crossJoin(F.broadcast(span)).groupBy("source_id").applyInPandas(
        fit_source, FIT_SCHEMA)
    # One row per source.
    planned = fitted.groupBy("outcome").applyInPandas(
        plan_budget, FIT_SCHEMA + ", planned_cost double")
    number = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in (
        "carry", "half_spend", "error", "level_error")]
    return planned.select("source_id", "outcome", *number[:2], "most", "daily_cost",
                          "planned_cost", *number[2:])


def ad_response_model(spark: SparkSession, root: str) -> DataFrame:
    """Response of each paid source to ad spend, and how to split the next month's budget.

    One row per source and outcome (new visitors, revenue): ``carry``, the share of the effect
    that lasts to the next day; ``half_spend``, the daily spend that reaches half of ``most``, the
    largest daily effect; mean ``daily_cost`` of the last four weeks and ``planned_cost``, its best
    split for the outcome; mean daily forecast ``error`` over the last three months, next to
    ``level_error`` of repeating the month before. Without a measurable effect ``most`` is 0.
    """
    t = Tables(spark, root)
    return ad_responses(spend_and_outcomes(
        sessions(t.visits), valid_orders(t.purchases, t.fx_rates), t.ad_spend))
