import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.models import response


def spend(seed: int, days: int = 365) -> np.ndarray:
    """Made up for the test: daily costs in bursts, as campaigns have them."""
    rng = np.random.default_rng(seed)
    return rng.gamma(2, 500, days) * np.repeat(rng.choice([0.1, 1, 3], -(-days // 9)), 9)[:days]


def source_days(cost: np.ndarray, visitors: np.ndarray) -> pd.DataFrame:
    dates = pd.date_range("2025-06-01", periods=len(cost))
    return pd.DataFrame({
        "source_id": 1, "day": dates.date, "cost": cost, "new_visitors": visitors,
        "revenue_rub": 0.0, "first_day": dates[0].date(), "last_day": dates[-1].date()})


@pytest.mark.parametrize("carry, half, seed", [(0.0, 500, 1), (0.45, 2000, 2), (0.8, 4000, 3)])
def test_planted_delay_and_saturation_are_found(carry, half, seed):
    cost = spend(seed)
    rng = np.random.default_rng(seed)
    carried = response.carried_spend(cost, carry)
    week = np.tile([0, 5, 9, 3, 0, -8, -9], 53)[:365]
    seen = 200 + 300 * carried / (carried + half) + week + np.arange(365) * 0.2 + rng.normal(0, 9, 365)
    found = response.fit_source(source_days(cost, seen)).iloc[0]
    assert abs(found.carry - carry) <= 0.15
    assert half / 2 <= found.half_spend <= half * 2
    asked = np.array([500.0, 2000.0, 6000.0])
    told = found.most * asked / (asked + found.half_spend)
    # What more spend adds is what a budget is planned by.
    assert np.diff(told) == pytest.approx(np.diff(300 * asked / (asked + half)), rel=0.2)
    assert found.error < 0.8 * found.level_error


def test_no_effect_is_found_in_noise():
    rng = np.random.default_rng(5)
    for seed in range(30):
        found = response.fit_source(source_days(spend(seed), rng.poisson(50, 365).astype(float)))
        assert found.most.tolist() == [0, 0]


def test_carried_spend_keeps_steady_spend():
    assert response.carried_spend(np.full(200, 7.0), 0.9)[-1] == pytest.approx(7)


def test_budget_goes_where_it_brings_most():
    most, half = np.array([100.0, 100.0, 1.0]), np.array([10.0, 40.0, 500.0])
    split = response.split_budget(60.0, most, half)
    assert split.sum() == pytest.approx(60) and split[2] == 0
    def brought(x):
        return (most * x / (x + half)).sum()
    rng = np.random.default_rng(1)
    assert all(brought(rng.dirichlet([1, 1, 1]) * 60) <= brought(split) + 1e-6 for _ in range(500))


def test_model_of_the_service(spark, sf001):
    got = response.ad_response_model(spark, sf001).toPandas()
    assert len(got) == 16 and got.notna()[["most", "daily_cost", "planned_cost"]].all().all()
    total = got.groupby("outcome")[["daily_cost", "planned_cost", "error", "level_error"]].sum()
    assert total.planned_cost.tolist() == pytest.approx(total.daily_cost.tolist())
    # Spend has no effect in these tables, so the model can only be as good as the plain level.
    assert (got.most == 0).all() and (total.error < 1.001 * total.level_error).all()


def test_without_rows(spark):
    days = spark.range(0).select(
        F.lit(1).alias("source_id"), F.current_date().alias("day"),
        *[F.lit(1.0).alias(c) for c in ("cost", *response.OUTCOMES)])
    assert response.ad_responses(days).count() == 0
