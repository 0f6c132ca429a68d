import numpy as np
import pytest

from marquee.operators.intervals import mean_intervals
from marquee.operators.survival import survival_curve
from marquee.plans import certainty
from tests.oracle import assert_same_rows


def test_waits_match_sql(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        assert_same_rows(certainty.next_order_wait(spark, root), root,
                         certainty.NEXT_ORDER_WAIT_SQL)


def test_source_values_match_sql(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        got = certainty.source_value_intervals(spark, root)
        assert_same_rows(got.drop("low", "high"), root, certainty.SOURCE_VALUES_SQL, rel=1e-7)


def test_open_cases_count_until_their_own_wait(spark):
    cases = spark.createDataFrame(
        [("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 3, False), ("a", 4, True),
         (None, 5, False), (None, 2, True)], "kind string, days int, over boolean")
    got = sorted(map(tuple, survival_curve(cases, "kind", "days", "over").collect()), key=str)
    assert got == [("a", 1, 5, 1, 0.8), ("a", 2, 3, 1, pytest.approx(0.8 * 2 / 3)),
                   ("a", 4, 1, 1, 0.0), (None, 2, 2, 1, 0.5)]


def test_intervals_match_resampling_for_any_layout(spark):
    rng = np.random.default_rng(5)
    values = np.where(rng.random(3000) < 0.1, np.round(rng.lognormal(6, 1, 3000), 2), 0)
    rows = [(1, float(v)) for v in values] + [(None, 2.0)] * 40 + [(2, None)] * 29
    table = spark.createDataFrame(rows, "source int, spent double")
    one, many = ({r.source: r for r in mean_intervals(
        table.repartition(n), "source", "spent").collect()} for n in (1, 6))
    assert {k: (r.low, r.high) for k, r in one.items()} == {
        k: (r.low, r.high) for k, r in many.items()}
    weights = rng.poisson(1, (20_000, len(values)))
    low, high = np.quantile(weights @ values / weights.sum(1), [0.025, 0.975])
    assert abs(one[1].low - low) < 0.1 * (high - low) > abs(one[1].high - high)
    assert one[1].mean == pytest.approx(values.mean())
    assert (one[None].low, one[None].high) == pytest.approx((2, 2))
    assert (one[2].n, one[2].mean, one[2].low, one[2].high) == (29, 0, None, None)
