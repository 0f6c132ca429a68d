"""Models checked by held-out accuracy, brute-force recomputation or their defining property."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from marquee.models import forecast, scoring, segments
from marquee.plans.audience import sessions
from marquee.plans.clean import current_catalogue, valid_orders
from marquee.plans.cohorts import lifetime_value
from marquee.sources.tables import Tables


def test_segments_assign_each_visitor_to_its_nearest_centre(spark, sf0001):
    t = Tables(spark, sf0001)
    from marquee.models.features import visitor_features
    feats = visitor_features(sessions(t.visits), valid_orders(t.purchases, t.fx_rates))
    rows = segments.cluster_visitors(feats, k=4).collect()
    n_visitors = sessions(t.visits).select("uid").distinct().count()
    assert len(rows) == n_visitors
    x = np.array([r.features.toArray() for r in rows])
    lab = np.array([r.segment for r in rows])
    centres = np.array([x[lab == s].mean(axis=0) for s in sorted(set(lab))])
    # Brute force: every point's nearest centre (of the final centroids) is its own segment.
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    ids = np.array(sorted(set(lab)))
    assert (ids[nearest] == lab).mean() > 0.99


def test_churn_model_beats_chance_on_held_out_buyers(spark, sf001):
    assert scoring.churn_quality(spark, sf001) > 0.6


def test_churn_scores_every_buyer(spark, sf001):
    out = scoring.buyer_churn_prediction(spark, sf001)
    buyers = valid_orders(Tables(spark, sf001).purchases).select("uid").distinct().count()
    assert out.count() == buyers
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_propensity_model_beats_chance_on_held_out_sessions(spark, sf001):
    assert scoring.propensity_quality(spark, sf001) > 0.55


def test_propensity_scores_only_current_sessions(spark, sf001):
    out = scoring.purchase_propensity_scoring(spark, sf001)
    last = sessions(Tables(spark, sf001).visits).agg(F.max("start_ts")).first()[0]
    first = out.agg(F.min("start_ts")).first()[0]
    assert out.count() > 0 and first > last - dt.timedelta(days=7)


def test_crawler_score_ranks_rule_flagged_ids_first(spark, sf001):
    rows = scoring.crawler_score_model(spark, sf001).orderBy(F.desc("crawler_score")).collect()
    flagged = [r for r in rows if r.flagged_by_rule]
    assert flagged
    top = rows[: len(flagged)]
    assert all(r.flagged_by_rule for r in top)


def test_crawler_score_reaches_ids_that_the_rule_leaves_open(spark):
    """Built sessions: automated ids below the rule's limits behave like those above them."""
    visits = []

    def add(uid, count, seconds, pages, gap_minutes):
        for i in range(count):
            start = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=gap_minutes * i)
            end = start + dt.timedelta(seconds=seconds * (1 + i % 3))
            visits.append((len(visits), uid, "touch", 1, start, end, f"/p{i % pages}", start.date()))

    for uid in range(3):
        add(uid, 400, 0, 1, 1)            # caught by the rule
    for uid in range(10, 15):
        add(uid, 8, 0, 1, 1)              # as automated, but few sessions
    for uid in range(20, 80):
        add(uid, 5, 60 + uid, 4, 3000 + uid)
    frame = spark.createDataFrame(
        visits, "visit_id long, uid long, device string, source_id int, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, entry_path string, visit_date date")
    orders = spark.createDataFrame(
        [(uid, 100.0) for uid in range(20, 70)], "uid long, revenue_rub double")
    rows = {r.uid: r for r in scoring.crawler_scores(frame, orders).collect()}
    assert [uid for uid, r in rows.items() if r.flagged_by_rule and uid > 2] == []
    open_people = max(rows[uid].crawler_score for uid in range(70, 80))
    assert min(rows[uid].crawler_score for uid in range(10, 15)) > max(0.5, open_people)


def test_unfinished_month_is_left_out(spark):
    days = [dt.date(2025, 7, 3), dt.date(2025, 8, 31), dt.date(2025, 9, 1)]
    rows = spark.createDataFrame([(d,) for d in days], "buy_date date")
    assert sorted(r[0] for r in forecast.whole_months(rows).collect()) == days[:2]
    assert forecast.whole_months(rows.where("buy_date < '2025-09-01'")).count() == 2


def _chain_ladder(cells):
    """Brute-force chain ladder over a list of (cohort, lifetime, buyers, ltv)."""
    obs = {(c, m): (b, v) for c, m, b, v in cells}
    horizon = max(m for _, m in obs)
    factors = {}
    for m in range(horizon):
        num = sum(obs[(c, m + 1)][0] * obs[(c, m + 1)][1] for c, mm in obs if mm == m
                  and (c, m + 1) in obs)
        den = sum(obs[(c, m)][0] * obs[(c, m)][1] for c, mm in obs if mm == m and (c, m + 1) in obs)
        factors[m] = num / den if den else None
    out = {}
    for c in {c for c, _ in obs}:
        last = max(m for cc, m in obs if cc == c)
        b, v = obs[(c, last)]
        for m in range(last + 1, horizon + 1):
            f = factors.get(m - 1)
            v = v * (f if f and f > 0 else 1.0)
            out[(c, m)] = v
    return out


def test_ltv_forecast_matches_brute_force_chain_ladder(spark, sf001):
    t = Tables(spark, sf001)
    orders = valid_orders(t.purchases, t.fx_rates)
    last = orders.agg(F.max("buy_date")).first()[0]
    end = (last + dt.timedelta(days=1)).replace(day=1)
    cells = lifetime_value(orders.where(F.col("buy_date") < F.lit(end)))
    expected = _chain_ladder([tuple(r) for r in cells.select(
        "cohort_month", "lifetime", "buyers", "ltv").collect()])
    got = forecast.buyer_ltv_forecast(spark, sf001).where("is_forecast").collect()
    assert len(got) == len(expected)
    for r in got:
        assert math.isclose(r.ltv, expected[(r.cohort_month, r.lifetime)], rel_tol=1e-9)


def test_demand_forecast_on_held_out_weeks(spark, sf001):
    t = Tables(spark, sf001)
    orders, cat = valid_orders(t.purchases), current_catalogue(t.show_changes)
    last = orders.agg(F.max("buy_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    fc = forecast.demand_forecast(forecast.daily_tickets(orders, cat, cut), cut)
    actual = forecast.daily_tickets(orders, cat, last).where(F.col("day") > F.lit(cut))
    joined = fc.join(actual, fc["genre"].eqNullSafe(actual["genre"]) & (fc["day"] == actual["day"]))
    pairs = [(r.forecast_tickets, r.tickets) for r in joined.collect()]
    assert len(pairs) == fc.count()
    err = sum(abs(f - a) for f, a in pairs)
    zero = sum(abs(a) for _, a in pairs)
    # Better than forecasting nothing on the held-out weeks (which end in a one-off sales
    # spike no level-and-weekday forecast can see coming).
    assert err < zero
    assert all(f >= 0 for f, _ in pairs)
    genres = fc.select("genre").distinct().count()
    assert fc.count() == genres * 28


def test_recommendations_are_current_unbought_and_ranked(spark, sf001):
    from marquee.models import recommend
    t = Tables(spark, sf001)
    orders = valid_orders(t.purchases)
    cat = current_catalogue(t.show_changes)
    out = recommend.show_recommendations(spark, sf001)
    last = orders.agg(F.max("buy_ts")).first()[0]
    current = {r.show_id for r in cat.where(F.col("starts_at") > F.lit(last)).collect()}
    bought = {(r.uid, r.show_id) for r in orders.select("uid", "show_id").distinct().collect()}
    rows = out.collect()
    assert rows
    per_user = {}
    for r in rows:
        assert r.show_id in current and (r.uid, r.show_id) not in bought
        per_user.setdefault(r.uid, []).append((r.rank, r.score))
    for recs in per_user.values():
        recs.sort()
        assert [k for k, _ in recs] == list(range(1, len(recs) + 1))
        assert len(recs) <= 10
        assert all(a[1] >= b[1] for a, b in zip(recs, recs[1:]))
    eligible = len(current)
    buyers = orders.select("uid").distinct().count()
    # Every buyer gets min(10, eligible shows they have not bought) recommendations.
    n_bought_current = {}
    for u, s in bought:
        if s in current:
            n_bought_current[u] = n_bought_current.get(u, 0) + 1
    assert len(per_user) == buyers
    for u, recs in per_user.items():
        assert len(recs) == min(10, eligible - n_bought_current.get(u, 0))


def test_models_read_the_sessions_once_or_twice(spark, sf0001):
    from marquee.models.features import visitor_features
    t = Tables(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    visits = sessions(t.visits).mapInPandas(counted, sessions(t.visits).schema)
    orders, rows = valid_orders(t.purchases, t.fx_rates), sessions(t.visits).count()
    segments.cluster_visitors(visitor_features(visits, orders)).collect()
    assert read.value == rows
    scoring.crawler_scores(visits, orders).collect()
    assert read.value == 3 * rows


def test_only_the_best_unbought_shows_of_a_block_are_moved(spark, monkeypatch):
    from marquee.models import recommend
    monkeypatch.setattr(recommend, "SHOWS_PER_BLOCK", 150)
    monkeypatch.setattr(recommend, "BUYERS_PER_BLOCK", 4)
    # Small whole numbers, so that many scores are equal.
    liked = {u: [float(u % 3), float(u % 2) - 1] for u in range(10)}
    shows = {i: [float(i % 7), float(i % 5)] for i in range(0, 800, 2)}
    bought = {u: [i for i in shows if i % (u + 2) == 0] for u in range(9)}
    bought[3] = list(shows)[:-2]
    got = recommend.best_unbought(
        spark.createDataFrame([(u, f, bought.get(u)) for u, f in liked.items()],
                              "_u int, features array<float>, bought array<int>"),
        spark.createDataFrame(list(shows.items()), "_i int, features array<float>"), 3)
    expected = []
    for u, (a, b) in liked.items():
        for block in range(6):
            left = [(-(a * x + b * y), i) for i, (x, y) in shows.items()
                    if i // 150 == block and i not in bought.get(u, [])]
            expected += [(u, i, -score) for score, i in sorted(left)[:3]]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_global_ranking_over_several_sort_partitions(spark):
    from marquee.operators.ranking import global_ntile, global_position
    count = 100_003
    df = spark.range(count).select(
        "id", (F.col("id") % 3).alias("value"), F.repeat(F.lit("x"), 50).alias("carried"))
    order = [F.col("value"), F.col("id")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = sorted(global_position(df.repartition(7), order, "pos").collect(),
                      key=lambda r: (r.value, r.id))
        sizes = global_ntile(df, order, 5, "part").groupBy("part").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.pos for r in rows] == list(range(count))
    assert {r.part: r["count"] for r in sizes} == {
        1: 20_001, 2: 20_001, 3: 20_001, 4: 20_000, 5: 20_000}


def test_demand_of_shows_without_genre_follows_the_weekday(spark):
    import datetime as dt

    from marquee.models.forecast import demand_forecast
    last = dt.date(2026, 5, 31)
    days = [last - dt.timedelta(days=n) for n in range(84)]
    daily = spark.createDataFrame(
        [(g, d, 14.0 if d.weekday() == 5 else 0.0) for g in (None, "kids") for d in days],
        "genre string, day date, tickets double")
    got = demand_forecast(daily, last, 7).collect()
    assert len(got) == 14
    assert {(r.day.weekday() == 5, round(r.forecast_tickets, 6)) for r in got} == {
        (True, 14.0), (False, 0.0)}
