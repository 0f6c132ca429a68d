import random

from marquee.operators import asof
from marquee.operators.asof import attach_as_of
from marquee.plans import shows
from tests.oracle import assert_same_rows


def test_versions_match_brute_force(spark):
    rng = random.Random(4)
    versions = [(rng.choice([*range(20), None]), rng.randrange(100), f"v{n}") for n in range(90)]
    versions = list({(k, t): (k, t, v) for k, t, v in versions}.values())
    # One key holds most of the facts; some have no version, no key, or come twice.
    facts = [(n, rng.choice([7] * 30 + [*range(25), None]), rng.randrange(-5, 110), "x")
             for n in range(3000)]
    facts += facts[:5]
    held = spark.createDataFrame(versions, "show int, since int, state string")
    asked = spark.createDataFrame(facts, "n int, show int, at int, version string")
    for else_first in (False, True):
        got = attach_as_of(asked.repartition(9), held, "show", "at", "since", ["state"], "held",
                           else_first)
        assert got.columns == ["n", "show", "at", "version", "held"]
        told = []
        for n, key, at, text in facts:
            own = sorted((t, v) for k, t, v in versions if k == key and k is not None)
            before = [v for t, v in own if t <= at]
            state = before[-1] if before else own[0][1] if own and else_first else None
            told.append((n, key, at, text, state))
        rows = [(*r[:4], r.held and r.held.state) for r in got.collect()]
        assert sorted(rows, key=repr) == sorted(told, key=repr)
    assert attach_as_of(asked, held.limit(0), "show", "at", "since", ["state"], "held").where(
        "held is null").count() == len(facts)


def test_busy_key_spreads_over_slices(spark, monkeypatch):
    written = []
    save = asof.saved
    monkeypatch.setattr(asof, "saved", lambda df, name: written.append(save(df, name)) or written[0])
    facts = spark.range(20_000).selectExpr("id", "1 as show", "id as at").repartition(8)
    held = spark.range(3).selectExpr("1 as show", "id * 9000 as since", "id as state")
    # Rows this few would otherwise be joined into one slice.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, False)
    try:
        got = attach_as_of(facts, held, "show", "at", "since", ["state"])
    finally:
        spark.conf.set(joined, True)
    assert got.where("version.state = at div 9000").count() == 20_000
    sizes = [r["count"] for r in written[0].groupBy("slice", "key").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 8000


def test_show_notices(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        assert_same_rows(shows.changed_show_notices(spark, root), root,
                         shows.CHANGED_SHOW_NOTICES_SQL)
