from pyspark.sql import functions as F

from marquee.plans import facts
from marquee.sources.tables import Tables
from tests.oracle import assert_same_rows


def test_visit_facts_match_sql(spark, sf001):
    df = facts.build_visit_facts(spark, sf001)
    assert_same_rows(df, sf001, facts.VISIT_FACTS_SQL)


def test_visit_facts_keep_unknown_devices(spark, sf0001):
    t = Tables(spark, sf0001)
    one = t.visits.limit(1).withColumn("device", F.lit(" Tablet "))
    assert facts.visit_facts(one, t.sources, t.cities).first().device == "tablet"


def test_purchase_facts_match_sql(spark, sf001):
    df = facts.build_purchase_facts(spark, sf001)
    assert_same_rows(df, sf001, facts.PURCHASE_FACTS_SQL)


def test_purchase_facts_odd(spark, odd_root):
    df = facts.build_purchase_facts(spark, odd_root)
    assert_same_rows(df, odd_root, facts.PURCHASE_FACTS_SQL)


def test_slice_order_facts(spark, sf001):
    df = facts.slice_order_facts(spark, sf001)
    assert_same_rows(df, sf001, facts.SLICE_ORDER_FACTS_SQL)
    some = facts.slice_order_facts(spark, sf001, "2025-09-01", "2026-03-01",
                                   [" Concert", "theatre", None])
    assert_same_rows(some, sf001, facts.SLICE_ORDER_FACTS_SQL + """
WHERE buy_date >= DATE '2025-09-01' AND buy_date < DATE '2026-03-01'
  AND (genre IN ('concert', 'theatre') OR genre IS NULL)""")
    assert facts.slice_order_facts(spark, sf001, city_ids=[]).count() == 0


def test_order_facts_are_written_and_replaced(spark, sf0001, tmp_path):
    first = sorted(map(repr, facts.build_purchase_facts(spark, sf0001, str(tmp_path)).collect()))
    again = facts.build_purchase_facts(spark, sf0001, str(tmp_path))
    assert sorted(map(repr, again.collect())) == first
    assert str(tmp_path) in again.inputFiles()[0]
