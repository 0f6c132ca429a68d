from collections import Counter

import numpy as np
import pytest

from marquee.llm import sharding
from tests.llm.texts import documents, ordered, shared_passages


def stored(spark, docs, path, **options):
    sharding.write_shards(docs, str(path), **options)
    return sharding.read_shards(spark, str(path)).collect()


@pytest.mark.parametrize("bucket_bytes", [2000, 1 << 25])
def test_every_row_has_one_place(spark, tmp_path, bucket_bytes):
    rows = shared_passages(230) + [(3, "a"), (3, "a"), (None, None), (None, None)]
    docs = documents(spark, rows).withColumnRenamed("count", "slot")
    got = stored(spark, docs, tmp_path / "a", shards=7, bucket_bytes=bucket_bytes)
    assert ordered(r.row for r in got) == ordered(docs.collect())
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, n) for s in sizes for n in range(sizes[s])}
    again = stored(spark, docs.repartition(13), tmp_path / "b", shards=7,
                   bucket_bytes=bucket_bytes)
    assert ordered(again) == ordered(got)


def test_order_is_random(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id as doc_id", "cast(id as string) as text")
    got = stored(spark, docs, tmp_path / "a", shards=4, bucket_bytes=20_000)
    ids = np.array([r.row.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))])
    assert abs(np.corrcoef(ids, np.arange(4000))[0, 1]) < 0.06
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.06
    other = stored(spark, docs, tmp_path / "b", shards=4, bucket_bytes=20_000, seed=1)
    assert ordered(other) != ordered(got)


def test_every_order_is_equally_likely():
    seen = Counter(tuple(sharding.fisher_yates(3, [n])) for n in range(6000))
    assert len(seen) == 6 and min(seen.values()) > 850


def test_fewer_rows_than_shards_and_none(spark, tmp_path):
    got = stored(spark, documents(spark, [(1, None), (2, "b")]), tmp_path / "a", shards=5)
    assert [r.slot for r in got] == [0, 0]
    assert stored(spark, documents(spark, []), tmp_path / "b") == []
