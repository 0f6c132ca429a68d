import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import repeats
from marquee.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.llm import brute
from tests.llm.texts import documents, ordered, shared_passages


def removed(docs, length):
    size = F.aggregate("runs", F.lit(0), lambda n, r: n + r["high"] - r["low"])
    return repeats.remove_repeats(docs, length).select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)), size, F.size("runs"),
        F.sha2("kept", 256)).collect()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60))
def test_suffix_array_and_prefixes(values):
    data = np.array(values, np.uint8)
    text = bytes(values)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    if len(text) > 1:
        shared = permuted_common_prefixes(data, order)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


@pytest.mark.parametrize("length", [40, 200])
def test_removed_bytes_match_definition(spark, length):
    rows = shared_passages(150)
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdef ", k=length))
    rows += [(2001, passage), (2002, "x" + passage[1:]), (2003, passage[:-1] + "y"),
             (2004, "start " + passage), (2005, passage + passage[:length // 2] + passage)]
    assert ordered(removed(documents(spark, rows), length)) == ordered(brute.repeats(rows, length))


def test_crowded_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 200)
    rows = shared_passages(100, seed=3)
    assert ordered(removed(documents(spark, rows), 40)) == ordered(brute.repeats(rows, 40))


def test_shared_passage_reaches_no_task_whole(spark, monkeypatch):
    most = 9000
    monkeypatch.setattr(repeats, "SHARD_BYTES", most)
    search = repeats._search_shards

    def watched(length):
        def run(batches):
            batches = list(batches)
            groups = Counter()
            for b in batches:
                for anchor, text in zip(b["anchor"].to_pylist(), b["bytes"].to_pylist()):
                    groups[anchor] += len(text)
            assert max(groups.values(), default=0) <= most
            yield from search(length)(iter(batches))
        return run

    monkeypatch.setattr(repeats, "_search_shards", watched)
    rng = random.Random(8)
    def text(size):
        return "".join(rng.choices("abcdefgh ", k=size))
    notice = text(230)
    rows = [(n, text(100) + notice + text(100)) for n in range(200)]
    assert ordered(removed(documents(spark, rows), 200)) == ordered(brute.repeats(rows, 200))


def test_searches_are_bounded():
    rng = random.Random(9)
    anchors = sorted(rng.choices(range(30), k=200))
    table = pa.table({"anchor": anchors, "bytes": [bytes(rng.randrange(90)) for _ in anchors]})
    parts = list(repeats.shards(table, 500))
    assert pa.concat_tables(parts) == table
    seen = set()
    for part in parts:
        own = set(part["anchor"].to_pylist())
        assert len(own) == 1 or sum(map(len, part["bytes"].to_pylist())) <= 500
        assert not own & seen
        seen |= own


def test_repeated_rows_are_repeats_of_each_other(spark):
    text = "".join(random.Random(5).choices("abcdefgh", k=300))
    rows = [(1, text), (1, text), (None, None), (None, "short")]
    assert ordered(removed(documents(spark, rows), 200)) == ordered(brute.repeats(rows, 200))


def test_cut_texts_keep_their_columns(spark):
    text = "".join(random.Random(6).choices("abcdefgh", k=250))
    docs = documents(spark, [(1, "before " + text), (2, text + " after"), (3, None), (4, "other")])
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "before ", 2: " after", 3: None, 4: "other"}
    assert repeats.without_repeats(documents(spark, [])).count() == 0
