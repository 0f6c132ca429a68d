import random

import numpy as np
import pytest

from marquee.llm import simhash
from marquee.llm.components import connected_components
from tests.llm import brute
from tests.llm.texts import documents, ordered, shared_passages


def test_near_copies_match_definition(spark):
    rows = shared_passages(150)
    rows += [(1000 + n, t + " more") for n, (_, t) in enumerate(rows[20:60])]
    got = simhash.near_copies(documents(spark, rows)).collect()
    assert ordered(got) == ordered(brute.near_copies(rows))


def test_fingerprint_of_odd_texts():
    for _, text in shared_passages(40):
        assert simhash.fingerprint((text or "").encode()) == brute.fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_links_join_all_close_fingerprints(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that lists are compared in several blocks
    rng = random.Random(max_bits)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for mark in list(marks):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                mark ^= 1 << bit
            marks.add(mark)
    values = np.array(sorted(marks), np.uint64).view(np.int64).tolist()
    links = [(a, b) for a in values for b in values
             if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= max_bits]
    found = simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in values], "fp bigint"), max_bits).collect()
    assert all(((r.a ^ r.b) & 2**64 - 1).bit_count() for r in found)
    assert brute.components(values, [(r.a, r.b) for r in found]) == brute.components(values, links)


def test_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"),
                             (3, None), (4, "")])
    got = simhash.near_copies(docs).select("doc_id", "component_id").collect()
    assert ordered(got) == ordered([(1, 1), (1, 1), (2, 1), (None, 1), (3, 3), (4, 3)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert simhash.near_copies(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(200)] + [(1000, 1000 + n) for n in range(200)]
    links += [(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)]
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    table = spark.createDataFrame([*links, (5, 5), (None, 7)], "a bigint, b bigint")
    got = connected_components(table)
    assert {r.node: r.component for r in got.collect()} == brute.components(nodes, links)
