import numpy as np
import pytest

from marquee.llm import embedding_links
from tests.llm import brute
from tests.llm.texts import ordered


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "vec_id bigint, embedding array<double>, node int, size string")


def clustered(seed, groups, members, spread, size=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    return [(c + rng.normal(size=size) * spread).tolist() for c in centres for _ in range(members)]


def test_links_match_definition(spark):
    vectors = clustered(1, 40, 12, 0.2) + clustered(2, 3, 60, 0.15) + clustered(3, 200, 1, 0)
    vectors += vectors[:30] + [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16,
                               [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]]
    rows = list(enumerate(vectors, 1))
    got = embedding_links.near_duplicates(table(spark, rows)).collect()
    assert ordered(got) == ordered(brute.embedding_links(rows))


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 32)
    monkeypatch.setattr(embedding_links, "COUNT_BLOCK", 32)
    rows = list(enumerate(clustered(4, 2, 200, 0.12) + clustered(5, 100, 2, 0.3)))
    got = embedding_links.near_duplicates(table(spark, rows)).collect()
    assert ordered(got) == ordered(brute.embedding_links(rows))


def test_repeated_rows_and_empty_table(spark):
    got = embedding_links.near_duplicates(table(spark, [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (3, None)]))
    assert ordered(got.collect()) == [(3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True)]
    assert embedding_links.near_duplicates(table(spark, [])).count() == 0


def test_large_group_does_not_hide_lost_pairs(spark):
    rows = clustered(6, 1, 300, 0.05) + clustered(7, 40, 2, 0.05)
    vectors = spark.createDataFrame([(n, 16, v) for n, v in enumerate(rows)],
                                    "node bigint, size int, vector array<double>")
    found = spark.createDataFrame([(n, 0) for n in range(300)], "node bigint, component bigint")
    assert embedding_links._audit(vectors, found, len(rows), 0.95) < embedding_links.RECALL


def test_incomplete_graph_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "_audit", lambda *_: 0.5)
    monkeypatch.setattr(embedding_links, "ROUNDS", 2)
    with pytest.raises(RuntimeError, match="50.0%"):
        embedding_links.near_duplicates(table(spark, list(enumerate(clustered(8, 5, 2, 0.1)))))


def test_pairs_in_crowded_places_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 4)
    monkeypatch.setattr(embedding_links, "ROUNDS", 6)
    rows = list(enumerate(clustered(9, 150, 2, 0.05)))
    got = embedding_links.near_duplicates(table(spark, rows)).collect()
    assert ordered(got) == ordered(brute.embedding_links(rows))


def test_lists_full_of_links_grow(spark):
    near = [(1, n, 0.99, 8) for n in range(10, 20)] + [(2, n, 0.99 - n / 20, 8) for n in range(9)]
    graph = embedding_links.best_neighbours(
        spark.createDataFrame(near, "a bigint, b bigint, cosine double, most int"))
    assert ordered(embedding_links.list_lengths(graph, 0.95).collect()) == [(1, 16), (2, 8)]
