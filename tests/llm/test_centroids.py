import random

from marquee.llm import centroids
from tests.llm import brute
from tests.llm.texts import ordered

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, point int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "c", 1) for i, v in rows], SCHEMA)


def test_clusters_match_definition(spark):
    rng = random.Random(7)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(11)]
    # Sixteenths, which floats hold exactly.
    rows = [(n, [round(16 * (x + rng.gauss(0, 0.3))) / 16 for x in rng.choice(centres)])
            for n in range(300)]
    rows += [(400 + n, rows[5][1]) for n in range(40)]
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [None] + [1.0] * 63),
             (504, [float("nan")] * 64), (505, [float("-inf")] * 64), (506, [0.0] * 64),
             (507, [-0.0001] * 64)]
    got = centroids.cluster_vectors(vectors(spark, rows))
    assert ordered(got.collect()) == ordered(brute.clusters(rows))
    again = centroids.cluster_vectors(vectors(spark, rows[::-1]).repartition(5))
    assert ordered(again.collect()) == ordered(got.collect())


def test_few_repeated_and_missing_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0]), (2, [1e30, -1e30])]
    got = centroids.cluster_vectors(vectors(spark, rows), size=2).collect()
    assert ordered((r.vec_id, r.distance) for r in got) == ordered(
        [(1, 0), (1, 0), (None, 0), (2, 0)])
    none = centroids.cluster_vectors(vectors(spark, []))
    assert none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            "centroid"]
    assert none.count() == 0
