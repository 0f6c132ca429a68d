import random

from pyspark.sql import functions as F

from marquee.llm import merkle
from tests.llm import brute
from tests.llm.texts import ordered

SCHEMA = ("doc_id bigint, source string, lang string, n_chars int, text string, copy string, "
          "tree int, node string")


def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "n") for r in rows], SCHEMA)


def made_up(sizes: dict, seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10**6), sum(sizes.values())))
    return [(next(ids), source, rng.choice(["en", None]), rng.randrange(9), text,
             text if rng.random() < 0.7 else rng.choice([None, "", "other"]))
            for source, size in sizes.items() for _ in range(size)
            for text in [rng.choice([None, "", "ab", "Straße 🙂", "x" * 50])]]


def test_proofs_match_definition(spark):
    sizes = {None: 1, "": 2, "a": 16, "B": 17, "é": 255, "z": 256, "web": 257, "top": 600}
    rows = made_up(sizes) + [(1, f"s{n}", "en", 1, "t", "t") for n in range(20)]
    got = merkle.verify_copies(documents(spark, rows).repartition(6))
    assert ordered(got.collect()) == ordered(brute.verified_copies(rows))


def test_deep_tree(spark):
    rows = made_up({"a": 4200, "b": 3})
    got = merkle.verify_copies(documents(spark, rows))
    assert ordered(got.collect()) == ordered(brute.verified_copies(rows))


def test_single_repeated_and_missing_rows(spark):
    one = [(1, "a", "en", 1, "t", "t")]
    got = merkle.verify_copies(documents(spark, one)).first()
    assert got.leaf == got.subroot == got.root == got.folded_root and got.verified
    rows = one * 3 + [(None, None, None, None, None, None)] * 2
    got = merkle.verify_copies(documents(spark, rows))
    assert got.count() == 5 and got.where("verified").count() == 5
    assert merkle.verify_copies(documents(spark, [])).count() == 0


def test_only_every_second_level_is_stored(spark):
    docs = documents(spark, made_up({"a": 300})).withColumn("copy", F.col("text"))
    levels = merkle.build_manifest(docs).sources
    assert [level.count() for level in levels] == [300, 2, 1]
