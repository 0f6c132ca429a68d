import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontaminate
from tests.llm import brute
from tests.llm.texts import documents, ordered, shared_passages


def judged(docs, items, window=13):
    return decontaminate.contamination(docs, items, window).select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids"),
        F.sha2(F.array_join("item_ids", ","), 256), "contaminated").collect()


@pytest.mark.parametrize("window", [4, 13])
def test_hits_match_definition(spark, window):
    rng = random.Random(window)
    words = [f"w{n}" for n in range(30)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(25)]
    items = list(enumerate([*texts, texts[0], "w1 w2", "same same", None, "", " !? "], 10))
    docs = shared_passages(60)
    for n in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 50)))]
        item = rng.choice(texts).split()
        start = rng.randrange(len(item))
        parts += [", ".join(item[start:]).upper(), " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        docs.append((500 + n, " - ".join(parts)))
    docs += [(900, "same " * 100), (901, texts[3]), (901, texts[3])]
    got = judged(documents(spark, docs),
                 spark.createDataFrame(items, "item_id bigint, text string"), window)
    assert ordered(got) == ordered(brute.contamination(docs, items, window))


def test_clean_documents_stay_as_they_came(spark):
    item = " ".join(f"q{n}" for n in range(15))
    docs = documents(spark, [(1, item), (2, item + " word" * 400), (3, None), (4, "clean"), (4, "clean")])
    items = spark.createDataFrame([(1, item), (None, item), (2, None)], "item_id bigint, text string")
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]
    assert decontaminate.without_contaminated(docs, items.limit(0)).count() == 5
    assert decontaminate.without_contaminated(docs.limit(0), items).count() == 0


def test_items_without_an_id_are_found(spark):
    item = " ".join(f"q{n}" for n in range(15))
    docs = documents(spark, [(1, item), (2, "clean")])
    items = spark.createDataFrame([(None, item), (None, "other words"), (7, "more words")],
                                  "item_id bigint, text string")
    got = decontaminate.contamination(docs, items).select(
        "row.doc_id", "n_hit", "item_ids", "contaminated").collect()
    assert ordered(got) == ordered([(1, 15, [], True), (2, 0, [], False)])
    assert [r.doc_id for r in decontaminate.without_contaminated(docs, items).collect()] == [2]
