"""Documents made up for the tests: odd ones and random ones that share passages."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", "   \n\t ", "a", "ÀÉÎ ß İ K", "one two", "x" * 700, "ab " * 900,
             " nbsp em　wide", "\x00nul\x1funit \x7f", "日本語のテキスト🙂", "12 34 !!"]


def shared_passages(count: int, seed: int = 1) -> list[tuple[int, str | None]]:
    """(doc_id, text): odd texts, then word salads that share sentences and whole copies."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßж", k=rng.randint(1, 9))) for _ in range(400)]
    sentences = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(20)]
    texts: list[str | None] = list(ODD_TEXTS)
    while len(texts) < count:
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))
                 if rng.random() < 0.6 else rng.choice(sentences) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", ". ", "\n"]).join(parts))
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
    return list(enumerate(texts, 1))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as a table whose other columns have names that operators might use themselves."""
    wide = [(i, t, "en", 7, "k", 1.5) for i, t in rows]
    return spark.createDataFrame(
        wide, "doc_id bigint, text string, lang string, doc int, row string, count double")


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
