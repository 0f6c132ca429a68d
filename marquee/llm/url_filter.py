"""URL rules looked up in Bloom filter cascades, in column expressions and without joins.

The keys a URL can match are its host and parent domains, each with the beginnings of its path.
A cascade knows a list of keys exactly for every key that occurs in the corpus: its first filter
holds the listed keys, the next one the other keys that the first lets pass, the third the listed
ones that the second lets pass, and so on until nothing passes wrongly. Its size follows the list
and the logarithm of the corpus, so it travels inside the query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import saved

# (host, beginning of the path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UNLISTED = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, sizes: list[int]) -> Column:
    """The host and each parent domain, joined to the first ``sizes`` characters of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[
        F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in sizes
    ]).cast("array<string>"), lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(
        starts, lambda s: F.concat(d, s))))


@dataclass(frozen=True)
class Level:
    """A Bloom filter: its 64-bit words, and how many of its bits each key sets."""

    number: int
    words: tuple[int, ...]
    hashes: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(n)),
                       F.lit(64 * len(self.words))) for n in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        out = F.lit(True)
        for place in self.places(key):
            word = F.get(words, F.shiftright(place, 6).cast("int"))
            out = out & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
        return out


def build_level(keys: DataFrame, number: int, count: int, wrong: float) -> Level:
    """A filter of the ``count`` keys in ``keys`` that lets a share ``wrong`` of others pass."""
    bits = max(64, math.ceil(count * -math.log(wrong) / math.log(2) ** 2))
    empty = Level(number, (0,) * math.ceil(bits / 64), max(1, round(-math.log2(wrong))))
    places = keys.select(F.explode(F.array(*empty.places(F.col("key")))).alias("place"))
    filled = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()
    words = list(empty.words)
    for row in filled:
        words[row.word] = row.bits
    return Level(number, tuple(words), empty.hashes)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed`` (both: key).

    The first filter lets about as many other keys pass as there are listed ones, which keeps
    the second as small as the first.
    """
    inside = saved(universe.join(listed, "key", "left_semi"), "inside")
    outside = universe.join(listed, "key", "left_anti")
    count, others = inside.count(), outside.count()
    levels: list[Level] = []
    wrong = min(0.5, max(count, 1) / max(others, 1))
    while count:
        levels.append(build_level(inside, len(levels), count, wrong))
        inside, outside = saved(outside.where(levels[-1].holds(F.col("key"))), "passing"), inside
        count, wrong = inside.count(), 0.5
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: it is if it stops after an odd number."""
    out = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        out = F.when(~level.holds(key), level.number % 2 == 1).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest fitting rule decides, of two
    equally long ones that with the longer host, and a key both allowed and blocked is blocked.
    URLs that no rule fits are allowed and have a null ``rule``. A URL that is null or has no
    ``://`` has an empty host and path. Repeated rows stay; rules with nulls are ignored.
    """
    whole = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("key"), F.char_length("path").alias("size"), "verdict")
    sizes = sorted(r["size"] for r in whole.select("size").distinct().collect())
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    keys = url_keys(F.col("host"), F.col("path"), sizes)
    universe = saved(parts.select(F.explode(keys).alias("key")).distinct(), "keys")
    block, allow = (
        build_cascade(whole.where(F.col("verdict") == v).select("key").distinct(), universe)
        for v in ("block", "allow"))
    fits = F.filter(keys, lambda k: in_cascade(k, block) | in_cascade(k, allow))
    # Keys come longest host first, and the first of the longest is taken.
    longest = F.aggregate(fits, F.lit(None).cast("string"), lambda a, k: F.when(
        a.isNull() | (F.char_length(k) > F.char_length(a)), k).otherwise(a))
    judged = parts.select("page_id", "host", "path", longest.alias("rule"))
    return judged.withColumn(
        "verdict", F.when(F.col("rule").isNull(), UNLISTED)
        .when(in_cascade(F.col("rule"), block), "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page of the folder ``root`` by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), rules)
