"""Passages of benchmark items inside documents, found by winnowed word fingerprints.

Everything here is column expressions and joins. A text is cut into words; of the hashes of all
k-word grams, the smallest in every window of w grams is kept. Two texts that share a run of
k + w - 1 words keep the same hash from it, so joining the kept hashes of documents with the
hashes of benchmark items finds every such run. Each meeting is then extended: the item is laid
over the document at that offset and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import saved

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated if hit words make up at least one in this many.
WORDS_PER_HIT = 20
# ASCII characters other than digits and lower-case letters part words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The low bits of a fingerprint hold the gram's place, the others its hash.
PLACE_BITS = 28


def words(text: Column) -> Column:
    """Lower-cased words of a text; only A-Z change case. Null has none."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), NO_WORD), "")


def gram_hashes(tokens: Column, gram: int) -> Column:
    """Hash and place of each ``gram``-word gram, packed into one number each."""
    last = F.size(tokens) - gram
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.shiftleft(F.xxhash64(F.slice(tokens, i + 1, F.lit(gram))), PLACE_BITS)
        .bitwiseOR(i.cast("bigint")),
    )).otherwise(F.array().cast("array<bigint>"))


def winnowed(hashes: Column, window: int) -> Column:
    """The smallest entry of every ``window`` neighbours, each once."""
    last = F.size(hashes) - window
    return F.when(last >= 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(0)) + 1),
        lambda i: F.array_min(F.slice(hashes, i, F.lit(window))),
    ))).otherwise(F.array().cast("array<bigint>"))


def _split(packed: Column) -> tuple[Column, Column]:
    """Hash and place of a packed fingerprint."""
    return (F.shiftright(packed, PLACE_BITS),
            packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))


def matching_runs(left: Column, right: Column, least: int) -> Column:
    """Stretches [low, high) in which two word arrays of one length agree, ``least`` or longer."""
    size = F.size(left)
    breaks = F.concat(
        F.array(F.lit(-1)),
        F.filter(F.sequence(F.lit(0), size - 1),
                 lambda i: ~F.get(left, i).eqNullSafe(F.get(right, i))),
        F.array(size),
    )
    spans = F.zip_with(F.slice(breaks, 1, F.size(breaks) - 1), F.slice(breaks, 2, F.size(breaks)),
                       lambda a, b: F.struct((a + 1).alias("low"), b.alias("high")))
    return F.filter(spans, lambda s: s["high"] - s["low"] >= least)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   gram: int = GRAM_WORDS) -> DataFrame:
    """(doc, item_id, low, high) for each stretch of words of ``docs`` (doc, text) that runs like
    one of ``items`` (item_id, text) for at least ``window`` words, or for the whole item if that
    has fewer words.
    """
    tests = saved(
        items.select(F.col("item_id"), words(F.col("text")).alias("item_words"))
        .where("size(item_words) > 0").distinct()
        .withColumn("item", F.xxhash64("item_id", "item_words"))  # ids can be null
        .withColumn("least", F.least(F.size("item_words"), F.lit(window))), "items")
    lengths = [r.least for r in tests.select("least").distinct().collect()]  # at most `window`
    tokens = docs.select("doc", words(F.col("text")).alias("tokens"))
    meetings = None
    for least in lengths:
        k = min(gram, least)
        of_items = tests.where(F.col("least") == least).select(
            "item", F.explode(gram_hashes(F.col("item_words"), k)).alias("packed"))
        mark, place = _split(F.col("packed"))
        of_items = of_items.select("item", mark.alias("mark"), place.alias("item_place"))
        kept = tokens.select("doc", gram_hashes(F.col("tokens"), k).alias("hashes")).select(
            "doc", F.explode(winnowed(F.col("hashes"), least - k + 1)).alias("packed"))
        kept = kept.select("doc", mark.alias("mark"), place.alias("place"))
        met = kept.join(of_items, "mark").select(
            "doc", "item", (F.col("place") - F.col("item_place")).alias("offset"))
        meetings = met if meetings is None else meetings.unionByName(met)
    if meetings is None:
        return docs.select("doc", F.lit(None).cast("bigint").alias("item_id"),
                           F.lit(0).alias("low"), F.lit(0).alias("high")).where("false")
    meetings = saved(meetings.distinct(), "meetings")
    # The item's words lie over the document's from `offset` on; what sticks out is cut off.
    skip = F.greatest(-F.col("offset"), F.lit(0))
    start = F.greatest(F.col("offset"), F.lit(0))
    size = F.least(F.size("item_words") - skip, F.size("tokens") - start)
    laid = (
        docs.join(meetings.select("doc").distinct(), "doc", "left_semi")
        .select("doc", words(F.col("text")).alias("tokens"))
        .join(meetings, "doc").join(tests, "item")
        .where(size >= F.col("least"))
        .select("doc", "item_id", "least", start.alias("start"),
                F.slice("tokens", start + 1, size).alias("here"),
                F.slice("item_words", skip + 1, size).alias("there"))
    )
    runs = F.explode(matching_runs(F.col("here"), F.col("there"), F.col("least")))
    return laid.select("doc", "item_id", "start", runs.alias("run")).select(
        "doc", "item_id", (F.col("start") + F.col("run.low")).alias("low"),
        (F.col("start") + F.col("run.high")).alias("high")).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(row, n_words, n_hit, item_ids, contaminated) for every row of ``docs``.

    ``docs`` holds doc_id, text and any other columns, and ``row`` is the row as it came.
    ``items`` holds item_id and text. A word is hit if it lies in a run of ``window`` words that
    an item has too; an item with fewer words must occur whole. ``item_ids`` lists the items that
    occur, sorted as strings. A document is contaminated if at least one word in
    ``WORDS_PER_HIT`` is hit. Null, empty and wordless texts are never contaminated and wordless
    items occur nowhere; repeated rows each get their own result; items without an id hit words
    but are not listed. With no items nothing is hit.
    """
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text",
        F.xxhash64(F.col("doc_id"), F.col("text")).alias("doc"))
    hits = saved(benchmark_hits(named.select("doc", "text"), items, window), "hits")
    found = hits.select(
        "doc", "item_id", F.explode(F.sequence("low", F.col("high") - 1)).alias("place")
    ).groupBy("doc").agg(
        F.count_distinct("place").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    n_words = F.size(words(F.col("text"))).cast("bigint")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return (
        named.select("row", "doc", n_words.alias("n_words")).join(found, "doc", "left")
        .select("row", "n_words", n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"))
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, as they came."""
    return contamination(docs, items).where("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return contamination(docs, items).select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
