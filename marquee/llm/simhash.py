"""Near-copies of documents by SimHash fingerprints and a positional byte index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, smallest_reachable
from marquee.llm.workspace import group_bounds, whole_groups
from marquee.session import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints that share an index entry are compared in blocks of this many.
BLOCK = 2048


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if more than half of the shingles set it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    if len(tokens) <= words:
        starts, ends = [0], [len(line)]
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        stops = np.cumsum(lengths + 1) - 1
        starts = (stops - lengths)[: 1 - words or None].tolist()
        ends = stops[words - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 65536):
        hashes = np.array(
            [digest(line[s:e], HASH_SEED)
             for s, e in zip(starts[k:k + 65536], ends[k:k + 65536])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; fp holds the fingerprint's 64 bits as bigint."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or b"", words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))],
                ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fp bigint")


def close_pairs(marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs in ``marks`` (uint64) that differ in at most ``max_bits`` bits.

    Each differing bit spoils at most one of the eight bytes, so a pair qualifies only with at
    least 8 - max_bits bytes equal in their places; only those pairs have their bits counted.
    """
    lefts, rights = [], []
    for k in range(0, len(marks), 256):
        differ = marks[k:k + 256, None] ^ marks[None, k:]
        equal_bytes = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(-1, np.uint8)
        i, j = np.nonzero(equal_bytes >= 8 - max_bits)
        near = (i < j) & (np.bitwise_count(differ[i, j]) <= max_bits)
        lefts.append(i[near] + k)
        rights.append(j[near] + k)
    return np.concatenate(lefts), np.concatenate(rights)


def index_entries(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte places such that any 8 - max_bits equal bytes cover at least one set.

    With the places cut into two halves, one half holds at least half of the equal bytes,
    rounded up; all sets of that size within a half are taken.
    """
    size = (8 - max_bits + 1) // 2
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, size)]


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits of each other.

    ``marks`` has one row per distinct ``fp``. An inverted index lists fingerprints under the
    values of a few of their bytes and the places of those bytes; whoever can reach the needed
    number of equal bytes meets in some list. A list is compared in blocks, every block with
    every other, so a long list spreads over many tasks. A block pair returns a spanning set of
    its links instead of all of them, which leaves the same components.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    entries = index_entries(max_bits)
    keys = F.array(*[
        F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(
            F.lit(int(np.array(sum(255 << 8 * p for p in places), np.uint64).view(np.int64)))))
        for n, places in enumerate(entries)
    ])
    listed = marks.select("fp", F.explode(keys).alias("key"))
    shared = listed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    paired = (
        listed.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                .alias("meeting"))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            fps = table["fp"].to_numpy()
            bounds = group_bounds(table["meeting"].to_numpy())
            a, b = [], []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                part = fps[start:stop]
                i, j = close_pairs(part.view(np.uint64), max_bits)
                if len(i):
                    low = smallest_reachable(len(part), i, j)
                    moved = np.flatnonzero(low != np.arange(len(part)))
                    a.append(part[moved])
                    b.append(part[low[moved]])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return paired.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        run, "a bigint, b bigint")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows are returned as often as they
    come. A null doc_id is returned as null and never names a component unless no document of
    the component has an id. An empty table gives an empty result; other columns are ignored.
    """
    marked = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    parts = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    placed = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("part"))
    named = placed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    names = placed.join(named, "part").select("fp", "component_id")
    return marked.join(names, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-copies: the smallest doc_id of every group stays, once.

    Rows without a doc_id cannot be told apart and all stay.
    """
    kept = near_copies(docs.where("doc_id is not null"), words, max_bits).where(
        "doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        docs.columns).unionByName(docs.where("doc_id is null"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents of the folder ``root``."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
