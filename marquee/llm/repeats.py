"""Removal of long passages that occur more than once, found with suffix arrays.

Every window of ``length`` bytes belongs to the smallest hash among its 32-byte grams, its
anchor. Equal windows have equal anchors, so

1. neighbouring windows with one anchor form a segment, known by its anchor, a hash of its bytes
   and its place;
2. segments whose anchor occurs once hold nothing repeated and end here;
3. one copy of each different remaining segment, weighted by its number of copies, goes to the
   shard of its anchor (unless all are alike), where a suffix array with its common prefixes
   shows which windows start in more than one place; where an anchor has too many different
   segments for one shard, their windows are counted one by one instead;
4. the repeated windows are laid back onto all copies and merged to runs per document.

Texts travel only in steps 3 (one copy of each repeated segment) and 4 (once).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.suffix_array import permuted_common_prefixes, suffix_array
from marquee.llm.workspace import group_bounds, whole_groups
from marquee.session import saved

LENGTH = 200
GRAM = 32
# A segment holds at most this many windows; longer stretches are cut.
SEGMENT_WINDOWS = 512
# Texts are hashed in blocks of about this many bytes, which stay in the processor's cache.
BLOCK_BYTES = 1 << 16
# Texts searched at once, in bytes; the search takes about seventy times as much memory. An anchor
# with more than this in different segments has its windows counted instead.
SHARD_BYTES = 4 << 20
# Never part of UTF-8 text, so no repeated passage runs across it.
SEPARATOR = 255
_BYTE_HASH = np.random.default_rng(20).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + \
    np.uint64(1)


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first window and number of windows of each segment of ``text``, and whether the
    anchor lies in it more than once, as it does if a window repeats within the segment."""
    if len(text) < length:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    each = _BYTE_HASH[np.frombuffer(text, np.uint8)]
    factor, step = 0x9E3779B97F4A7C15, 1
    while step < GRAM:
        moved = each[:-step] * np.uint64(factor)
        moved += each[step:]
        each, factor, step = moved, factor * factor % 2**64, 2 * step
    each ^= each >> np.uint64(32)
    each *= np.uint64(0xFF51AFD7ED558CCD)
    hashes, grams, step = each, length - GRAM + 1, 1
    while 2 * step <= grams:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        step *= 2
    if grams > step:
        hashes = np.minimum(hashes[: step - grams], hashes[grams - step:])
    bounds = group_bounds(hashes)
    starts, sizes = bounds[:-1], np.diff(bounds)
    # The first place of the anchor begins a window of the segment and the last place ends one.
    first = np.append(np.flatnonzero(each[: len(hashes)] == hashes), len(text))
    last = np.append(-1, np.flatnonzero(each[grams - 1:] == hashes) + grams - 1)
    inner = last[np.searchsorted(last, starts + sizes + grams - 1) - 1] > \
        first[np.searchsorted(first, starts)]
    return hashes[starts], starts, sizes, inner


def _pieces(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the stretches [start, end) begin anew if no piece may hold a cut or be too long."""
    begin = np.unique(np.concatenate([starts, cuts]))
    sizes = np.diff(np.append(begin, ends[-1]))
    pieces = -(-sizes // SEGMENT_WINDOWS)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(begin, pieces) + place * SEGMENT_WINDOWS


def block_segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Segments of several texts, hashed together: (text, anchor, content, start, windows,
    inner). Windows that reach into the next text are left out."""
    joined = b"".join(texts)
    anchor, start, windows, inner = segments(joined, length)
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes) - sizes
    stops = offsets + np.maximum(sizes - length + 1, 0)
    end = start[-1] + windows[-1]
    cuts = np.concatenate([offsets, stops])
    begin = _pieces(start, start + windows, cuts[cuts < end])
    source = np.searchsorted(start, begin, "right") - 1
    size = np.diff(np.append(begin, end))
    owner = np.searchsorted(offsets, begin, "right") - 1
    real = begin < stops[owner]
    begin, source, size, owner = begin[real], source[real], size[real], owner[real]
    digest = xxhash.xxh3_64_intdigest
    content = np.array([
        digest(joined[a:b]) for a, b in zip(begin.tolist(), (begin + size + (length - 1)).tolist())
    ], np.uint64)
    return owner, anchor[source], content, begin - offsets[owner], size, inner[source]


def _list_segments(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            bounds = np.append(group_bounds(np.cumsum(sizes) // BLOCK_BYTES), len(texts))
            parts = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                owner, anchor, content, start, windows, inner = block_segments(texts[a:b], length)
                if len(owner):
                    parts.append((anchor.view(np.int64), content.view(np.int64), docs[a:b][owner],
                                  start.astype(np.int32), windows.astype(np.int32), inner))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*parts)],
                    ["anchor", "content", "doc", "start", "windows", "inner"])
    return run


def repeated_windows(texts: list[bytes], weights: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text: the places at which a string of ``length`` bytes starts that also starts
    elsewhere, be it in another text or in a further copy (``weights``) of the same one."""
    sizes = np.array([len(t) + 1 for t in texts], np.int32)
    data = np.frombuffer(bytes([SEPARATOR]).join(texts) + bytes([SEPARATOR]), np.uint8)
    starts = np.cumsum(sizes, dtype=np.int32) - sizes
    order = suffix_array(data)
    run = np.cumsum(permuted_common_prefixes(data, order)[order] < length, dtype=np.int32)
    run -= run[0]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    copies = np.bincount(run, weights[owner[order]])
    repeated = np.zeros(len(data), bool)
    repeated[order] = (copies > 1)[run]
    found = np.flatnonzero(repeated)
    owner = owner[found]
    place = found - starts[owner]
    inside = place + length < sizes[owner]
    return np.split(place[inside], np.searchsorted(owner[inside], np.arange(1, len(texts))))


def shards(table: pa.Table, most: int) -> Iterator[pa.Table]:
    """Cut a table sorted by anchor between anchors, so that no part has over ``most`` bytes of
    texts unless a single anchor has."""
    bounds = group_bounds(table["anchor"].to_numpy())
    ends = np.append(0, np.cumsum(pc.binary_length(table["bytes"]).to_numpy()))[bounds]
    start = 0
    while start < len(bounds) - 1:
        stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
        stop = max(stop, start + 1)
        yield table.slice(bounds[start], bounds[stop] - bounds[start])
        start = stop


def _search_shards(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "low", "high"]
        for table in (s for t in whole_groups(batches, "anchor") for s in shards(t, SHARD_BYTES)):
            found = repeated_windows(table["bytes"].to_pylist(), table["copies"].to_numpy(),
                                     length)
            rows, low, high = [], [], []
            for row, places in enumerate(found):
                if len(places):
                    cut = np.flatnonzero(np.diff(places) > length) + 1
                    low.append(places[np.append(0, cut)])
                    high.append(places[np.append(cut, len(places)) - 1] + length)
                    rows.append(np.full(len(cut) + 1, row))
            if rows:
                rows = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table["anchor"].to_numpy()[rows]),
                     pa.array(table["content"].to_numpy()[rows]),
                     pa.array(np.concatenate(low).astype(np.int32)),
                     pa.array(np.concatenate(high).astype(np.int32))], names)
    return run


def counted_windows(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, low, high) of each window of ``texts`` that occurs more than once.

    Equal windows are summed up before they meet, so a passage that many segments share reaches
    no task as a whole. Two hashes stand for a window's bytes.
    """
    window = F.substring("bytes", F.col("low") + 1, F.lit(length))
    listed = saved(
        texts.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))).select(
            "anchor", "content", "copies", "low", F.xxhash64(window).alias("mark"),
            F.xxhash64(F.lit(1), window).alias("check")), "windows")
    often = listed.groupBy("mark", "check").agg(F.sum("copies").alias("places")).where(
        "places > 1").select("mark", "check")
    return listed.join(often, ["mark", "check"]).select(
        "anchor", "content", "low", (F.col("low") + length).alias("high"))


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, runs) for documents with repeated passages, from ``docs`` (doc bigint, bytes binary).

    ``doc`` must name the text, so that equal values mean equal texts. ``runs`` holds the merged
    stretches [low, high) of bytes that lie in a repeated string of ``length`` bytes.
    """
    listed = saved(
        docs.mapInArrow(_list_segments(length),
                        "anchor bigint, content bigint, doc bigint, start int, windows int, "
                        "inner boolean"),
        "segments",
    )
    often = listed.groupBy("anchor").agg(
        F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("places")
    ).where("places > 1").select("anchor")
    live = saved(listed.join(often, "anchor"), "live")
    single = live.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("at"))
    variants = single.groupBy("anchor").agg(
        F.count("*").alias("variants"),
        F.sum(F.col("at.windows") + length).cast("bigint").alias("size"))
    single = saved(single.join(variants, "anchor").select(
        "anchor", "content", "copies", "at.*", "variants", "size"), "single")
    # Copies of a segment without variants need no search: all their windows are repeated.
    plain = (F.col("variants") == 1) & (F.col("copies") > 1)
    whole = single.where(plain).select("anchor", "content", F.lit(0).alias("low"),
                                       (F.col("windows") + (length - 1)).alias("high"))
    crowded = F.col("size") > SHARD_BYTES
    # A text that comes in several rows is sent as often, which changes nothing: all its windows
    # are repeated anyway.
    texts = single.where(~plain).join(docs, "doc").select(
        "anchor", "content", "copies", "windows", crowded.alias("crowded"),
        F.substring("bytes", F.col("start") + 1, F.col("windows") + (length - 1)).alias("bytes"))
    covered = texts.where("not crowded").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_search_shards(length),
                             "anchor bigint, content bigint, low int, high int")
    if not single.where(crowded).isEmpty():
        covered = covered.unionByName(counted_windows(texts.where("crowded"), length))
    placed = live.join(covered.unionByName(whole), ["anchor", "content"]).select(
        "doc", (F.col("start") + F.col("low")).alias("low"),
        (F.col("start") + F.col("high")).alias("high"))
    grown = F.aggregate(
        F.array_sort(F.collect_set(F.struct("low", "high"))),
        F.expr("cast(array() as array<struct<low: int, high: int>>)"),
        lambda runs, s: F.when(
            (F.size(runs) > 0) & (s["low"] <= F.element_at(runs, -1)["high"]),
            F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(F.struct(
                F.element_at(runs, -1)["low"].alias("low"),
                F.greatest(F.element_at(runs, -1)["high"], s["high"]).alias("high")))),
        ).otherwise(F.concat(runs, F.array(s))),
    )
    return placed.groupBy("doc").agg(grown.alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, runs, kept) for every row of ``docs`` (doc_id, text, any other columns).

    ``row`` is the row as it came, ``runs`` its removed stretches of bytes [low, high) and
    ``kept`` its other bytes joined. A byte goes if it lies in a string of ``length`` bytes that
    starts at another place too, in this row's text or any other; overlaps count and all strings
    are judged on the input. Repeated rows are repeats of each other. A null text counts as
    empty; texts under ``length`` bytes stay whole; an empty table gives an empty result.
    """
    doc = F.xxhash64(F.col("doc_id"), F.col("text")).alias("doc")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def whole(text: str) -> Column:
        return F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes")

    runs = repeated_runs(docs.select(doc, whole("text")), length)
    none = F.expr("cast(array() as array<struct<low: int, high: int>>)")
    cut = F.aggregate(
        "runs", F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at")),
        lambda a, r: F.struct(
            F.concat(a["kept"], F.substring(F.col("bytes"), a["at"] + 1, r["low"] - a["at"]))
            .alias("kept"), r["high"].alias("at")),
        lambda a: F.concat(a["kept"], F.substring(F.col("bytes"), a["at"] + 1,
                                                  F.octet_length("bytes"))),
    )
    # The text travels within its row and is taken from there afterwards.
    found = docs.select(row, doc).join(runs, "doc", "left").select(
        "row", F.coalesce("runs", none).alias("runs"), whole("row.text"))
    return found.select("row", "runs", F.when(F.size("runs") == 0, F.col("bytes")).otherwise(cut).alias("kept"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    A cut can fall inside a character; what is left of it becomes the replacement character.
    """
    cut = remove_repeats(docs, length)
    text = F.when(F.size("runs") == 0, F.col("row.text")).otherwise(
        F.expr("make_valid_utf8(cast(kept as string))"))
    return cut.select(*[
        text.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns
    ])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages cost each document of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["high"] - r["low"])
    return remove_repeats(docs).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"), F.size("runs").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
