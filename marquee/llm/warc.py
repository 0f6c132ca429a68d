"""Web archives in WARC format: writing, reading back, and one ordered index of all captures.

Records are text, so Spark's text writer makes the archive files: it ends each record with the
blank lines that the format asks for. Every record names its archive right after its first line;
that pair of lines cannot occur in a payload and parts the records when files are read. Each
file gives a run of index entries sorted by URL key and time; range by range, the runs are merged
with a tree of losers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.url_filter import url_host, url_path
from marquee.llm.workspace import group_bounds
from marquee.session import fresh_work_dir, saved

# Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
# Records in one archive file, and index entries that one task orders, about.
FILE_RECORDS = 50_000
RANGE_ENTRIES = 200_000
LINE, BLANK = "\r\n", "\r\n\r\n"


def _start(archive: str) -> str:
    return f"WARC/1.1{LINE}WARC-Warcinfo-ID: <urn:uuid:{archive}>{LINE}"


def write_archive(pages: DataFrame, path: str, archive: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html, captured_at) below ``path``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, that with the largest page_id keeps
    its payload and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
        "captured_at", payload.alias("payload"), F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"))
    first = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    kept = F.when(revisit, "").otherwise(F.col("payload"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")),
                        F.lit(LINE))

    record = F.concat(
        F.lit(_start(archive)),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<urn:marquee:{archive}:"), "page_id",
                                          F.lit(">"))),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("X-Page", F.col("page_id")),
        F.when(revisit, header("X-Refers-To-Page", F.col("first_id"))).otherwise(""),
        header("Content-Length", F.octet_length(kept)),
        F.lit(LINE), kept)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).option(
        "maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """(file, url, captured_at, page_id, payload, ...) for each record below ``path``.

    ``payload_bytes`` and ``payload_digest`` are taken from the payload as it is read, null for
    revisits, which have none; ``written_digest`` is what the record says about the payload.
    """
    raw = spark.read.option("lineSep", _start(archive)).text(path).select(
        "value", F.col("_metadata.file_path").alias("file")).where("value <> ''")
    fields = raw.withColumn("head", F.substring_index("value", BLANK, 1)).withColumn(
        "h", F.str_to_map("head", F.lit(LINE), F.lit(": ")))
    size = F.col("h")["Content-Length"].cast("int")
    body = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, size)
    own = F.col("record_type") == "response"
    return fields.select(
        "file", F.col("h")["WARC-Target-URI"].alias("url"),
        F.try_to_timestamp(F.col("h")["WARC-Date"]).alias("captured_at"),
        F.expr("try_cast(h['X-Page'] as bigint)").alias("page_id"),
        F.col("h")["WARC-Type"].alias("record_type"),
        F.substring(F.col("h")["WARC-Payload-Digest"], 6, 40).alias("written_digest"),
        F.expr("try_cast(h['X-Refers-To-Page'] as bigint)").alias("refers_to"),
        body.alias("payload"),
    ).withColumns({
        "payload_bytes": F.when(own, F.octet_length("payload").cast("bigint")),
        "payload_digest": F.when(own, F.sha1("payload"))})


def with_revisited(records: DataFrame) -> DataFrame:
    """``records`` without payloads, revisits described by the response that they refer to.

    ``intact`` tells whether the payload read back is the one that was written; it is false for a
    revisit whose response is damaged or missing.
    """
    entries = records.drop("payload")
    stored = entries.where("record_type = 'response' and page_id is not null").groupBy(
        F.col("page_id").alias("refers_to"), "written_digest").agg(
        F.min(F.struct("payload_bytes", "payload_digest")).alias("stored"))
    seen = {c: F.coalesce(F.col(c), F.col("stored")[c]) for c in ("payload_bytes",
                                                                  "payload_digest")}
    return entries.join(stored, ["refers_to", "written_digest"], "left").withColumns(
        seen).withColumn("intact", F.coalesce(
            F.col("payload_digest") == F.col("written_digest"), F.lit(False))).drop(
        "stored", "written_digest")


def url_key(url: Column) -> Column:
    """The host's labels from the top domain down, then the path: ``org,example)/a``."""
    return F.concat(F.array_join(F.reverse(F.split(url_host(url), r"\.")), ","), F.lit(")"),
                    url_path(url))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All entries of sorted runs in order, by a tree of losers: each inner node remembers the
    run that lost there, so the next entry costs one comparison per level."""
    width = len(runs)
    if not width:
        return
    places = [0] * width

    def key(run: int) -> tuple:
        """Entries that are left come before ends of runs; equal ones come in order of runs."""
        left = places[run] < len(runs[run])
        return (0, runs[run][places[run]], run) if left else (1, (), run)

    losers = [-1] * width
    winner = -1
    for run in range(width):
        node, best = (run + width) // 2, run
        while node and losers[node] >= 0:
            if key(losers[node]) < key(best):
                losers[node], best = best, losers[node]
            node //= 2
        if node:
            losers[node] = best
        else:
            winner = best
    while places[winner] < len(runs[winner]):
        yield runs[winner][places[winner]]
        places[winner] += 1
        node = (winner + width) // 2
        while node:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def ordered_captures(records: DataFrame, count: int) -> DataFrame:
    """About ``count`` ``records``, ordered by URL key, time and page over all partitions."""
    entries = records.select(
        F.xxhash64("file").alias("run"), url_key(F.col("url")).alias("url_key"),
        *[c for c in records.columns if c != "file"])
    order = ["url_key", "captured_at", "page_id"]
    names = entries.columns[1:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        whole = pa.Table.from_batches(table)
        keys = [whole[c].fill_null(low).to_pylist() for c, low in zip(
            order, ("", pa.scalar(-2**62, pa.int64()).cast(whole["captured_at"].type), -2**63))]
        entries_ = list(zip(*keys, range(whole.num_rows)))
        bounds = group_bounds(whole["run"].to_numpy()).tolist()
        merged = merge_runs([entries_[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
        yield from whole.select(names).take([e[-1] for e in merged]).combine_chunks().to_batches()

    return (
        entries.repartitionByRange(count // RANGE_ENTRIES + 1, *order).sortWithinPartitions("run", *order)
        .mapInArrow(run, entries.drop("run").schema))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html, perhaps captured_at) and read the captures back.

    Returns one row per page in the order of URL key, capture time and page_id. ``payload_bytes``
    and ``payload_digest`` describe the whole payload as it is read back, also of revisits;
    ``refers_to`` is the page that a revisit refers to, and ``intact`` is false if the payload is
    not the one written. Pages without capture times count as captured one second apart, in
    the order of page_id. A null html is an empty payload, a null url an empty one; repeated rows
    are written as often; other columns are ignored; an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.timestamp_seconds(
            F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(2**32))))
    archive = str(uuid.uuid4())
    path = fresh_work_dir(spark, "archive")
    write_archive(pages, path, archive)
    # Archives are read once; what follows needs no payloads.
    records = saved(read_archive(spark, path, archive).drop("payload"), "captures")
    return ordered_captures(with_revisited(records), records.count())


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Capture history of all pages of the folder ``root``."""
    return archive_pages(spark.read.parquet(f"{root}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured_at")
