"""Training shards in random order, by an external shuffle in two passes.

The first pass scatters the rows evenly over buckets that fit into memory, by seeded hashes. The
second one shuffles every bucket by itself and writes it. The buckets, one after the other, are a
random order of all rows; each shard is one stretch of it, so shards differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.workspace import group_bounds, whole_groups
from marquee.session import fresh_work_dir

SHARDS = 40
SEED = 12
# Rows of about this many bytes are shuffled in one go.
BUCKET_BYTES = 32 << 20
# What a row takes besides its text.
ROW_BYTES = 16


def row_size(text: str = "text") -> Column:
    """Bytes that a document takes in a shard."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def fisher_yates(count: int, seed: list[int]) -> np.ndarray:
    """A random order of ``count`` rows: from the back, each place swaps with one not after it."""
    order = np.arange(count)
    rng = np.random.default_rng(seed)
    picks = (rng.random(count) * np.arange(1, count + 1)).astype(np.int64).tolist()
    rows = order.tolist()
    for place in range(count - 1, 0, -1):
        pick = picks[place]
        rows[place], rows[pick] = rows[pick], rows[place]
    return np.array(rows, np.int64)


def _shuffle_buckets(starts, rows: int, shards: int, seed: int):
    """Shuffle each bucket and give its rows their shards and slots; ``starts`` tells how many
    rows earlier buckets hold."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            buckets = table["bucket"].to_numpy()
            bounds = group_bounds(buckets).tolist()
            for start, stop in zip(bounds[:-1], bounds[1:]):
                bucket = int(buckets[start])
                order = fisher_yates(stop - start, [seed, bucket])
                place = int(starts.value[bucket]) + np.arange(stop - start)
                shard = ((place + 1) * shards - 1) // rows
                mixed = table["row"].slice(start, stop - start).take(pa.array(order))
                yield from pa.table(
                    [pa.array(shard.astype(np.int32)), pa.array(place - shard * rows // shards),
                     mixed], ["shard", "slot", "row"]).combine_chunks().to_batches(2000)
    return run


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the rows of ``docs`` (with a column text) in random order to ``shards`` shards.

    Below ``path``, the folder ``shard=k`` holds rows (slot, row): ``row`` is the row as it came
    and ``slot`` its place in the shard, from 0 without gaps. The numbers of rows differ by one at
    most. The same rows and ``seed`` give the same shards, however the rows are laid out. Nulls
    and repeated rows are rows like any other; an empty table leaves no shard. Rows that are equal
    in all columns meet in one bucket.
    """
    spark = docs.sparkSession
    names = [F.col(f"`{c}`") for c in docs.columns]
    total = docs.agg(F.count("*").alias("rows"), F.sum(row_size()).alias("bytes")).first()
    if not total.rows:
        docs.select(F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"),
                    F.struct(*names).alias("row")).write.parquet(path)
        return
    buckets = -(-total.bytes // bucket_bytes)
    mark = F.xxhash64(F.lit(seed), *names)
    listed = docs.select(F.pmod(mark, F.lit(buckets)).cast("int").alias("bucket"),
                         mark.alias("mark"), F.struct(*names).alias("row"))
    # One number per bucket: a few bytes for every BUCKET_BYTES of the table.
    counts = listed.groupBy("bucket").count().toArrow()
    sizes = np.zeros(buckets, np.int64)
    sizes[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    starts = spark.sparkContext.broadcast(np.cumsum(sizes) - sizes)
    kind = listed.schema["row"].dataType.simpleString()
    mixed = (
        listed.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "mark")
        .select("bucket", "row").mapInArrow(
            _shuffle_buckets(starts, total.rows, shards, seed),
            f"shard int, slot bigint, row {kind}"))
    mixed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """(slot, row, shard) of all shards below ``path``."""
    return spark.read.parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document of the folder ``root`` lies after sharding, read from the shards."""
    path = fresh_work_dir(spark, "shards")
    write_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_shards(spark, path).select(
        "row.doc_id", row_size("row.text").alias("size"),
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
