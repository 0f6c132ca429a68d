"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through its own links.

The graph starts from random half-space codes: vectors with one code are compared, a few times
over with other codes. Each refinement then compares the neighbours of every vector with each
other, since neighbours of neighbours tend to be neighbours. After each one, an audit compares a
fixed number of vectors with all others and tells which share of its links each has in the graph;
rounds and further codes go on until that share is high enough. Where a list is full of links it cannot show them all:
within each linked component every vector is finally compared with all others, which gives the
exact number of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, smallest_reachable
from marquee.llm.workspace import group_bounds, whole_groups
from marquee.session import saved

MIN_COSINE = 0.95
# Neighbours that a list holds at first; lists full of links grow.
NEIGHBOURS = 8
# Random codings made at a time, and vectors that share a code, about.
CODINGS = 8
SHARED = 64
# Larger groups are compared in blocks of so many vectors, every block with every other.
BLOCK = 256
COUNT_BLOCK = 1024
# Vectors that the audit compares with all others, the share of links it asks for, and how often
# the graph is refined at most.
AUDITED = 1024
RECALL = 0.98
ROUNDS = 30


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, in double precision, of a list column with lists of one length."""
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(codings: int, bits: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                rows = _matrix(part["vector"])
                for n in range(codings):
                    planes = np.random.default_rng([seed, n, size]).normal(size=(size, bits))
                    code = (rows @ planes > 0) @ (1 << np.arange(bits))
                    coding = (n + codings * seed) << 32 | int(size)
                    yield pa.RecordBatch.from_arrays(
                        [part["node"].combine_chunks(), pa.array(code.astype(np.int64)),
                         pa.array(np.full(len(rows), coding, np.int64))],
                        ["node", "code", "coding"])
    return run


def _compare(least: float):
    """Within each group: the best neighbours of every vector, and what joins its links."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            nodes, most = table["node"].to_numpy(), table["most"].to_numpy()
            bounds = group_bounds(table["place"].to_numpy())
            sides = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 2:
                    continue
                own, rows = nodes[a:b], _matrix(table["vector"].slice(a, b - a))
                cosine = rows @ rows.T
                np.fill_diagonal(cosine, -2.0)
                keep = np.minimum(most[a:b], len(own) - 1)
                longest = int(keep.max())
                best = np.argpartition(-cosine, longest - 1, axis=1)[:, :longest]
                near = np.take_along_axis(cosine, best, 1)
                order = np.argsort(-near, axis=1)
                best, near = (np.take_along_axis(x, order, 1) for x in (best, near))
                listed = np.arange(longest) < keep[:, None]
                sides.append((np.repeat(own, keep), own[best[listed]], near[listed],
                              np.repeat(most[a:b], keep), np.zeros(keep.sum(), bool)))
                left, right = np.nonzero(np.triu(cosine >= least))
                if len(left):
                    low = smallest_reachable(len(own), left, right)
                    moved = np.flatnonzero(low != np.arange(len(own)))
                    sides.append((own[moved], own[low[moved]], np.ones(len(moved)),
                                  most[a:b][moved], np.ones(len(moved), bool)))
            if sides:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*sides)],
                    ["a", "b", "cosine", "most", "joined"])
    return run


def _meet(places: DataFrame, vectors: DataFrame, lengths: DataFrame | None,
          least: float) -> DataFrame:
    """Compare all nodes that share a place (place, node). Crowded places are compared in blocks,
    every block with every other. ``lengths`` (node, most) names the longer neighbour lists."""
    crowd = places.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = places.join(crowd, "place").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).where(
        "blocks = 1 or own <> other").select("node", F.xxhash64(
            "place", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
    most = F.lit(NEIGHBOURS)
    if lengths is not None:
        paired, most = paired.join(lengths, "node", "left"), F.coalesce("most", most)
    return paired.withColumn("most", most).join(vectors, "node").select(
        "place", "node", "most", "vector").repartition("place").sortWithinPartitions(
        "place").mapInArrow(
        _compare(least), "a bigint, b bigint, cosine double, most int, joined boolean")


def _audit(vectors: DataFrame, parts: DataFrame, count: int, least: float) -> float:
    """Share of its links that an audited vector has in its own component, on average. Vectors
    with few links and with many are averaged apart, and the lower share counts."""
    placed = vectors.join(parts, "node", "left").select(
        "node", "size", "vector", F.coalesce("component", "node").alias("component"))
    some = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1_000_000)) < \
        1_000_000 * AUDITED / max(count, 1)
    sample = placed.where(some).limit(4 * AUDITED).toArrow()  # at most, and about AUDITED
    if not sample.num_rows:
        return 1.0
    groups = {size: (part["node"].to_numpy(), part["component"].to_numpy(),
                     _matrix(part["vector"])) for size in
              np.unique(sample["size"].to_numpy()).tolist()
              for part in [sample.filter(pa.array(sample["size"].to_numpy() == size))]}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in set(np.unique(sizes).tolist()) & set(groups):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                nodes, components, rows = groups[size]
                near = _matrix(part["vector"]) @ rows.T >= least
                near &= part["node"].to_numpy()[:, None] != nodes
                links = near.sum(0)
                near &= part["component"].to_numpy()[:, None] == components
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(links), pa.array(near.sum(0))],
                    ["node", "links", "found"])

    shares = placed.mapInArrow(run, "node bigint, links bigint, found bigint").groupBy(
        "node").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).where(
        "links > 0").groupBy((F.col("links") > NEIGHBOURS).alias("many")).agg(
        F.avg(F.col("found") / F.col("links")).alias("share")).collect()
    return min((r.share for r in shares), default=1.0)


def coding_steps(bits: int, least: float) -> int:
    """How many times ``CODINGS`` codes a pair at the threshold needs to share one of them with
    a chance of ``RECALL``. Pairs too rare for the audit to see rely on this."""
    shared = (1 - math.acos(least) / math.pi) ** bits
    # Below a chance of one in twenty, the audit has to ask for more.
    needed = math.log(1 - RECALL) / math.log1p(-min(max(shared, 0.05), 0.99))
    return math.ceil(needed / CODINGS)


def neighbour_components(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(node, component) of all vectors with links, from ``vectors`` (node, size, vector).

    Raises an error if the audit still misses links after ``ROUNDS`` refinements.
    """
    count = vectors.count()
    bits = min(40, max(1, round(math.log2(max(count, 2) / SHARED))))
    starts = coding_steps(bits, least)
    graph, joined, share = None, None, 0.0
    for step in range(starts + ROUNDS):
        if step < starts or (step - starts) % 3 == 2:
            coded = vectors.mapInArrow(_codes(CODINGS, bits, step),
                                       "node bigint, code bigint, coding bigint")
            places = coded.select("node", F.xxhash64("coding", "code").alias("place"))
        else:
            places = graph.select(F.col("a").alias("place"), F.col("b").alias("node")).union(
                graph.select(F.col("b"), F.col("a"))).union(
                graph.select(F.col("a"), F.col("a"))).distinct()
        lengths = None if graph is None else list_lengths(graph, least)
        met = saved(_meet(places, vectors, lengths, least), "met")
        links = met.where("joined").select("a", "b")
        joined = links if joined is None else joined.unionByName(links)
        near = met.where("not joined").select("a", "b", "cosine", "most")
        near = near if graph is None else near.unionByName(graph)
        graph = saved(best_neighbours(near), "graph")
        if step < starts:
            continue
        parts = connected_components(joined)
        share = _audit(vectors, parts, count, least)
        if share >= RECALL:
            return parts
    raise RuntimeError(f"the neighbour graph has only {share:.1%} of the audited links")


def best_neighbours(near: DataFrame) -> DataFrame:
    """The closest different neighbours of every node, as many as its list holds (``most``)."""
    own = Window.partitionBy("a")
    return near.groupBy("a", "b").agg(
        F.max("cosine").alias("cosine"), F.max("most").alias("most")).withColumn(
        "n", F.row_number().over(own.orderBy(F.desc("cosine"), "b"))).withColumn(
        "most", F.max("most").over(own)).where(F.col("n") <= F.col("most")).drop("n")


def list_lengths(graph: DataFrame, least: float) -> DataFrame:
    """(node, most): how many neighbours each node lists next, twice as many if the list is full
    of links, as more may be left out."""
    full = (F.count("*") >= F.max("most")) & (F.min("cosine") >= least)
    return graph.groupBy(F.col("a").alias("node")).agg(
        (F.max("most") * F.when(full, 2).otherwise(1)).alias("most"))


def _count_links(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            nodes, blocks = table["node"].to_numpy(), table["own"].to_numpy()
            copies = table["copies"].to_numpy().astype(np.float64)
            bounds = group_bounds(table["place"].to_numpy())
            links = np.zeros(len(nodes), np.int64)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows, own = _matrix(table["vector"].slice(a, b - a)), blocks[a:b]
                near = rows @ rows.T >= least
                np.fill_diagonal(near, False)
                if own.min() != own.max():  # two blocks: each is counted by itself elsewhere
                    near &= own[:, None] != own[None, :]
                links[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)],
                                             ["node", "links"])
    return run


def link_counts(vectors: DataFrame, parts: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(node, links): how many vectors each one in a component is linked with, copies of other
    nodes counted singly. Components are compared in blocks, every block with every other."""
    sizes = parts.groupBy("component").agg(F.ceil(F.count("*") / COUNT_BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = parts.join(sizes, "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "node", "own", F.xxhash64("component", F.least("own", "other"),
                                  F.greatest("own", "other")).alias("place"))
    counted = paired.join(vectors, "node").select("place", "node", "own", "copies", "vector")
    return counted.repartition("place").sortWithinPartitions("place").mapInArrow(
        _count_links(least), "node bigint, links bigint").groupBy("node").agg(
        F.sum("links").alias("links"))


def near_duplicates(embeddings: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``least``; ``n_links`` counts the others
    that a vector is linked with, ``component_id`` is the smallest vec_id that links lead to and
    ``kept`` tells whether that is the vector itself. Null, empty and zero vectors and those with
    null or non-finite parts have no links; vectors of different lengths are never linked.
    Repeated rows are vectors of their own, linked like other copies. An empty table gives none.
    """
    sound = F.coalesce(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(
            (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", sound.alias("sound"))
    node = F.xxhash64("embedding")
    vectors = saved(
        rows.where("sound").groupBy(node.alias("node")).agg(
            F.first("embedding").alias("vector"), F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id")).withColumn("size", F.size("vector")), "vectors")
    parts = saved(neighbour_components(vectors, least), "parts")
    placed = vectors.select("node", "copies", "first_id").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = placed.join(names, "component").join(link_counts(vectors, parts, least), "node",
                                                 "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id")
    return rows.select("vec_id", F.when(F.col("sound"), node).alias("node")).join(
        known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False))
        .alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings of the folder ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
