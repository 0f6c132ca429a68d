"""A manifest of hashes over a dataset, from which single documents can be checked.

Every source has a tree: its documents' hashes, in the order of their ids, are the leaves, and
each run of ``RUN`` neighbours becomes one node of the next level, until one is left. A last tree
joins the sources. Only every second level is stored. To prove a document, the level between is
computed again from the stored nodes below it, one block of ``RUN * RUN`` nodes at a time; the
document's siblings are taken from it, and it is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import global_position
from marquee.session import saved

RUN = 16
BLOCK = RUN * RUN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One step of a proof: the hashes left and right of the node on the way up.
STEPS = "array<struct<left: string, right: string>>"
# The tree of the sources is kept apart from theirs, which all begin with a plus or are empty.
TOP = "top"


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: list[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and itself; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts])


def _parents(nodes: Column) -> Column:
    """The hash of every run of ``nodes``, in order."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")),
        lambda n: digest(F.array_join(F.slice(nodes, n * RUN + 1, RUN), "")))


def _step(nodes: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` within its run."""
    within = place % RUN
    return F.struct(
        F.array_join(F.slice(nodes, place - within + 1, within), "").alias("left"),
        F.array_join(F.slice(nodes, place + 2, RUN - 1 - within), "").alias("right"))


def _blocks(level: DataFrame, *carried: str) -> DataFrame:
    """One row for every block of a stored level: tree, position, size, nodes, between.

    ``nodes`` has the block's hashes in order with the ``carried`` columns, and ``between`` the
    level that is not stored; ``position`` is that of the block's own node two levels up.
    """
    rows = level.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("position")).agg(
        F.array_sort(F.collect_list(F.struct(
            (F.col("position") % BLOCK).cast("int").alias("place"), "node",
            *[c for c in carried if c != "node"]))).alias("nodes"))
    return rows.withColumn("between", _parents(F.col("nodes.node")))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every second level of the trees over ``leaves`` (tree, position, size, node).

    ``size`` is the number of nodes that the tree has on the level. A tree that is down to one
    node stays at it, so the last level has one row per tree.
    """
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        between, size = F.col("between"), F.col("size")
        up = (
            F.when(size == 1, F.col("nodes")[0]["node"]).when(size <= RUN, between[0])
            .otherwise(digest(F.array_join(between, ""))))
        levels.append(saved(_blocks(levels[-1]).select(
            "tree", "position", F.ceil(size / BLOCK).alias("size"), up.alias("node")), "level"))
    return levels


def proofs(levels: list[DataFrame], above: DataFrame, *carried: str) -> DataFrame:
    """(tree, proof, carried columns, the columns of ``above``) for every leaf of ``levels``.

    ``above`` (tree, proof, ...) has the steps that follow each tree's last node. Level by level,
    from the top down, blocks take over the steps above them and hand them on with their own.
    """
    extra = [c for c in above.columns if c not in ("tree", "proof")]
    found = above.withColumn("position", F.lit(0).cast("bigint"))
    for level in reversed(levels[:-1]):
        last = level is levels[0]
        wanted = carried if last else ()

        def proof(node: Column) -> Column:
            none = F.expr(f"cast(array() as {STEPS})")
            own = F.when(F.col("size") > 1, F.array(_step(F.col("nodes.node"), node["place"])))
            up = F.when(F.col("size") > RUN, F.array(_step(
                F.col("between"), F.floor(node["place"] / RUN).cast("int"))))
            return F.concat(F.coalesce(own, none), F.coalesce(up, none), F.col("proof"))

        nodes = F.transform("nodes", lambda x: F.struct(
            proof(x).alias("proof"), (F.col("position") * BLOCK + x["place"]).alias("position"),
            *[x[c].alias(c) for c in wanted]))
        found = _blocks(level, *wanted).join(found, ["tree", "position"]).select(
            "tree", *extra, F.explode(nodes).alias("n")).select("tree", *extra, "n.*")
        if not last:
            found = saved(found, "proofs")
    if len(levels) == 1:
        found = found.join(levels[0].select("tree", *carried), "tree")
    return found.drop("position")


def folded(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda node, s: digest(s["left"], node, s["right"]))


@dataclass
class Manifest:
    """Stored levels of the trees of all sources, and of the tree that joins them."""

    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build_manifest(docs: DataFrame, *carried: Column) -> Manifest:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    Leaves may hold ``carried`` columns of their rows besides. Documents without a source have a
    tree of their own, the first one. Rows of one source and doc_id are in the order of their
    hashes, and repeated rows are leaves of their own. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit(""))
    hashed = saved(docs.select(
        tree.alias("tree"), "doc_id", leaf([F.col(c) for c in FIELDS]).alias("node"), *carried),
        "leaves")
    placed = saved(global_position(
        hashed, [F.col("tree"), F.col("doc_id"), F.col("node")], "place"), "placed")
    # One row per source.
    sizes = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = stored_levels(placed.join(sizes, "tree").withColumn(
        "position", F.col("place") - F.col("first")).drop("place", "first"))
    ends = saved(sources[-1].select("tree", "node"), "subroots")
    count = ends.count()
    if not count:
        return Manifest(sources, [], None)
    top = stored_levels(global_position(ends, [F.col("tree")], "position").select(
        F.lit(TOP).alias("tree"), "position", F.lit(count).cast("bigint").alias("size"), "node",
        F.col("tree").alias("source_tree")))
    return Manifest(sources, top, top[-1].first().node)


def verify_copies(docs: DataFrame, copy: str = "copy") -> DataFrame:
    """Check a copy of every document's text against the manifest of the dataset.

    ``docs`` has the registered rows (doc_id, source, lang, n_chars, text) and in the column
    ``copy`` the text as it is found now. Returns (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified): the registered hashes, that of the proof's siblings from the leaf up,
    the root that the copy leads to, and whether it is the registered one. Nulls differ from
    empty texts. Repeated rows are checked one by one; an empty table gives an empty result; other
    columns are ignored.
    """
    found = leaf([F.col(copy if c == "text" else c) for c in FIELDS])
    manifest = build_manifest(docs, found.alias("found"))
    if manifest.root is None:
        return manifest.sources[0].select("doc_id", *[
            F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256",
                                         "folded_root")], F.lit(False).alias("verified"))
    start = docs.sparkSession.createDataFrame([(TOP, [])], f"tree string, proof {STEPS}")
    above = saved(proofs(manifest.top, start, "source_tree", "node").select(
        F.col("source_tree").alias("tree"), "proof", F.col("node").alias("subroot")), "above")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs(manifest.sources, above, "doc_id", "node", "found").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        digest(siblings).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
