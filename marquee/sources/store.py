"""Committed Parquet tables: snapshots and appended parts, visible only once committed.

Jobs that merge, upsert or resume need a table whose new state appears all at once and whose
last committed step can be read back after a crash. Plain Parquet folders on a shared file
system give that with one rule: every write goes to new folders named for the commit,
``data/commit=c{seq}-{id}/`` and then ``meta/commit=c{seq}-{id}/``; a commit exists once its
``meta`` (one row) is readable. Spark's output committer publishes files only when a write
succeeded, so a folder left by a crash has no readable ``meta`` and is ignored. Nothing is ever
overwritten or deleted. The live commits are read in one scan with ``data/`` as the base path,
so partition columns inside a commit (e.g. a date) still prune.

* a ``snapshot`` commit replaces the table's rows;
* an ``append`` commit adds rows to the last snapshot and the appends after it. It can take the
  place of earlier appends whose rows it gathers (``fold_recent``).

Each commit carries string properties (for example a batch id or a high-water mark), which
is how jobs record progress. One job at a time writes a given table. The schema is one of them:
a commit without rows may have no file that tells it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_META_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("props", T.MapType(T.StringType(), T.StringType()), True),
])


_SCHEMA_KEY = "schema"
# On an append that gathers others: their folders, and how many times its rows were gathered.
_GATHERED_KEY, _LEVEL_KEY = "gathers", "level"


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    folder: str
    props: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.props[_SCHEMA_KEY]))


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _dir(table_dir: str) -> str:
    return table_dir.rstrip("/")


def commits(spark: SparkSession, table_dir: str) -> list[Commit]:
    """All commits of the table in order; one small row each."""
    try:
        meta = spark.read.schema(_META_SCHEMA).parquet(f"{_dir(table_dir)}/meta/commit=*")
        rows = meta.orderBy("seq").collect()
    except AnalysisException as error:
        if _missing(error):
            return []
        raise
    return [Commit(r.seq, r.kind, r.folder, dict(r.props or {})) for r in rows]


def last_commit(spark: SparkSession, table_dir: str) -> Commit | None:
    found = commits(spark, table_dir)
    return found[-1] if found else None


def live_commits(
    spark: SparkSession, table_dir: str, found: list[Commit] | None = None
) -> list[Commit]:
    """The last snapshot and every append after it (appends alone if there is no snapshot),
    without those that a later append has gathered.

    ``found`` is the table's commit list when the caller has just read it.
    """
    found = commits(spark, table_dir) if found is None else found
    start = max((i for i, c in enumerate(found) if c.kind == "snapshot"), default=0)
    gathered = {f for c in found[start:] for f in c.props.get(_GATHERED_KEY, "").split(",")}
    return [c for c in found[start:] if c.folder not in gathered]


def read_table(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType | None = None,
    found: list[Commit] | None = None,
) -> DataFrame | None:
    """The committed rows, or None for a table with no commit yet."""
    live = live_commits(spark, table_dir, found)
    if not live:
        return None
    reader = spark.read.schema(schema or live[-1].schema)
    reader = reader.option("basePath", f"{_dir(table_dir)}/data")
    return reader.parquet(*[_data_path(table_dir, c) for c in live]).drop("commit")


def touched_values(df: DataFrame, column: str) -> list:
    """The distinct values of a day column in a batch, for ``read_partitions``.

    Only for partition columns of bounded range (a calendar day: at most one value per day).
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def read_partitions(
    spark: SparkSession,
    table_dir: str,
    column: str,
    values,
    found: list[Commit] | None = None,
) -> DataFrame | None:
    """The committed rows whose partition ``column`` is one of ``values``; None if none exist.

    Only the folders of those values inside the live commits are listed (one glob over the
    commit folders and the values), so the cost of the read follows the values asked for,
    not the number of partitions the table has accumulated.
    """
    live = live_commits(spark, table_dir, found)
    wanted = sorted({str(v) for v in values if v is not None})
    if not live or not wanted:
        return None
    folders = ",".join(c.folder for c in live)
    path = f"{_dir(table_dir)}/data/commit={{{folders}}}/{column}={{{','.join(wanted)}}}"
    try:
        rows = spark.read.schema(live[-1].schema).option(
            "basePath", f"{_dir(table_dir)}/data").parquet(path)
    except AnalysisException as error:
        if _missing(error):  # no live commit holds any of the values
            return None
        raise
    return rows.drop("commit")


def _data_path(table_dir: str, c: Commit) -> str:
    return f"{_dir(table_dir)}/data/commit={c.folder}"


def read_commit(spark: SparkSession, table_dir: str, c: Commit) -> DataFrame:
    """The rows of one commit only."""
    return (
        spark.read.schema(c.schema).option("basePath", f"{_dir(table_dir)}/data")
        .parquet(_data_path(table_dir, c))
        .drop("commit")
    )


def commit(
    df: DataFrame,
    table_dir: str,
    kind: str = "snapshot",
    props: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    found: list[Commit] | None = None,
) -> Commit:
    """Write ``df`` as the next commit of the table and return it.

    ``found`` is the table's commit list when the caller has just read it (and is the only
    writer of the table, as every job here is).
    """
    if kind not in ("snapshot", "append"):
        raise ValueError(kind)
    spark = df.sparkSession
    found = commits(spark, table_dir) if found is None else found
    prev = found[-1] if found else None
    seq = (prev.seq + 1) if prev else 1
    folder = f"c{seq:010d}-{uuid.uuid4().hex[:12]}"
    done = Commit(seq, kind, folder, {**(props or {}), _SCHEMA_KEY: df.schema.json()})
    if partition_by:
        # One shuffle on the partition columns so each value is written by one task (one file
        # per value and commit, not one per task); adaptive execution still splits a value
        # whose rows are too many for one task and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_data_path(table_dir, done))
    spark.createDataFrame(
        [(done.seq, done.kind, done.folder, done.props)], _META_SCHEMA
    ).coalesce(1).write.mode("errorifexists").parquet(f"{_dir(table_dir)}/meta/commit={folder}")
    return done


def fold(
    spark: SparkSession,
    table_dir: str,
    partition_by: tuple[str, ...] = (),
    most: int = 1,
    found: list[Commit] | None = None,
) -> list[Commit]:
    """Gather the table's live commits into one snapshot once there are more than ``most``.

    Returns the table's commits. Rows and the last commit's properties stay as they are, so progress marks survive. Readers
    see the commits or the snapshot, never both.
    """
    found = commits(spark, table_dir) if found is None else found
    if len(live_commits(spark, table_dir, found)) > most:
        rows = read_table(spark, table_dir, found=found)
        done = commit(rows, table_dir, "snapshot", found[-1].props, partition_by, found)
        found = [*found, done]
    return found


def fold_recent(
    spark: SparkSession,
    table_dir: str,
    partition_by: tuple[str, ...] = (),
    most: int = 100,
    found: list[Commit] | None = None,
) -> list[Commit]:
    """Gather appends into larger ones whenever there are more than ``most`` of one size.

    Returns the table's commits. New appends are gathered among themselves, and what that gives
    once there are as many of those, so older rows are copied seldom: with n appends in all, each
    row about log(n) / log(most) times. Rows and the last commit's properties stay as they are.
    """
    found = commits(spark, table_dir) if found is None else found
    level = 0
    while True:
        own = [c for c in live_commits(spark, table_dir, found)
               if c.kind == "append" and int(c.props.get(_LEVEL_KEY, 0)) == level]
        if len(own) <= most:
            return found
        rows = spark.read.schema(own[-1].schema).option(
            "basePath", f"{_dir(table_dir)}/data").parquet(
            *[_data_path(table_dir, c) for c in own]).drop("commit")
        level += 1
        props = found[-1].props | {
            _GATHERED_KEY: ",".join(c.folder for c in own), _LEVEL_KEY: str(level)}
        found = [*found, commit(rows, table_dir, "append", props, partition_by, found)]


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def prop(c: Commit | None, key: str, default: str | None = None) -> str | None:
    return c.props.get(key, default) if c else default
