"""Session settings, shared folders and size-checked broadcasts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for; a cluster sets these in its own defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest row count of a side that a join broadcasts after counting it.
BROADCAST_MAX_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their stage tables and checkpoints below it, so lineage can be cut
    without relying on one machine's disk.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/floodecon/{name}-{uuid.uuid4().hex[:12]}"


class _Made(threading.local):
    """Lists that record the temporary folders which this thread makes."""

    def __init__(self) -> None:
        self.lists: list[list[str]] = []


_made = _Made()


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def temporary_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder as :func:`run_dir` gives, removed when the session ends."""
    path = run_dir(spark, name)
    files, folder = _folder(spark, path)
    files.deleteOnExit(folder)
    for made in _made.lists:
        made.append(path)
    return path


@contextmanager
def temporary_folders() -> Iterator[list[str]]:
    """Lists the temporary folders made within the block, to be dropped before the session ends."""
    made: list[str] = []
    _made.lists.append(made)
    try:
        yield made
    finally:
        _made.lists = [other for other in _made.lists if other is not made]


def drop_folders(spark: SparkSession, made: list[str]) -> None:
    """Remove folders that :func:`temporary_folders` listed, and empty the list."""
    while made:
        files, folder = _folder(spark, made.pop())
        files.delete(folder, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as it ends, instead of when the driver collects garbage.

    For actions whose result is kept in the shared folder, so that nothing reads their
    shuffles again. Spark releases without the setting ignore it.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a temporary shared folder and read it back.

    Cuts lineage like a checkpoint, but keeps columns prunable and compressed.
    """
    path = temporary_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never an executor-local one)."""
    shared_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when counting it proves it small; else leave the join to shuffle.

    Meant for fixed lookup tables (shapes, editions, concordances). Tables that grow with
    the data are left to adaptive execution, which converts a join to a broadcast only
    after measuring the materialised side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def look_up(rows: DataFrame, lookup: DataFrame, keys: list[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of ``rows`` with a stored table that has one row for each of their ``keys``.

    Names take long to compare, so a small table is met by a hash of its keys. That is exact:
    the table has all keys that occur, and if two of them share a hash, keys are compared.
    """
    lookup = lookup.dropna(subset=keys)
    hashed = lookup.withColumn("_hash", F.xxhash64(*keys))
    size = hashed.agg(F.count("*").alias("n"), F.countDistinct("_hash").alias("hashes")).first()
    if size.hashes < size.n or size.n > max_rows:
        return rows.join(F.broadcast(lookup) if size.n <= max_rows else lookup, keys)
    return rows.dropna(subset=keys).withColumn("_hash", F.xxhash64(*keys)).join(F.broadcast(hashed.drop(*keys)), "_hash").drop("_hash")
