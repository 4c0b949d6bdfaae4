"""Drop lines that many documents share, from an index that can also forget documents.

The index holds, for every distinct line key, the exact number of documents with it, and
per shard of keys a cuckoo filter of those found in at least ``min_documents``. Adding or
removing documents changes the counts, and only keys that cross the threshold are inserted
into or deleted from the filters. Documents are cleaned by passing their lines through the
filters, which rules out nearly all, and confirming the rest in the counts.

A key is a line without white space at its ends and with A-Z lower-cased. Each row counts
as a document. Null texts are empty texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from floodecon.config import checkpoint, stored
from floodecon.llm.cuckoo import CuckooFilter
from floodecon.llm.streams import groups

SHARD_KEYS = 50_000  # shared lines that a new index plans for in one filter
SALTS = 16  # copies of a filter, so that one shard's lines spread over as many tasks

FILTERS = "shard int, filter array<binary>"


class LineIndex(NamedTuple):
    """``references``: key, documents. ``filters``: shard, filter. ``shards``: their number."""

    references: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int


@F.arrow_udf(ArrayType(BinaryType()))
def line_keys(text: pa.Array) -> pa.Array:
    """A 16-byte digest of each line's key, null for lines of white space."""
    out = []
    for value in text:
        keys = [line.strip().lower() for line in (value.as_py() or "").encode().split(b"\n")]
        out.append([hashlib.blake2b(key, digest_size=16).digest() if key else None for key in keys])
    return pa.array(out, pa.list_(pa.binary()))


def identity() -> Column:
    """A row's identity: equal for rows with the same id and text, never null."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b"))


def _key_pairs(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _revise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each shard's crossings (``step`` 1 or -1) to its filter (``step`` null)."""
    schema = pa.schema([("shard", pa.int32()), ("filter", pa.list_(pa.binary()))])
    for rows in groups(batches, "shard"):
        old = [f for f in rows["filter"].to_pylist() if f is not None]
        steps = rows["step"].to_numpy()
        table = CuckooFilter.load(old[0] if old else [])
        for step, change in ((-1, table.remove), (1, table.insert)):
            if (steps == step).any():
                change(_key_pairs(rows.filter(pa.array(steps == step))["key"]))
        yield pa.RecordBatch.from_pylist([{"shard": rows["shard"][0].as_py(), "filter": table.dump()}], schema)


def empty_index(spark, min_documents: int) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "key binary, documents long"), spark.createDataFrame([], FILTERS), 0, min_documents)


def revise(index: LineIndex, keyed: DataFrame, sign: int) -> LineIndex:
    """The index after adding (``sign`` 1) or removing (-1) documents with a ``keys`` column.

    Documents with equal ``group``, if there is such a column, count as one.
    """
    group = [name for name in keyed.columns if name == "group"]
    met = keyed.select(*group, F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    met = met.distinct() if group else met
    change = met.groupBy("key").agg((sign * F.count("*")).alias("change"))
    both = index.references.select("key", "documents", F.lit(0).cast("long").alias("change")).unionByName(
        change.select("key", F.lit(0).cast("long").alias("documents"), "change")
    )
    counts = stored(both.groupBy("key").agg(F.sum("documents").alias("before"), F.sum("change").alias("change")), "lines")
    now = F.col("before") + F.col("change")
    enough = [(n >= index.min_documents).cast("int") for n in (F.col("before"), now)]
    crossed = counts.select("key", (enough[1] - enough[0]).alias("step")).where("step != 0")
    shards = index.shards or 1 + crossed.count() // SHARD_KEYS
    rows = crossed.select(_shard(shards).alias("shard"), "step", "key", F.lit(None).cast("array<binary>").alias("filter"))
    rows = rows.unionByName(index.filters.select("shard", F.lit(0).alias("step"), F.lit(None).cast("binary").alias("key"), "filter"))
    filters = checkpoint(rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_revise, FILTERS))
    return LineIndex(counts.select("key", now.alias("documents")).where("documents > 0"), filters, shards, index.min_documents)


def add(index: LineIndex, documents: DataFrame) -> LineIndex:
    return revise(index, documents.select(line_keys("text").alias("keys")), 1)


def remove(index: LineIndex, documents: DataFrame) -> LineIndex:
    return revise(index, documents.select(line_keys("text").alias("keys")), -1)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that their shard's filter may hold; a filter's row precedes the lines of its place."""
    table, place = CuckooFilter(), None
    for batch in batches:
        places = batch["place"].to_numpy()
        edges = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1), len(places)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            rows = batch.slice(start, end - start)
            if not len(rows):
                continue
            if places[start] != place:
                place, table = places[start], CuckooFilter()
            if rows["filter"][0].is_valid:
                table, rows = CuckooFilter.load(rows["filter"][0].as_py()), rows.slice(1)
            if len(rows):
                yield rows.filter(pa.array(table.contains(_key_pairs(rows["key"])))).select(["row", "line", "key"])


def shared_lines(index: LineIndex, keyed: DataFrame) -> DataFrame:
    """(row, lines): positions of the shared lines of each row with any; needs ``row`` and ``keys``."""
    lines = keyed.select("row", F.posexplode("keys").alias("line", "key")).where("key is not null")
    salt = F.pmod(F.col("row.a"), F.lit(SALTS)).cast("int")
    asked = lines.select((_shard(index.shards) * SALTS + salt).alias("place"), F.lit(None).cast("array<binary>").alias("filter"), "row", "line", "key")
    copies = index.filters.select(
        F.explode(F.sequence(F.col("shard") * SALTS, F.col("shard") * SALTS + (SALTS - 1))).alias("place"),
        "filter",
        F.lit(None).cast(keyed.schema["row"].dataType).alias("row"),
        F.lit(None).cast("int").alias("line"),
        F.lit(None).cast("binary").alias("key"),
    )
    sorted_rows = asked.unionByName(copies).repartition("place").sortWithinPartitions("place", F.col("filter").isNull())
    likely = sorted_rows.mapInArrow(_probe, "row struct<a:bigint,b:bigint>, line int, key binary")
    shared = index.references.where(F.col("documents") >= index.min_documents).select("key")
    return likely.join(shared, "key").groupBy("row").agg(F.collect_set("line").alias("lines"))


def drop_shared_lines(
    documents: DataFrame, index: LineIndex | None = None, min_documents: int = 10, copies: DataFrame | None = None
) -> DataFrame:
    """``documents`` without lines that the index finds in ``min_documents`` or more of them.

    Without an index, one is built from the documents themselves. ``copies`` (doc_id,
    component_id) then names documents that are copies of another: each group of copies
    counts as one document, so copies alone do not make a line shared. Keeps all columns and
    rows, replaces ``text``, and adds ``n_lines`` and ``n_dropped``.
    """
    own = [] if copies is None else ["doc_id"]
    keyed = stored(documents.select(identity().alias("row"), line_keys("text").alias("keys"), *own), "line-keys")
    if index is None:
        counted = keyed
        if copies is not None:
            group = F.coalesce("component_id", "doc_id", "row.a").alias("group")
            counted = keyed.join(copies.dropDuplicates(["doc_id"]), "doc_id", "left").select(group, "keys")
        index = revise(empty_index(documents.sparkSession, min_documents), counted, 1)
    found = shared_lines(index, keyed.dropDuplicates(["row"])).select(F.col("row").alias("_row"), F.col("lines").alias("_drop"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drop")
    kept = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return (
        documents.withColumn("_row", identity())
        .join(found, "_row", "left")
        .withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumns(
            {
                "n_lines": F.size("_lines").cast("long"),
                "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long"),
                "text": F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
            }
        )
        .drop("_row", "_drop", "_lines")
    )
