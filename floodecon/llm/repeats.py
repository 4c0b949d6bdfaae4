"""Remove passages that an earlier document holds, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id. To bring equal strings together, every string is filed under its anchor: of the
``ANCHOR``-byte strings within it, the one with the least hash. Neighbouring strings mostly
share an anchor and form one piece. Pieces go on only if another text has their anchor too,
each distinct one once with the least id of its documents. Tasks then sort the suffixes of
whole anchor groups; strings with ``length`` bytes in common adjoin, and the least id among
them is where the string occurs first. Copies of a whole text are settled by their digest.

An anchor found more than ``WIDE`` times can have any number of pieces. Its strings
are filed one by one under their own hashes, so that no group outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodecon.config import stored
from floodecon.llm import textblocks
from floodecon.llm.streams import whole_groups
from floodecon.llm.suffixes import common_prefixes, suffix_array
from floodecon.llm.textblocks import Block

ANCHOR = 20
WIDE = 10_000
SORT_BYTES = 1 << 20  # pieces whose suffixes are sorted together, at least one group

_OFFSET_BITS = 24
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class Pieces(NamedTuple):
    """Byte spans in a block: each one's text, its start and end, and its anchor's hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def pieces(block: Block, length: int) -> Pieces:
    """Cut a block's texts into runs of ``length``-byte strings with the same anchor.

    Strings are cut by their own bytes alone, so equal ones have equal anchors.
    """
    data, size = block.data, len(block.data)
    found = []
    step = (1 << _OFFSET_BITS) - length  # an anchor's offset within a step fits its key
    for low in range(0, max(size - length + 1, 0), step):
        part = data[low : low + step + length - 1]
        padded = np.concatenate([part, np.zeros(8, np.uint8)])
        words = np.ndarray((len(part) + 1,), "<u8", padded, 0, (1,)).astype(np.uint64)
        count = len(part) - ANCHOR + 1
        hashes = words[:count] * _ODD[0]
        for k in (8, ANCHOR - 8):  # words of eight bytes that cover the anchor
            hashes = (hashes ^ (hashes >> np.uint64(32)) ^ words[k : k + count]) * _ODD[1]
        hashes ^= hashes >> np.uint64(29)
        mask = np.uint64((1 << _OFFSET_BITS) - 1)
        least = (hashes & ~mask) | np.arange(count, dtype=np.uint64)
        reach, room = 1, length - ANCHOR + 1
        while reach < room:
            move = min(reach, room - reach)
            least = np.minimum(least[:-move], least[move:])
            reach += move
        place = (least & mask).astype(np.int64)
        text = np.repeat(np.arange(block.texts), np.diff(block.offsets))[low : low + len(place)]
        whole = np.flatnonzero(np.arange(low, low + len(place)) + length <= block.offsets[text + 1])
        if not len(whole):
            continue
        at, owner = place[whole], text[whole]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])))
        last = np.append(first[1:], len(whole)) - 1
        found.append(Pieces(owner[first], whole[first] + low, whole[last] + low + length, hashes[at[first]]))
    if not found:
        return Pieces(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64)))
    return Pieces(*map(np.concatenate, zip(*found, strict=True)))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def anchors_of(texts: DataFrame, length: int, name: str) -> DataFrame:
    """(name, anchor) of every text, each pair at least once; ``name`` is a column of longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textblocks.blocks(batch["text"]):
                found = pieces(block, length)
                names = batch[name].take(pa.array(found.text + block.first))
                yield pa.RecordBatch.from_arrays([names, _signed(found.anchors)], [name, "anchor"])

    return texts.select(name, "text").mapInArrow(run, f"{name} long, anchor long")


def shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, wide): anchors that two different texts have; wide if found over ``WIDE`` times."""
    counted = anchors_of(texts, length, "text_hash").groupBy("anchor").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.count("*").alias("n"))
    return counted.where("low < high").select("anchor", (F.col("n") > WIDE).alias("wide"))


def cut_shared(texts: DataFrame, length: int) -> DataFrame:
    """Pieces of texts whose anchors are listed in ``narrow`` or, string by string, ``wide``.

    Returns doc_id, text_hash, the piece's ``start`` in its text, ``piece`` and its ``family``:
    equal strings are in pieces of one family.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textblocks.blocks(batch["text"]):
                found = pieces(block, length)
                known = {}
                for name in ("narrow", "wide"):
                    listed = batch[name].slice(block.first, block.texts).flatten().to_numpy(zero_copy_only=False)
                    known[name] = np.isin(found.anchors, listed.astype(np.int64).view(np.uint64))
                text, starts, ends, family = (column[known["narrow"]] for column in found)
                wide = Pieces(*(column[known["wide"]] for column in found))
                counts = wide.ends - wide.starts - length + 1
                single = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(wide.starts, counts)
                own = textblocks.span_hashes(block.data, single, single + length)
                text, starts, ends, family = (
                    np.concatenate(pair)
                    for pair in ((text, np.repeat(wide.text, counts)), (starts, single), (ends, single + length), (family, own))
                )
                sizes = ends - starts
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                content = block.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
                piece = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
                rows = pa.array(text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(starts - block.offsets[text]), piece.cast(pa.binary()), _signed(family)],
                    ["doc_id", "text_hash", "start", "piece", "family"],
                )

    return texts.select("doc_id", "text_hash", "text", "narrow", "wide").mapInArrow(
        run, "doc_id long, text_hash long, start long, piece binary, family long"
    )


def first_holders(distinct: DataFrame, length: int) -> DataFrame:
    """Where the strings of distinct pieces occur first, by sorting the suffixes of whole families.

    Takes family, piece, and the least and greatest id of its documents, ``low`` and ``high``.
    Returns family, piece_hash and ``runs``: strings from offset ``a`` to ``b`` occur first in ``doc``.
    Pieces that no later document has, and that have no string of another piece, are left out.
    """
    schema = "family long, piece_hash long, runs array<struct<a:int,b:int,doc:long>>"

    def sort(rows: pa.Table) -> pa.RecordBatch:
        content = rows["piece"].to_pylist()
        data = np.frombuffer(b"".join(content), np.uint8)
        ends = np.cumsum([len(piece) for piece in content])
        starts = np.concatenate([[0], ends[:-1]])
        owner = np.repeat(np.arange(len(ends)), ends - starts)
        whole = np.arange(len(data)) + length <= ends[owner]
        order = suffix_array(data, length, whole)
        group = np.flatnonzero(common_prefixes(data, order, length) < length)
        low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
        least = np.minimum.reduceat(low[owner[order]], group)
        first = np.zeros(len(data), np.int64)
        first[order] = np.repeat(least, np.diff(np.append(group, len(order))))

        at = np.flatnonzero(whole)
        mine, doc = owner[at], first[at]
        useful = (low < high) | (np.bincount(mine, doc < low[mine], len(ends)) > 0)
        begin = np.flatnonzero(np.append(True, (mine[1:] != mine[:-1]) | (doc[1:] != doc[:-1])))
        last = np.append(begin[1:], len(at)) - 1
        kept = useful[mine[begin]]
        begin, last = begin[kept], last[kept]
        of = mine[begin]
        runs = pa.StructArray.from_arrays(
            [pa.array((at[begin] - starts[of]).astype(np.int32)), pa.array((at[last] - starts[of]).astype(np.int32)), pa.array(doc[begin])], ["a", "b", "doc"]
        )
        pieces_, counts = np.unique(of, return_counts=True)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), runs)
        names = rows.select(["family", "piece_hash"]).take(pa.array(pieces_)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in names.columns), lists], ["family", "piece_hash", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for families in whole_groups(batches, "family", SORT_BYTES):
            yield sort(families)

    named = distinct.select("family", "piece", F.xxhash64("piece").alias("piece_hash"), "low", "high")
    return named.repartition("family").sortWithinPartitions("family").mapInArrow(run, schema)


def whole_copies(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_bytes) of documents whose whole text has a smaller id too."""
    digests = texts.select("doc_id", "text_hash", F.xxhash64(F.lit(1), "text").alias("second"), F.octet_length("text").cast("long").alias("n_bytes"))
    first = digests.groupBy("text_hash", "second", "n_bytes").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(first, ["text_hash", "second", "n_bytes"]).where("doc_id > first").select("doc_id", "text_hash", "n_bytes").distinct()


CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(CUT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans, which may overlap or touch; null for null texts."""
    out = []
    for value, cuts in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        if value is None:
            out.append(None)
            continue
        kept, at, n_spans = [], 0, 0
        for cut in sorted((c["a"], c["b"]) for c in cuts):
            if cut[0] > at or not n_spans:
                kept.append(value[at : cut[0]])
                n_spans += 1
            at = max(at, cut[1])
        out.append({"kept": b"".join([*kept, value[at:]]), "n_spans": n_spans})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, spans): byte ranges from ``a`` to before ``b`` that earlier documents hold."""
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    texts = texts.where(F.octet_length("text") >= length)
    copies = stored(whole_copies(texts), "copies")
    shared = stored(shared_anchors(texts, length), "anchors")

    met = anchors_of(texts, length, "doc_id").join(shared.hint("shuffle_hash"), "anchor").select("doc_id", F.when(~F.col("wide"), F.col("anchor")).alias("n"), F.when(F.col("wide"), F.col("anchor")).alias("w"))
    met = met.withColumn("c", F.lit(None).cast("long"))
    skip = copies.select("doc_id", *(F.lit(None).cast("long").alias(name) for name in "nw"), F.col("text_hash").alias("c"))
    lists = met.unionByName(skip).groupBy("doc_id").agg(*(F.collect_set(a).alias(b) for a, b in (("n", "narrow"), ("w", "wide"), ("c", "copied"))))
    chosen = texts.join(lists.hint("shuffle_hash"), "doc_id").where(~F.array_contains("copied", F.col("text_hash"))).where(F.size("narrow") + F.size("wide") > 0)
    cut = stored(cut_shared(chosen, length), "pieces")

    distinct = cut.groupBy("family", "piece").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    first = stored(first_holders(distinct, length), "first-holders")
    places = cut.select("doc_id", "text_hash", "start", "family", F.xxhash64("piece").alias("piece_hash"))
    found = places.join(first.hint("shuffle_hash"), ["family", "piece_hash"]).select("doc_id", "text_hash", "start", F.inline("runs")).where("doc < doc_id")
    spans = found.select("doc_id", "text_hash", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b") + length).alias("b"))
    spans = spans.unionByName(copies.select("doc_id", "text_hash", F.lit(0).cast("long").alias("a"), F.col("n_bytes").alias("b")))
    return stored(spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("a", "b")).alias("spans")), "spans")


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row's text without repeated passages.

    ``kept`` holds the remaining UTF-8 bytes end to end; a cut may fall within a character.
    ``n_spans`` counts the longest removed runs. Null texts are empty. Rows that share an id
    do not take from each other, and rows without an id keep everything.
    """
    spans = repeated_spans(documents, length)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    joined = rows.join(spans.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
    cut = joined.select("doc_id", "text", _cut(F.when(F.col("spans").isNotNull(), F.col("text")), "spans").alias("c"))
    left = cut.select("doc_id", F.coalesce("c.kept", F.col("text").cast("binary")).alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"), "c.n_spans")
    return left.select("doc_id", "kept", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"))
