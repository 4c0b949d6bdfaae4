"""Pack tokenised documents into as few fixed-length sequences as possible.

Pieces above a third of the capacity go at most two to a sequence, the longest with the
longest that still fits it; each smaller piece then goes, longest first, where it leaves
the least room. Only lengths matter for this, and there are no more of them than tokens in
a sequence. So the driver plans whole runs of equal pieces from a count per length, and
tasks look up their pieces' places in the plan: its size does not follow the data.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodecon.config import drop_folders, stored, temporary_folders
from floodecon.llm.tokens import encoder

GROUP_PIECES = 50_000  # pieces numbered together in one task


class Run(NamedTuple):
    """Pieces ``rank`` on of one length, one each in the sequences from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    offset: int


def cut(documents: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut them into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit integers). Every
    text ends with ``end_id``, so an empty or null one has a single token. All pieces of a
    document but the first are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(path).encode(batch["text"]), strict=True):
                ids += end
                first = (len(ids) // 4 - 1) % capacity + 1
                starts = [0, *range(first, len(ids) // 4, capacity)]
                rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True))]
                if len(rows) >= 4096:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length int, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


class Plan:
    """Places for pieces given by a count per length."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left, self.capacity = dict(counts), capacity
        self.given = dict.fromkeys(counts, 0)
        self.runs: list[Run] = []
        self.sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
        self.gaps: list[int] = []
        large = sorted(n for n in counts if 3 * n > capacity)
        while large:
            self._pair(large)
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            while self.left[length]:
                self._fill(length)

    def _put(self, length: int, sequence: int, many: int, offset: int) -> None:
        self.runs.append(Run(length, self.given[length], sequence, offset))
        self.given[length] += many
        self.left[length] -= many

    def _leave(self, gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in self.room:
                self.room[gap] = []
                insort(self.gaps, gap)
            self.room[gap].append((sequence, many))

    def _pair(self, large: list[int]) -> None:
        """Open sequences for the longest pieces, each with the longest other that fits."""
        length = large[-1]
        fits = bisect_left(large, self.capacity - length + 1) - 1
        if fits >= 0 and large[fits] == length and self.left[length] == 1:
            fits -= 1
        if fits < 0:
            other, many = 0, self.left[length]
        else:
            other = large[fits]
            many = self.left[length] // 2 if other == length else min(self.left[length], self.left[other])
        first = self.sequences
        self.sequences += many
        self._put(length, first, many, 0)
        if other:
            self._put(other, first, many, length)
        self._leave(self.capacity - length - other, first, many)
        for done in {length, other} & set(large):
            if not self.left[done]:
                large.remove(done)

    def _fill(self, length: int) -> None:
        """Put pieces where they leave the least room, as many to a sequence as fit."""
        at = bisect_left(self.gaps, length)
        if at < len(self.gaps):
            gap = self.gaps[at]
            first, many = self.room[gap].pop()
            if not self.room[gap]:
                del self.room[gap], self.gaps[at]
        else:
            gap, first, many = self.capacity, self.sequences, -(-self.left[length] // (self.capacity // length))
            self.sequences += many
        each = min(gap // length, self.left[length])
        used = min(many, self.left[length] // each)
        for k in range(each):
            self._put(length, first, used, self.capacity - gap + k * length)
        self._leave(gap - each * length, first, used)
        self._leave(gap, first + used, many - used)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and a ``length`` of 1 to ``capacity``.

    Reads ``pieces`` more than once, so they should be stored. Repeated rows are packed
    one by one.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(Plan(counts, capacity).runs)
    table = np.array(runs, np.int64).reshape(-1, 4)
    keys = table[:, 0] << 48 | table[:, 1]

    parts = 1 + sum(counts.values()) // GROUP_PIECES
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("_part")
    sizes = pieces.groupBy("length", part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_part", part).withColumn("_k", F.row_number().over(within) - 1).join(first, ["length", "_part"])

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = table[np.searchsorted(keys, length.astype(np.int64) << 48 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    placed = ranked.withColumn("_at", place("length", F.col("_first") + F.col("_k")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids end to end, with the documents they come from."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))  # a sequence has few parts
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"), joined.alias("ids")
    )


def pack_documents(documents: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode, cut and pack ``documents``, keeping each piece's token ids.

    The result is stored, so that the ids' way to their places leaves nothing on disk.
    """
    with temporary_folders() as made:
        pieces = stored(cut(documents, path, end_id, capacity), "pieces", "zstd")
    placed = stored(pack(pieces, capacity), "placed", "zstd")
    drop_folders(documents.sparkSession, made)
    return placed
