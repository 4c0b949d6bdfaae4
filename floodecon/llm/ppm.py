"""Language-model scores of texts by partial matching of byte contexts.

The model is a trie of byte contexts up to ``ORDER`` long with the counts of the bytes that
follow them. A byte is coded in the longest context the corpus knows. If it never followed
there, the code escapes to the next shorter context, where bytes already ruled out by the
longer one no longer count, and at last to all bytes alike. Every probability is thus exact
and sums to one over the 256 bytes and the end of text. Texts are lower-cased in A-Z.

The trie grows with the corpus, so it is never in one place. Each part of the documents
lists its different grams once, cut into buckets by the ``NEAR`` bytes before the last. A
bucket meets the lists of all parts, so it knows every count below its contexts; with the
counts of the shorter contexts, whose number the alphabet limits, it answers each list with
the log-probabilities of its grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodecon.llm import textblocks
from floodecon.llm.streams import groups
from floodecon.llm.textblocks import Block

ORDER = 5
NEAR = 3  # contexts of this length and longer ones lie in one bucket each
SYMBOLS = 257
EDGE = 0xFF  # surrounds every text; no byte of a text has this value
COUNT_BYTES = 1 << 22  # text whose grams are sorted at once

Counts = tuple[np.ndarray, np.ndarray]  # different grams in order, and a count of each


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a block's texts, and each text's end, packed with the ``ORDER`` bytes before it.

    The second result has the bounds of each text's grams.
    """
    lengths = np.diff(block.offsets)
    text = np.repeat(np.arange(block.texts), lengths)
    padded = np.full(len(block.data) + ORDER * (block.texts + 1), EDGE, np.uint8)
    padded[np.arange(len(block.data)) + ORDER * (text + 1)] = textblocks.lower_ascii(block.data)
    packed = np.zeros(len(padded) - ORDER, np.int64)
    for k in range(ORDER + 1):
        packed = packed << 8 | padded[k : k + len(packed)]
    bounds = block.offsets + np.arange(block.texts + 1)
    gaps = np.repeat(np.arange(block.texts) * (ORDER - 1), lengths + 1)  # padding after each end but one
    return packed[np.arange(len(gaps)) + gaps], bounds


def add_up(keys: np.ndarray, counts: np.ndarray) -> Counts:
    """Different keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    sort = np.argsort(keys, kind="stable")
    keys, counts = keys[sort], counts[sort]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first)


def count(texts: pa.Array, training: np.ndarray) -> Counts:
    """Different grams of ``texts``, with their counts in those marked as training texts."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for use in (True, False):
        for block in textblocks.blocks(texts.filter(pa.array(training == use)), COUNT_BYTES):
            keys, counts = np.unique(grams(block)[0], return_counts=True)
            found.append((keys, counts * use))
    return add_up(*(np.concatenate(column) for column in zip(*found, strict=True)))


def shorten(known: Counts, order: int) -> Counts:
    """Counts of grams without what lies more than ``order`` bytes before their last."""
    return add_up(known[0] & ((1 << 8 * (order + 1)) - 1), known[1])


class Trie:
    """Counts of each order as sorted arrays, with what escapes from longer contexts exclude."""

    def __init__(self, short: Counts, long: Counts) -> None:
        """``short``: all grams of order ``NEAR - 1``; ``long``: those of order ``ORDER`` in the wanted buckets."""
        self.keys, self.counts, self.contexts = [], [], []
        self.total, self.distinct, self.excluded = [], [], []
        for order in range(ORDER + 1):
            keys, counts = shorten(short if order < NEAR else long, order)
            counts = counts.astype(np.float64)
            contexts, first = np.unique(keys >> 8, return_index=True)
            if order and len(keys):
                shorter = self.counts[-1][np.searchsorted(self.keys[-1], keys & ((1 << 8 * order) - 1))]
            else:
                shorter = np.zeros(len(keys))
            sums = [np.add.reduceat(x, first) if len(first) else np.zeros(0) for x in (counts, np.ones(len(keys)), shorter)]
            self.keys.append(keys)
            self.counts.append(counts)
            self.contexts.append(contexts)
            self.total.append(sums[0])
            self.distinct.append(sums[1])
            self.excluded.append(sums[2])

    def _context(self, order: int, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contexts = self.contexts[order]
        if not len(contexts):
            return np.zeros(len(packed), np.int64), np.zeros(len(packed), bool)
        at = np.minimum(np.searchsorted(contexts, packed), len(contexts) - 1)
        return at, contexts[at] == packed

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each gram after the bytes before it."""
        out = np.zeros(len(packed))
        rows = np.arange(len(packed))
        less_total, less_distinct = np.zeros(len(rows)), np.zeros(len(rows))
        for order in range(ORDER, -1, -1):
            gram = packed[rows] & ((1 << 8 * (order + 1)) - 1)
            at, known = self._context(order, gram >> 8)
            if not known.any():
                continue
            total = np.where(known, self.total[order][at] - less_total, 0)
            distinct = np.where(known, self.distinct[order][at] - less_distinct, 0)
            node = np.minimum(np.searchsorted(self.keys[order], gram), len(self.keys[order]) - 1)
            hit = self.keys[order][node] == gram
            out[rows[hit]] += np.log10(self.counts[order][node[hit]] / (total[hit] + distinct[hit]))
            escapes = ~hit & (distinct > 0)
            out[rows[escapes]] += np.log10(distinct[escapes] / (total[escapes] + distinct[escapes]))
            rows, at, known = rows[~hit], at[~hit], known[~hit]
            less_total = np.where(known, self.excluded[order][at], 0)
            less_distinct = np.where(known, self.distinct[order][at], 0)
        out[rows] -= np.log10(SYMBOLS - less_distinct)
        return out


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, first bytes first: those of like size compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=0))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.int64))


def buckets(known: Counts, number: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, grams, counts) of a part's grams, for :func:`answer`."""
    keys, counts = known
    near = (keys >> 8 & ((1 << 8 * NEAR) - 1)).astype(np.uint64)
    bucket = (textblocks.mix(near + np.uint64(1)) % np.uint64(number)).astype(np.int64)
    sort = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[sort], np.arange(number + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own = sort[edges[k] : edges[k + 1]]
        yield int(k), _pack_keys(keys[own]), _pack(counts[own])


def _shorten_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the grams with short contexts in a partition's lists."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for keys, counts in zip(batch["grams"], batch["counts"], strict=True):
            own = _unpack_keys(keys.as_py()), _unpack(counts.as_py(), np.int64)
            new = shorten((own[0][own[1] > 0], own[1][own[1] > 0]), NEAR - 1)
            held = add_up(*(np.concatenate(pair) for pair in zip(held, new, strict=True)))
    yield pa.RecordBatch.from_pydict({"gram": held[0], "n": held[1]})


def answer(lists: DataFrame) -> DataFrame:
    """(part, grams, logs): the log-probabilities of each part's grams.

    Takes ``part`` with ``bucket``, ``grams`` and ``counts`` as :func:`buckets` gives them.
    """
    counted = lists.select("grams", "counts").mapInArrow(_shorten_lists, "gram long, n long")
    near = counted.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # grams of NEAR bytes: the alphabet limits them
    short = lists.sparkSession.sparkContext.broadcast(add_up(near["gram"].to_numpy(np.int64), near["n"].to_numpy(np.int64)))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "bucket"):
            own = [_unpack_keys(x.as_py()) for x in rows["grams"]]
            keys, counts = add_up(np.concatenate(own), np.concatenate([_unpack(x.as_py(), np.int64) for x in rows["counts"]]))
            logs = Trie(short.value, (keys[counts > 0], counts[counts > 0])).log10(keys)
            found = pa.array([_pack(logs[np.searchsorted(keys, asked)]) for asked in own], pa.binary())
            yield from rows.select(["part", "grams"]).append_column("logs", found).combine_chunks().to_batches()

    return lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(solve, "part long, grams binary, logs binary")


def score(texts: pa.Array, answers: pa.Table) -> np.ndarray:
    """Log10 probability of each text, its end included, from the answers to its part."""
    keys = np.concatenate([_unpack_keys(x.as_py()) for x in answers["grams"]])
    logs = np.concatenate([_unpack(x.as_py(), np.float64) for x in answers["logs"]])
    sort = np.argsort(keys)
    keys, logs = keys[sort], logs[sort]
    shift = np.uint64(61 - len(keys).bit_length())

    def slots(packed: np.ndarray) -> np.ndarray:
        return (packed.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> shift).view(np.int64)

    places = np.zeros(1 << (64 - int(shift)), np.int32)  # where a gram lies in keys; one of those that share a slot
    places[slots(keys)] = np.arange(len(keys))
    out = [np.zeros(0)]
    for block in textblocks.blocks(texts):
        packed, bounds = grams(block)
        at = places[slots(packed)]
        other = np.flatnonzero(keys[at] != packed)
        at[other] = np.searchsorted(keys, packed[other])
        out.append(np.add.reduceat(logs[at], bounds[:-1]))
    return np.concatenate(out)
