"""Similarity digests of texts from their improbable byte windows.

Every window of ``WINDOW`` bytes has an entropy; how rarely that entropy occurs in the
corpus ranks the window. In each run of ``RUN`` neighbouring windows the rarest gets a
vote, and windows with ``VOTES`` or more are the text's features. As this only depends on
nearby bytes, texts that share a passage share its features, wherever it stands. Features go,
in order, into a chain of Bloom filters; two digests are as alike as their filters' bits
overlap beyond chance. Equal texts have equal digests.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodecon.config import checkpoint, stored
from floodecon.llm import textblocks
from floodecon.llm.textblocks import Block

WINDOW = 32
RUN = 32
VOTES = 8
GAP = WINDOW + RUN  # bytes between texts, so that no window or run meets two of them
FILTER_BITS = 2048
FILTER_FEATURES = 128
FEATURE_BITS = 5
LEVELS = 512  # steps of entropy
PART_IDS = 4096

_SPREAD = np.rint([0.0, *(1000 * c * np.log2(c) for c in range(1, WINDOW + 1))]).astype(np.int64)
_STEP = np.diff(_SPREAD)


def _windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid out with gaps, where each starts, every offset's entropy level, and which are whole windows."""
    lengths = np.diff(block.offsets)
    starts = block.offsets[:-1] + GAP * np.arange(1, block.texts + 1)
    data = np.zeros(len(block.data) + GAP * (block.texts + 1), np.uint8)
    data[np.arange(len(block.data)) + np.repeat(starts - block.offsets[:-1], lengths)] = block.data
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):  # how often a byte recurs within a window after and before it
        same = data[lag:] == data[:-lag]
        ahead[:-lag] += same
        behind[lag:] += same
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[:-WINDOW]]
    spread = np.concatenate([[_SPREAD[WINDOW]], _SPREAD[WINDOW] + np.cumsum(change)])
    whole = np.zeros(len(data) + 1, np.int8)
    long = lengths >= WINDOW
    whole[starts[long]] = 1
    whole[(starts + lengths - WINDOW + 1)[long]] -= 1
    return data, starts, spread * (LEVELS - 1) // _SPREAD[WINDOW], np.cumsum(whole[: len(spread)]) == 1


def entropy_ranks(texts: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how few windows of all ``text`` values have it, rarest first.

    The lower half of all entropies marks repetitive bytes, which say little about a text;
    these levels rank last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for block in textblocks.blocks(batch["text"]):
                _, _, level, whole = _windows(block)
                sums += np.bincount(level[whole], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": sums})

    counts = np.zeros(LEVELS)
    for row in texts.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        counts[row.level] = row.n
    rank = np.empty(LEVELS, np.int64)
    rank[np.lexsort([np.arange(LEVELS), counts, np.arange(LEVELS) > LEVELS // 2])] = np.arange(LEVELS)
    return rank


def features(block: Block, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of a block's texts in order, and each text's bounds among them.

    A text shorter than a window is its own only feature; an empty one has none.
    """
    data, starts, level, whole = _windows(block)
    never = np.iinfo(np.int64).max
    best = np.where(whole, ranks[level] << 40 | np.arange(len(level)), never)
    reach = 1
    while reach < RUN:  # the least value of ever longer runs
        best = np.minimum(best[: len(best) - reach], best[reach:])
        reach *= 2
    votes = np.bincount(best[best != never] & ((1 << 40) - 1), minlength=len(level))
    chosen = np.flatnonzero(votes >= VOTES)
    lengths = np.diff(block.offsets)
    short = (lengths > 0) & (lengths < WINDOW)
    firsts = np.concatenate([chosen, starts[short]])
    ends = np.concatenate([chosen + WINDOW, (starts + lengths)[short]])
    order = np.argsort(firsts, kind="stable")
    firsts, ends = firsts[order], ends[order]
    return textblocks.span_hashes(data, firsts, ends), np.searchsorted(firsts, np.append(starts, len(data)))


def digest(hashes: np.ndarray) -> np.ndarray:
    """Chained Bloom filters of a text's features, one row of bytes each."""
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        filters[row, (hashes >> np.uint64(11 * k)).astype(np.int64) & (FILTER_BITS - 1)] = True
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain's filters of their best overlap in the other, 0 to 1.

    An overlap counts from what chance gives (0) to all bits of the sparser filter (1).
    Two texts without features are alike (1); one without is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = (b, a) if len(a) > len(b) else (a, b)
    x, y = a.view(np.uint64), b.view(np.uint64)
    bits_x, bits_y = np.bitwise_count(x).sum(axis=1, dtype=float)[:, None], np.bitwise_count(y).sum(axis=1, dtype=float)
    common = np.stack([np.bitwise_count(row & y).sum(axis=1, dtype=float) for row in x])
    chance = bits_x * bits_y / FILTER_BITS
    overlap = (common - chance) / np.maximum(np.minimum(bits_x, bits_y) - chance, 1)
    return float(np.clip(overlap.max(axis=1), 0, 1).mean())


def _digests(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    out = []
    for block in textblocks.blocks(pa.array(texts, pa.large_string())):
        hashes, bounds = features(block, ranks)
        out += [digest(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def with_next(documents: DataFrame) -> DataFrame:
    """Rows of (part, doc_id, text, last), in which each document precedes the next one by doc_id.

    Parts are ranges of ids. Each ends with a copy of the first document of the next part
    (``last`` is true), the last part with that of the first. Null ids come first.
    """
    part = F.coalesce(F.floor(F.col("doc_id") / PART_IDS), F.lit(-(1 << 60))).cast("long")
    rows = documents.select(part.alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = checkpoint(rows.groupBy("part").agg(F.min("doc_id").alias("head")))  # a row for thousands of documents
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy()))
    heads = stored(heads.select(F.col("part").alias("_part"), "head", before.alias("before")), "heads")
    is_head = (F.col("part") == F.col("_part")) & F.col("doc_id").eqNullSafe(F.col("head"))
    own, copy = (F.struct(F.col(name).alias("part"), F.lit(last).alias("last")) for name, last in (("part", False), ("before", True)))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    both = rows.join(heads, is_head, "left").select("doc_id", "text", F.explode(places).alias("p")).select("p.part", "doc_id", "text", "p.last")
    return both.repartition("part").sortWithinPartitions("part", "last", "doc_id", F.xxhash64("text"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Digest every text (null: empty) and its edited text, and compare it with that and the next text.

    The edited text has its last half, rounded down, replaced by as many code points from the
    start of the next document by doc_id, or all it has; the first follows the last. Rows
    with equal ids follow each other in a fixed order.
    """
    ranks = entropy_ranks(documents)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last row so far, with its digest
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                texts = rows["text"].to_pylist()
                new = list(zip(rows["part"].to_pylist(), rows["doc_id"].to_pylist(), texts, rows["last"].to_pylist(), _digests(texts, ranks), strict=True))
                chain = [held, *new] if held else new
                pairs = [(a, b) for a, b in zip(chain, chain[1:]) if not a[3]]
                held = chain[-1]
                if pairs:
                    yield _compare(pairs, ranks)

    return with_next(documents).mapInArrow(run, schema)


def _compare(pairs: list[tuple[tuple, tuple]], ranks: np.ndarray) -> pa.RecordBatch:
    edited = [a[2][: len(a[2]) - len(a[2]) // 2] + b[2][: len(a[2]) // 2] for a, b in pairs]
    digests = _digests(edited, ranks)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([a[1] for a, _ in pairs], pa.int64()),
            "n_chars": pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": [base64.b64encode(a[4].tobytes()).decode() for a, _ in pairs],
            "edited_fingerprint": [base64.b64encode(d.tobytes()).decode() for d in digests],
            "near_edited": [likeness(a[4], d) for (a, _), d in zip(pairs, digests, strict=True)],
            "near_next": [likeness(a[4], b[4]) for a, b in pairs],
        }
    )
