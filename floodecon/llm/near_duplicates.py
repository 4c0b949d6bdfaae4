"""Near-duplicate documents by MinHash signatures and an inverted index of their coordinates.

Documents are compared as sets of word shingles. Equal sets are one class, so copies
cost nothing further. Each class has a signature of ``COORDINATES`` minimum hashes. Two
sets of the sought similarity agree in at least ``least_matches`` coordinates except with a
probability below 1e-5, and sets that agree in so many share at least one of any
``COORDINATES - least_matches + 1``. So a class is posted only under that many of its coordinate
values, the rarest in the corpus first: a value that no other class has costs nothing,
and passages that many documents share fall outside the prefix.

Within a posting list, pairs are met at their first common posting only. Collisions are
counted on the signatures first, and only classes that reach ``least_matches`` with another
of their list fetch their texts. Their pairs are then confirmed on full sets, unless already
connected. Tables that grow with the corpus are joined by merging: Spark expects exploded or
compressed rows to be far fewer than they are, and would collect them on the driver to
broadcast them. Lists longer than ``LIST_BLOCK`` are compared block against block in separate
tasks. Each task returns only the links of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodecon.config import checkpoint, stored
from floodecon.llm import textblocks
from floodecon.llm.streams import groups
from floodecon.llm.textblocks import mix
from floodecon.operators.components import connected_components

COORDINATES = 24
MISSED = 1e-5  # highest probability of missing a pair of the sought similarity
LIST_BLOCK = 1024

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates in which sets ``percent`` similar agree at least, but for a probability of ``MISSED``."""
    p, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += math.comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(n, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is ``size`` neighbouring words; a text with fewer words has its whole word
    sequence as one shingle, and a text without words has none.
    """
    for block in textblocks.blocks(texts):
        found = textblocks.words(block)
        for start, end in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            word = found.hashes[start:end]
            length = min(size, len(word))
            if not length:
                yield word
                continue
            count = len(word) - length + 1
            grams = np.full(count, length, np.uint64)
            for k in range(length):
                grams = mix(grams + word[k : k + count])
            yield np.unique(grams)


def sign(documents: DataFrame, size: int) -> DataFrame:
    """Shingle count, set digest and signature of every document's text (null: empty)."""

    @F.arrow_udf("n_shingles long, digest binary, signature array<int>")
    def describe(text: pa.Array) -> pa.Array:
        counts, digests, signatures = [], [], []
        for grams in shingle_sets(text, size):
            counts.append(len(grams))
            spread = mix(grams ^ np.uint64(0x243F6A8885A308D3))
            digests.append(np.array([grams.sum(), spread.sum(), len(grams)], np.uint64).tobytes())
            if len(grams):
                signatures.append((mix(grams)[:, None] * _FACTORS >> np.uint64(33)).min(axis=0).astype(np.int32))
            else:
                signatures.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
            ["n_shingles", "digest", "signature"],
        )

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), describe("text").alias("s")).select("doc_id", "text_hash", "s.*")


def post(classes: DataFrame, matches: int) -> DataFrame:
    """Classes under the coordinate values of their prefix that another class has too.

    Classes that agree in ``matches`` coordinates meet under one of them.
    Returns ``place`` (coordinate), ``value``, ``holders`` (classes with that value),
    ``class``, its ``signature`` and ``posted``, a bit for each of its posted coordinates.
    """
    values = classes.select("class", F.posexplode("signature").alias("place", "value"))
    shared = values.groupBy("place", "value").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = F.sort_array(F.collect_list(F.struct("holders", "place", "value")))
    room = F.lit(1 - matches) + F.size("found")  # values of no other class fill the prefix first
    prefix = (
        values.join(shared.hint("merge"), ["place", "value"])
        .groupBy("class")
        .agg(ranked.alias("found"))
        .where(room > 0)
        .select("class", F.slice("found", F.lit(1), room).alias("found"))
        .withColumn("posted", F.aggregate("found", F.lit(0), lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1), x["place"]))))
    )
    return prefix.join(classes.select("class", "signature").hint("merge"), "class").select("class", "signature", "posted", F.inline("found"))


def _collisions(members: pa.Table, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal coordinates of all pairs in one posting list, and which pairs are to be confirmed there.

    These have ``matches`` equal coordinates, no earlier common posting and, between two
    blocks of a long list, different sides.
    """
    place, side = members["place"][0].as_py(), members["side"].to_numpy()
    signature = members["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    posted = (members["posted"].to_numpy()[:, None] >> np.arange(place)) & 1 == 1
    agree = np.zeros((len(side), len(side)), np.uint8)
    met = np.zeros_like(agree, bool)
    for k in range(COORDINATES):
        equal = signature[:, None, k] == signature[None, :, k]
        agree += equal
        if k < place:
            met |= equal & posted[:, None, k] & posted[None, :, k]
    wanted = np.triu((agree >= matches) & ~met, 1)
    if side.any():
        wanted &= side[:, None] != side[None, :]
    return agree, wanted


def screen(postings: DataFrame, matches: int) -> DataFrame:
    """Members of each posting list, or pair of its blocks, that may be similar to another there."""
    blocks = F.ceil(F.col("holders") / LIST_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("class"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    spread = postings.select("*", block.alias("block"), other.alias("other"))
    name = F.concat_ws(":", "place", "value", F.least("block", "other"), F.greatest("block", "other"))
    side = (F.col("block") > F.col("other")).cast("int")
    rows = spread.select(name.alias("list"), "place", "class", side.alias("side"), "posted", "signature")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in groups(batches, "list"):
            _, wanted = _collisions(members, matches)
            found = wanted.any(axis=0) | wanted.any(axis=1)
            if found.any():
                yield from members.filter(pa.array(found)).to_batches()

    return rows.repartition("list").sortWithinPartitions("list").mapInArrow(likely, rows.schema)


def _links(members: pa.Table, percent: int, size: int) -> pa.RecordBatch:
    """Spanning links between the sets of one posting list, or of two blocks of a long one."""
    names = members["class"].to_numpy()
    agree, open_pairs = _collisions(members, least_matches(percent))
    sets = list(shingle_sets(members["text"].combine_chunks(), size))
    lengths = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(lengths)[:-1])
    marked = np.zeros(codes.max(initial=0) + 1, np.int64)
    root, links = np.arange(len(names)), []
    for i in range(len(names)):
        others = np.flatnonzero(open_pairs[i] & (root != root[i]))
        others = others[np.argsort(agree[i, others], kind="stable")[::-1]]
        if not len(others):
            continue
        marked[sets[i]] = 1
        hits = marked[np.concatenate([sets[j] for j in others])]
        common = np.add.reduceat(hits, np.concatenate([[0], np.cumsum(lengths[others])[:-1]]))
        marked[sets[i]] = 0
        for j in others[100 * common >= percent * (lengths[i] + lengths[others] - common)]:
            if root[i] != root[j]:
                links.append((names[i], names[j]))
                root[root == root[j]] = root[i]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_pydict({"src": pairs.max(axis=1), "dst": pairs.min(axis=1)})


def link(candidates: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """(src, dst) links between classes at least ``percent`` similar, enough to connect them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in groups(batches, "list"):
            yield _links(members, percent, size)

    rows = candidates.join(texts.hint("merge"), "class").repartition("list").sortWithinPartitions("list")
    return rows.mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Component of every document under similarity of at least ``percent`` in word shingles.

    Takes ``doc_id`` and ``text``; returns doc_id, n_shingles, component_id (the least
    doc_id reachable over links, itself included) and kept (whether it is that one).
    Texts without words are linked with nothing. Rows that repeat an id and its text are one
    document, and each row returns. A row without an id is linked with nothing and kept.
    """
    signed = stored(sign(documents, size), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "text_hash", "signature"))
    classes = checkpoint(named.groupBy("digest").agg(first.alias("f")).select("digest", F.col("f.doc_id").alias("class"), "f.text_hash", "f.signature"))
    matches = least_matches(percent)
    candidates = stored(screen(post(classes, matches), matches), "candidates")
    wanted = candidates.select("class").distinct().join(classes.hint("merge"), "class").select("class", "text_hash")
    texts = (
        documents.select(F.col("doc_id").alias("class"), "text", F.xxhash64("text").alias("text_hash"))
        .join(wanted.hint("merge"), ["class", "text_hash"])
        .dropDuplicates(["class"])
        .select("class", "text")
    )
    linked = connected_components(link(candidates, texts, percent, size)).withColumnRenamed("node", "class")
    named_classes = classes.join(linked.hint("merge"), "class", "left").select("digest", F.coalesce("component", "class").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    joined = signed.join(named_classes.hint("merge"), "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
