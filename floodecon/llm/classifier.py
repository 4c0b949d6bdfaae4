"""Text quality classifier: logistic regression over hashed word n-grams.

The features of a text are its words, its pairs of neighbouring words, and pairs of word
forms (length, capitals and symbols, each in a few steps), hashed into one weight table;
each counts in proportion to the text's length. Training follows the regularised leader,
one labelled text at a time; a score is the sparse dot product of features and weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.llm import textblocks
from floodecon.llm.textblocks import Block, mix

WEIGHT_BITS = 20
MAX_TRAINING_TEXTS = 6_000  # bound on the labelled texts that one model is fitted to
EPOCHS = 4
LEARNING_RATE = 1.0
L1, L2 = 0.0, 1.0

_REPEATED = np.uint64(0x5265706561746564)  # stands for any word said twice in a row
_BIAS = 1 << WEIGHT_BITS


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of a block's n-grams, three for each word, and each text's first word."""
    found = textblocks.words(block)
    word, starts, ends = found.hashes, found.starts, found.ends
    follows = np.ones(len(word), bool)
    follows[found.bounds[:-1][found.bounds[:-1] < len(word)]] = False

    letters = (block.data >= 128) | ((block.data | 32) >= 97) & ((block.data | 32) <= 122)
    letters |= (block.data >= 48) & (block.data <= 57)
    capitals = (block.data >= 65) & (block.data <= 90)

    def in_word(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return np.minimum(sums[ends] - sums[starts], 3)

    form = (in_word(~letters) * 4 + in_word(capitals)) * 4 + np.minimum(ends - starts, 3) + 1

    def pairs(values: np.ndarray, salt: int) -> np.ndarray:
        before = np.zeros_like(values)
        before[1:] = np.where(follows[1:], values[:-1], 0)
        return mix(values + before * np.uint64(3) + np.uint64(salt))

    repeated = np.zeros(len(word), bool)
    repeated[1:] = follows[1:] & (word[1:] == word[:-1])
    grams = np.stack([word, np.where(repeated, _REPEATED, pairs(word, 1)), pairs(form.astype(np.uint64) << np.uint64(8), 2)])
    return (grams & np.uint64(_BIAS - 1)).astype(np.int64), found.bounds


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that minimise the regularised loss so far, given its gradient sums."""
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -shrunk / ((1 + np.sqrt(n)) / LEARNING_RATE + L2)


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights fitted to labelled texts; without any, all weights are zero."""
    samples = []
    for block in textblocks.blocks(texts):
        grams, bounds = features(block)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            index, count = np.unique(grams[:, start:end], return_counts=True)
            value = np.append(count * (5 / max(end - start, 1)), 1)
            samples.append((np.append(index, _BIAS).astype(np.int32), value.astype(np.float32)))
    z, n = np.zeros(_BIAS + 1), np.zeros(_BIAS + 1)
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(samples)):
            index, value = samples[k]
            weight = _weights(z[index], n[index])
            gradient = (_sigmoid(weight @ value) - labels[k]) * value
            rate = (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / LEARNING_RATE
            z[index] += gradient - rate * weight
            n[index] += gradient**2
    return _weights(z, n).astype(np.float32)


def sample_labels(labels: DataFrame, max_rows: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Rows of (doc_id, label) with label 0 or 1, thinned by a hash of the id to ``max_rows``."""
    labels = labels.where("doc_id is not null and label in (0, 1)")
    share = min(1.0, 0.95 * max_rows / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30))).limit(max_rows)


def train(labelled: DataFrame) -> np.ndarray:
    """Fit a model to rows of ``text`` and ``label`` (0 or 1) in one task.

    The caller bounds the rows (see :func:`sample_labels`), so that task does not grow with
    the corpus. Only the weight table returns to Spark's driver. No rows give zero weights.
    """

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        weights = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary())})

    rows = labelled.select("text", F.col("label").cast("int"))
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    row = ordered.mapInArrow(fit_all, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros(_BIAS + 1, np.float32)


def scorer(spark, weights: np.ndarray):
    """A column function giving the probability, 0 to 1, that a text has label 1.

    Null and empty texts get the probability that the model gives to a text without words.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        weight, out = shared.value, [np.zeros(0)]
        for block in textblocks.blocks(text):
            grams, bounds = features(block)
            sums = np.concatenate([[0.0], np.cumsum(weight[grams].sum(axis=0, dtype=np.float64))])
            out.append(_sigmoid((sums[bounds[1:]] - sums[bounds[:-1]]) * (5 / np.maximum(np.diff(bounds), 1)) + weight[_BIAS]))
        return pa.array(np.concatenate(out))

    return score


def held_out(doc_id: Column, remainder: int) -> Column:
    """Whether a document belongs to the fifth of all ids kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == remainder, F.lit(False))
