"""Smoothed word-frequency scores of texts, with counts of the whole corpus.

The vocabulary grows with the corpus, so it is never in one place. Each part of the
documents lists its different words once, the counts of the corpus are added to these
lists, and each part meets its own list again to score its texts. However frequent a word,
it costs one row per part.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodecon.config import stored


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count(texts: pa.Array, training: np.ndarray) -> Counter:
    """Every word of ``texts`` with its count in those marked as training texts."""
    trained, other = Counter(), set()
    for text, use in zip(texts, training.tolist(), strict=True):
        (trained if use else other).update(_words(text.as_py()))
    trained.update(dict.fromkeys(other, 0))
    return trained


def answer(lists: DataFrame) -> tuple[DataFrame, int, int]:
    """(part, word, count) with counts of all parts, their sum, and how many words have one.

    Takes ``part``, ``word`` and ``n``, one row for each word of a part.
    """
    same = Window.partitionBy("word")
    counted = lists.select("part", "word", F.sum("n").over(same).alias("count"), F.row_number().over(same.orderBy("part")).alias("k"))
    counted = stored(counted, "word-counts")
    sums = counted.where("k = 1 and count > 0").agg(F.count("*").alias("v"), F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()
    return counted.select("part", "word", "count"), sums.n, sums.v


def score(texts: pa.Array, answers: pa.Table) -> tuple[list[int], list[int], list[float]]:
    """Words of each text, those of them with a count, and the sum of log10(count + 0.5) over all."""
    logs = np.log10(answers["count"].to_numpy() + 0.5)
    value = dict(zip(answers["word"].to_pylist(), logs.tolist(), strict=True))
    unseen = float(np.log10(0.5))
    n_words, known, total = [], [], []
    for text in texts:
        scores = [value[word] for word in _words(text.as_py())]
        n_words.append(len(scores))
        known.append(len(scores) - scores.count(unseen))
        total.append(sum(scores))
    return n_words, known, total
