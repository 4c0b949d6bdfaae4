"""Scores of texts by two language models of the whole corpus: byte contexts and word counts.

Neither model is ever in one place. Each part of the documents lists the words and byte
grams it has, and gets back what the corpus knows of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodecon.config import stored
from floodecon.llm import parts, ppm, unigrams
from floodecon.llm.streams import groups

LISTS = pa.schema(
    [("part", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("bucket", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())]
)
LIST_ROWS = 10_000  # words that are passed on at once


def _lists(number: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each part, and its grams by bucket."""
        for rows in groups(batches, "part"):
            texts, training = rows["text"].combine_chunks(), rows["training"].to_numpy()
            part = rows["part"][0].as_py()
            for bucket, grams, counts in ppm.buckets(ppm.count(texts, training), number):
                yield pa.RecordBatch.from_pylist([{"part": part, "bucket": bucket, "grams": grams, "counts": counts}], LISTS)
            words = unigrams.count(texts, training)
            names, n = pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())
            for start in range(0, len(names), LIST_ROWS):
                own = names[start : start + LIST_ROWS]
                columns = [pa.array(np.full(len(own), part)), own, n[start : start + LIST_ROWS]]
                yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(own), kind) for kind in LISTS.types[3:]], schema=LISTS)

    return read


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    texts = rows["text"].combine_chunks()
    n_words, known, total = unigrams.score(texts, answers.filter(answers["word"].is_valid()))
    log10 = ppm.score(texts, answers.filter(answers["grams"].is_valid()))
    out = rows.drop_columns(["text", "part"])
    kinds = {"n_words": (n_words, pa.int64()), "known_words": (known, pa.int64()), "count_score": (total, pa.float64()), "score": (log10, pa.float64())}
    for name, (values, kind) in kinds.items():
        out = out.append_column(name, pa.array(values, kind))
    return out


def score(documents: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to documents, in place of text.

    Needs ``doc_id``, ``text`` (null: empty) and ``training`` (boolean). ``score`` is the
    log10 probability of a text and its end by the byte contexts of the training texts.
    The tokens of a text are its words and one end. ``base_score`` is the sum of
    log10((c + 0.5) / (N + 0.5 (V + 1))) over them: c is a token's count in training texts,
    N that of all tokens, V the number of different ones.
    """
    documents, number = parts.divide(documents)
    together = documents.select("part", "text", "training").repartition("part").sortWithinPartitions("part")
    listed = together.mapInArrow(_lists(number), "part long, word binary, n long, bucket int, grams binary, counts binary")
    listed = stored(listed, "part-lists")
    words, n_trained, v_trained = unigrams.answer(listed.where("word is not null"))
    answers = words.unionByName(ppm.answer(listed.where("grams is not null")), allowMissingColumns=True)
    ends = documents.where("training").count()
    tokens, different = n_trained + ends, v_trained + (ends > 0)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("text", "part"))
    scored = (
        documents.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInArrow(_score, f"{schema}, n_words long, known_words long, count_score double, score double")
    )
    n_tokens = F.col("n_words") + 1
    base = F.col("count_score") + float(np.log10(ends + 0.5)) - n_tokens * float(np.log10(tokens + 0.5 * (different + 1)))
    return scored.withColumns(
        {"n_tokens": n_tokens, "n_known": F.col("known_words") + int(ends > 0), "train_tokens": F.lit(tokens).cast("long"), "base_score": base}
    ).drop("n_words", "known_words", "count_score")
