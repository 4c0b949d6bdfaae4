"""The whole pipeline on made-up documents, and the disk that it leaves in use."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from floodecon.config import shared_dir


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(900)]

    def prose(n):
        return " ".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(n))

    clean = [prose(12) for _ in range(60)]
    junk = ["$$$ click ### " * 40 + str(i) for i in range(60)]
    texts = [*clean, *junk, clean[0], clean[1] + " More.", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    made = shared_dir(spark).removeprefix("file:") + "/floodecon"
    older = set(os.listdir(made)) if os.path.isdir(made) else set()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not kept["quality classifier"] & set(range(60, 120))
    assert len(kept["near duplicates"] & set(range(60))) >= 57
    assert not kept["near duplicates"] & {120, 121}

    before = set(os.listdir(made)) - older
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0
    assert before and not before & set(os.listdir(made))  # the last stage needs nothing of the one before
