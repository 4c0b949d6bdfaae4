"""Prepare a document corpus for training: filter, deduplicate and pack it.

Each stage takes the documents its predecessor kept and returns them with the columns of
the ``documents`` table; the last returns packed token sequences. A stage's result must be
written before the next stage is called, which deletes what its predecessor kept on disk.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import drop_folders, stored, temporary_folders
from floodecon.llm import classifier, line_dedup, near_duplicates, packing, queries, weak_rules
from floodecon.llm.tokens import tokenizer_path
from floodecon.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_kept = threading.local()  # folders that this thread's last stage made and its result may still read


def tidy(stage: Stage) -> Stage:
    """The stage, deleting first the intermediate tables that the one before it made."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_folders(spark, getattr(_kept, "folders", []))
        with temporary_folders() as _kept.folders:
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    score = classifier.scorer(spark, queries.train_quality_model(spark, sf_dir))
    return docs.withColumn("_score", score("text")).where(F.col("_score") >= queries.KEEP_SCORE).drop("_score")


@tidy
def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the hard rule and are probably good by the votes of the others."""
    rows = docs.select(line_dedup.identity().alias("_row"), "text")
    counted = stored(weak_rules.counts(rows).drop("text"), "rule-counts")
    rejected = stored(weak_rules.judge(counted).where("not kept").select("_row").distinct(), "rejected")
    return docs.withColumn("_row", line_dedup.identity()).join(rejected, "_row", "left_anti").select(docs.columns)


@tidy
def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, where near copies count as one document."""
    grouped = near_duplicates.near_duplicates(docs, percent=80, size=5)
    copies = stored(grouped.where("not kept").select("doc_id", "component_id"), "copies")
    cleaned = line_dedup.drop_shared_lines(docs, min_documents=10, copies=copies)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    dropped = near_duplicates.near_duplicates(docs, percent=80, size=5).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


@tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of token ids."""
    packed = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=queries.SEQUENCE_TOKENS)
    return packing.sequences(packed)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each result written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
