"""Corpus queries over a folder of stored tables, one row per document unless stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import checkpoint, stored, temporary_dir
from floodecon.llm import bpe, classifier, digest, language, line_dedup, near_duplicates, packing, repeats, token_files, weak_rules, whitening
from floodecon.llm.tokens import tokenizer_path
from floodecon.sources.tables import read_table

SEQUENCE_TOKENS = 1024
KEEP_SCORE = 0.3  # documents with a lower quality score are rejected


def train_quality_model(spark: SparkSession, sf_dir: str):
    """Weights of the quality classifier, fitted to labelled documents outside the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    sample = classifier.sample_labels(labels.where(~classifier.held_out(F.col("doc_id"), 0)))
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return classifier.train(texts.join(F.broadcast(sample), "doc_id"))  # bounded by the sample size


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked for evaluation."""
    score = classifier.scorer(spark, train_quality_model(spark, sf_dir))
    scored = read_table(spark, sf_dir, "documents").select("doc_id", score("text").alias("score"))
    return scored.select(
        "doc_id",
        classifier.held_out(F.col("doc_id"), 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def link_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), percent=85, size=3)


def weigh_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, hard rule and posterior quality of every document under rules that vote."""
    counted = weak_rules.counts(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    judged = weak_rules.judge(checkpoint(counted))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document after dropping lines found in ten documents or more."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document into ORC files and report, from the files, where each one lies."""
    out = temporary_dir(spark, "token-files")
    token_files.write(read_table(spark, sf_dir, "documents"), out, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.layout(spark, out)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = packing.cut(documents, tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=SEQUENCE_TOKENS)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by byte contexts, beside a word-frequency baseline."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", classifier.held_out(F.col("doc_id"), 1)).withColumn("training", ~F.col("held_out"))
    return language.score(documents).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's word-tokenizer ids and of the text they decode to."""
    coded = bpe.round_trip(tokenizer_path("word_bpe_49k.json"))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", coded("text").alias("c"))
    return documents.select(
        "doc_id",
        F.expr("octet_length(c.ids) div 4").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document and of an edited version, and how alike they and the next document are."""
    return digest.compare_edited(read_table(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    left = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight main components of all, in steps of 1/1024, with unit variance.

    ``deviation`` is null where it exceeds a long, which takes about a million vectors.
    """
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", whitening.to_integers(F.col("embedding"), 1024, 100_000).alias("x"))
    return whitening.whiten(vectors, 8).withColumn("deviation", F.col("deviation").try_cast("long"))
