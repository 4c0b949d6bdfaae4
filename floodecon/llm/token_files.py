"""Token ids of documents in ORC files that are cheap to search by document.

Files and their stripes follow ascending doc_id. ORC stores ids with integer run-length
encoding, keeps the range of doc_id per stripe and row group, and a Bloom filter of it, so
a reader skips what cannot hold the documents it asks for and reads stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodecon.config import stored
from floodecon.llm.tokens import encoder

ROW_GROUP = 1000  # rows between index entries; Bloom filters are kept for each
STRIPE_BYTES = 16 << 20

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "none",  # run-length encoded ids hardly compress further
    "orc.create.index": "true",
    "orc.row.index.stride": str(ROW_GROUP),
    "orc.stripe.size": str(STRIPE_BYTES),
}


def write(documents: DataFrame, out: str, path: str, end_id: int) -> None:
    """Encode every whole text (null: empty), end it with ``end_id``, and write below ``out``."""
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        ids = [found + end for found in encoder(path).encode(text)]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select("doc_id", encode("text").alias("ids")).write.options(**ORC_OPTIONS).orc(out)


def read(spark: SparkSession, out: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, ids) of all documents, or of the few given, skipping stripes without them."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(out)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(*doc_ids))


def layout(spark: SparkSession, out: str) -> DataFrame:
    """Where each document's ids start in the whole corpus, their number and their CRC-32.

    Starts add up in ascending doc_id order: first over files, then within each file.
    """

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    rows = read(spark, out).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"), F.col("_metadata.file_name").alias("file")
    )
    rows = stored(rows, "token-layout")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("high").asc_nulls_first(), "low").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
