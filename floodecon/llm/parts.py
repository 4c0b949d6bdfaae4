"""Parts of a corpus, each small enough for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 24 << 20  # text that a part holds on average


def divide(documents: DataFrame) -> tuple[DataFrame, int]:
    """Add ``part`` to documents with ``doc_id`` and ``text``; also returns the number of parts.

    It depends on a row's content and the size of the whole corpus only, so a row is in the
    same part however often and by whatever splits the files are read.
    """
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    number = 1 + size // PART_BYTES
    return documents.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(number).cast("long"))), number
