"""Stored datasets: a Parquet folder plus a metadata sidecar written after the data.

The sidecar lives inside the dataset folder under ``_meta/`` (a name Parquet readers
skip), is written with Spark's own writer so it works on any shared file system, and
is only written once the data write has completed. Reading fails when either part is
missing or unreadable; it never returns an empty result instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SIDECAR = "_meta"
FORMAT_VERSION = "parquet-1"
SIDECAR_SCHEMA = "last_updated string, file string, engine_version string, format_version string"


def sidecar_path(path: str) -> str:
    return f"{path.rstrip('/')}/{SIDECAR}"


def write_dataset(df: DataFrame, path: str, name: str | None = None, partition_by: list[str] | None = None) -> dict:
    """Write ``df`` as Parquet at ``path``, then its sidecar; returns the sidecar fields.

    Any write error propagates; the sidecar is only written after the data succeeded,
    and an overwrite removes the old sidecar together with the old data.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    meta = {
        "last_updated": _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0).isoformat(),
        "file": name or path.rstrip("/").rsplit("/", 1)[-1],
        "engine_version": f"spark-{spark.version}",
        "format_version": FORMAT_VERSION,
    }
    spark.createDataFrame([meta], SIDECAR_SCHEMA).coalesce(1).write.mode("overwrite").json(sidecar_path(path))
    return meta


def read_sidecar(spark: SparkSession, path: str) -> dict:
    """The sidecar of the dataset at ``path``; FileNotFoundError when it is absent or empty."""
    try:
        rows = spark.read.schema(SIDECAR_SCHEMA).json(sidecar_path(path)).collect()
    except AnalysisException as e:
        raise FileNotFoundError(f"no metadata sidecar for dataset {path}") from e
    if len(rows) != 1 or rows[0]["file"] is None:
        raise FileNotFoundError(f"unreadable metadata sidecar for dataset {path}")
    return rows[0].asDict()


def read_dataset(spark: SparkSession, path: str, schema=None) -> tuple[DataFrame, dict]:
    """(rows, sidecar) of a stored dataset; raises when the data or the sidecar is missing."""
    meta = read_sidecar(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolve the files now, so a missing folder fails here
    except AnalysisException as e:
        raise FileNotFoundError(f"unreadable dataset {path}") from e
    return df, meta
