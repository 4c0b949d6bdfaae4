"""Structured Streaming jobs over flood cell files as they land in a folder.

* ``land_cells`` keeps a restartable store of distinct cell-day records: each
  micro-batch is reduced to one row per record (earliest landing wins), rows already
  stored by earlier batches are removed with an anti join restricted to the
  (period, year) partitions the batch touches, and the batch is written to its own
  ``batch_id`` partition with dynamic overwrite, so a replayed batch rewrites exactly
  what it wrote before. Rows whose folder names no run go to a quarantine.
* ``landing_counts`` counts rows per run in hourly windows of landing time with a
  watermark, so state for closed windows is dropped; updated windows are written per
  batch and the final count of a window is its latest version.
* ``refresh_events`` rebuilds flood events for only the runs, periods and regions that
  a batch of new rows touches.

Every job runs with an ``availableNow`` trigger and a checkpoint folder: a restart
resumes after the last committed batch, neither losing nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon import schemas
from floodecon.sources.floods import model_of, period_of

# Columns that identify one delivered record; copies differ only in landing time.
RECORD_KEY = ["source_file", "date", "lon", "lat", "return_period", "dmg", "pop"]
RECORD_COLUMNS = ["model", "period", *RECORD_KEY, "ingested_at"]
# Largest delay of a row after its file, which the watermarks allow.
MAX_LATENESS = "10 days"
WINDOW = "1 hour"
# Size of the landed files that a micro-batch takes, unless it is told their number.
BATCH_BYTES = 1 << 30


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw cell rows, with the declared schema.

    A micro-batch takes ``files_per_trigger`` files, or else as many as ``BATCH_BYTES`` hold:
    each batch looks through what is stored, so many small files are better taken together.
    """
    reader = spark.readStream.schema(schemas.FLOOD_CELLS)
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)


def _tag(df: DataFrame) -> DataFrame:
    sf = F.col("source_file")
    return df.select(
        model_of(sf).alias("model"),
        period_of(sf).alias("period"),
        "source_file",
        "date",
        F.col("long").alias("lon"),
        "lat",
        "return_period",
        "dmg",
        "pop",
        "ingested_at",
    )


def _null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


class _DistinctRecordsWriter:
    """foreachBatch sink of ``land_cells``; idempotent per batch id."""

    def __init__(self, store: str):
        self.store = store.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = _tag(batch)
        (
            tagged.where(F.col("model").isNull())
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.store}/quarantine")
        )
        fresh = (
            tagged.where(F.col("model").isNotNull())
            .groupBy("model", "period", *RECORD_KEY)
            .agg(F.min("ingested_at").alias("ingested_at"))
            .withColumn("year", F.year("date"))
        )
        new = fresh = fresh.cache()
        touched = [(r.period, r.year) for r in fresh.select("period", "year").distinct().collect()]
        records = f"{self.store}/records"
        try:
            stored = spark.read.schema(schemas.LANDED_RECORDS).parquet(records)
            stored.schema
            have = True
        except Exception:
            have = False
        if have and touched:
            wanted = spark.createDataFrame(touched, "period string, year int")
            earlier = stored.where(F.col("batch_id") < batch_id).join(F.broadcast(wanted), ["period", "year"], "left_semi")
            a, b = fresh.alias("a"), earlier.select(*RECORD_KEY, "ingested_at").alias("b")
            # Damage first: sorting by it tells most records apart, where long paths are much alike.
            known = _null_safe_key(a, b, ["dmg", *[c for c in RECORD_KEY if c != "dmg"]]) & (b["ingested_at"] <= a["ingested_at"])
            new = a.join(b, known, "left_anti")  # an earlier copy of a stored record counts as new
        (
            new.select(*RECORD_COLUMNS, "year")
            .hint("rebalance", "period", "year")  # few files for each folder
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "year", "batch_id")
            .parquet(records)
        )
        fresh.unpersist()


def land_cells(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing stream over every file present, then return the distinct stored records."""
    query = (
        read_landing(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(_DistinctRecordsWriter(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_records(spark, store)


def read_records(spark: SparkSession, store: str) -> DataFrame:
    """The distinct landed records, each with the earliest landing time among its copies."""
    stored = spark.read.schema(schemas.LANDED_RECORDS).parquet(f"{store.rstrip('/')}/records")
    keys = [c for c in RECORD_COLUMNS if c != "ingested_at"]
    return stored.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at")).select(*RECORD_COLUMNS)


class _WindowVersionsWriter:
    """foreachBatch sink of ``landing_counts``: each batch's updated windows in its own partition."""

    def __init__(self, store: str):
        self.store = store.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.store)
        )


def hourly_counts(stream: DataFrame, lateness: str = MAX_LATENESS) -> DataFrame:
    """Rows and damage per run in hourly windows of landing time, with bounded state."""
    return (
        stream.withWatermark("ingested_at", lateness)
        .groupBy(F.window("ingested_at", WINDOW).alias("w"), model_of(F.col("source_file")).alias("model"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("dmg").alias("dmg"))
        .select(F.col("w.start").alias("window_start"), "model", "rows", "dmg")
    )


def landing_counts(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly count stream over every file present; the final count of each window."""
    query = (
        hourly_counts(read_landing(spark, landing, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(_WindowVersionsWriter(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return final_counts(spark, store)


def final_counts(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of every window's counts."""
    versions = spark.read.schema(
        "window_start timestamp, model string, rows bigint, dmg double, batch_id long"
    ).parquet(store)
    latest = F.max_by(F.struct("rows", "dmg"), "batch_id")
    return versions.groupBy("window_start", "model").agg(latest.alias("_v")).select(
        "window_start", "model", F.col("_v.rows").alias("rows"), F.col("_v.dmg").alias("dmg")
    )
