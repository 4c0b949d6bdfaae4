"""Incremental flood events: rebuild only the runs, periods and regions new rows touch.

Events of one (run, period, region) depend on that key's cells alone: date clusters,
spatial clusters and roll-ups never cross keys. Each micro-batch of landed rows is
appended to a cell store (its own ``batch_id`` partition, rewritten whole on replay);
the keys its points fall in are found by the region join of its distinct points; and
the events of exactly those keys are rebuilt from all stored cells and written over
their (period, model, mrio_region) partitions of the event store with dynamic
overwrite. Other keys' events stay as they were, so the store always equals a full
rebuild over the cells landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodecon import schemas
from floodecon.operators import spatial
from floodecon.plans.hazard import DEFAULT_MRIO, DEFAULT_THRESHOLD, RUN_KEYS, FloodInputs
from floodecon.sources.floods import tagged_cells
from floodecon.sources.tables import read_if_written, read_table
from floodecon.streaming.landing import read_landing

EVENT_PARTITIONS = ["period", "model", "mrio_region"]


class _EventRefresher:
    """foreachBatch sink: store the batch's cells, then rebuild the events of the keys it touches."""

    def __init__(self, root: str, store: str, mrio: str, threshold: float):
        self.root = root
        self.store = store.rstrip("/")
        self.mrio = mrio
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells_path = f"{self.store}/cells"
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(cells_path)
        )
        landed = (
            spark.read.schema(T.StructType([*schemas.FLOOD_CELLS.fields, T.StructField("batch_id", T.LongType())]))
            .parquet(cells_path)
            .where(F.col("batch_id") <= batch_id)
            .drop("batch_id")
        )
        new = tagged_cells(batch)
        shapes = read_table(spark, self.root, "region_shapes")
        points = spatial.distinct_points(new)
        regions = spatial.assign_regions(points, shapes, self.mrio).where(F.col("mrio_region").isNotNull())
        touched = (
            new.join(F.broadcast(regions.select("lon", "lat", "mrio_region")), ["lon", "lat"])
            .select(*RUN_KEYS)
            .distinct()
        )
        touched = touched.cache()
        if touched.limit(1).count() == 0:
            touched.unpersist()
            return
        fi = FloodInputs(spark, self.root, self.mrio, self.threshold, raw=landed, keys=touched)
        events = fi.events()
        (
            events.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*EVENT_PARTITIONS)
            .parquet(f"{self.store}/events")
        )
        # Every rebuilt key records whether it still has events: a key whose events all
        # fell below the threshold keeps stale rows in its partition, which readers skip.
        have = events.select(*RUN_KEYS).distinct().withColumn("has_events", F.lit(True))
        (
            touched.join(have, RUN_KEYS, "left")
            .select(*RUN_KEYS, F.coalesce("has_events", F.lit(False)).alias("has_events"), F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.store}/rebuilt")
        )
        touched.unpersist()


def refresh_events(
    spark: SparkSession,
    root: str,
    landing: str,
    store: str,
    checkpoint: str,
    mrio: str = DEFAULT_MRIO,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the refresh over every landed file, then return the current events.

    ``root`` holds the region and protection shapes; cells come from ``landing``.
    """
    query = (
        read_landing(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(_EventRefresher(root, store, mrio, threshold))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_events(spark, store)


def current_events(spark: SparkSession, store: str) -> DataFrame:
    """Events in the store, less keys whose latest rebuild left no event above the threshold."""
    store = store.rstrip("/")
    rebuilt = spark.read.parquet(f"{store}/rebuilt")
    latest = rebuilt.groupBy(*RUN_KEYS).agg(F.max_by("has_events", "batch_id").alias("has_events"))
    gone = latest.where(~F.col("has_events")).select(*RUN_KEYS)
    events = read_if_written(spark, f"{store}/events")
    if events is None:
        return spark.createDataFrame([], "model string, period string, event_id string, mrio_region string")
    return events.join(gone, RUN_KEYS, "left_anti")
