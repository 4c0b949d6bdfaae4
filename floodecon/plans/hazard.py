"""Queries over the stored flood cells and polygon layers: regions, clusters and events.

Each public function takes a session and the folder of stored tables. The
``FloodInputs`` builder defines the shared stages once per query plan: tagged cells,
distinct points with their region and protection, date and spatial clusters, and the
event roll-ups.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small, checkpoint, stored
from floodecon.operators import clustering, events, spatial
from floodecon.sources.floods import tagged_cells
from floodecon.sources.tables import read_table

DEFAULT_MRIO = "mrx"
DEFAULT_THRESHOLD = 100_000.0
RUN_KEYS = ["model", "period", "mrio_region"]
CLUSTER_KEYS = ["model", "period", "mrio_region", "date_cluster"]
EVENT_PARTS = ["model", "mrio_region", "date_cluster", "coord_cluster"]
ROLLED_COLUMNS = [
    "model", "period", "event_id", "mrio", "mrio_region", "lon", "lat", "return_period", "return_period_std",
    "date_start", "date_end", "time_extent", "dmg", "pop",
]
EVENT_FIGURES = [
    "lon", "lat", "return_period", "return_period_max", "date_start", "date_end", "time_extent", "total_event_dmg", "affected_pop",
]
# Distinct grid points a cell-level join broadcasts after counting them (the grid bounds them).
POINT_BROADCAST_ROWS = 2_000_000


class FloodInputs:
    """Stages from raw cell-days to events, defined lazily over one folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mrio: str = DEFAULT_MRIO,
        threshold: float = DEFAULT_THRESHOLD,
        period: str | None = None,
        raw: DataFrame | None = None,
        keys: DataFrame | None = None,
    ):
        """``raw`` replaces the stored flood_cells table (for example, cells landed so
        far); ``keys`` (model, period, mrio_region) restricts clustering and events to
        those runs, periods and regions, which are independent of all others."""
        self.spark = spark
        self.root = root
        self.mrio = mrio
        self.threshold = threshold
        self.period = period
        self.keys = keys
        self.raw = raw if raw is not None else read_table(spark, root, "flood_cells")

    @cached_property
    def cells(self) -> DataFrame:
        """Tagged cell rows, of the chosen period if there is one."""
        cells = tagged_cells(self.raw)
        return cells if self.period is None else cells.where(F.col("period") == self.period)

    @cached_property
    def points(self) -> DataFrame:
        """Distinct points of every stored row, or of the chosen period's cells.

        Bounded by the hazard grid, not by the number of cell-days, and read by several
        joins, so it is materialised once.
        """
        if self.period is None:
            return checkpoint(spatial.distinct_points(self.raw, "long", "lat"))
        return checkpoint(spatial.distinct_points(self.cells))

    @cached_property
    def region_shapes(self) -> DataFrame:
        return read_table(self.spark, self.root, "region_shapes")

    @cached_property
    def protection_shapes(self) -> DataFrame:
        return read_table(self.spark, self.root, "protection_shapes")

    @cached_property
    def regions(self) -> DataFrame:
        """One region (or nulls) per distinct point; materialised once, it is reused widely."""
        return checkpoint(spatial.assign_regions(self.points, self.region_shapes, self.mrio))

    @cached_property
    def protection(self) -> DataFrame:
        return checkpoint(spatial.attach_protection(self.points, self.protection_shapes))

    def cells_with_region(self) -> DataFrame:
        """Every tagged cell row with its point's region (null when none).

        The point table is broadcast when counting proves it small, so the hot grid
        point's rows never meet in one join partition; beyond that size the join is
        shuffled and adaptive execution splits the skewed partition.
        """
        lookup = broadcast_if_small(self.regions.select("lon", "lat", "mrio_region"), POINT_BROADCAST_ROWS)
        return self.cells.join(lookup, ["lon", "lat"], "left")

    def _regional(self, lookup: DataFrame, *more: str) -> DataFrame:
        """Cell rows within a region, which ``lookup`` gives for each point, with ``more`` of its columns."""
        cells = self.cells.join(broadcast_if_small(lookup.where(F.col("mrio_region").isNotNull()), POINT_BROADCAST_ROWS), ["lon", "lat"])
        if self.keys is not None:
            cells = cells.join(broadcast_if_small(self.keys.select(*RUN_KEYS)), RUN_KEYS, "left_semi")
        return cells.select(*RUN_KEYS, "date", "day_n", "lon", "lat", "return_period", "dmg", "pop", *more)

    @cached_property
    def regional_cells(self) -> DataFrame:
        """Cell rows within a region. They are looked up anew for each use, which costs less than storing them."""
        return self._regional(self.regions.select("lon", "lat", "mrio_region"))

    @cached_property
    def date_blocks(self) -> DataFrame:
        """Date clusters by run, period, region and 64 days."""
        return checkpoint(clustering.date_blocks(self.regional_cells, RUN_KEYS))

    @cached_property
    def date_clusters(self) -> DataFrame:
        return clustering.days_of_blocks(self.date_blocks, RUN_KEYS)

    @cached_property
    def clustered_rows(self) -> DataFrame:
        """Regional cell rows with their date cluster."""
        return clustering.with_date_cluster(self.regional_cells, self.date_blocks, RUN_KEYS)

    @cached_property
    def runs(self) -> DataFrame:
        """A number for each run, period and region, which sorts and joins take for their names."""
        runs = self.date_blocks.select(*RUN_KEYS).distinct().coalesce(1)  # as many as runs and regions
        return broadcast_if_small(checkpoint(runs.withColumn("run", F.monotonically_increasing_id())))

    @cached_property
    def located(self) -> DataFrame:
        """Each point of a date cluster (``group``) with its spatial cluster and the summary of its unprotected cell-days.

        Clustering uses all cells. Both come from one pass over the cell rows; ``n_open`` counts the unprotected ones.
        """
        grid = self.regions.select("lon", "lat", "mrio_region").join(self.protection.select("lon", "lat", "protection_level"), ["lon", "lat"], "left")
        rows = clustering.with_date_cluster(self._regional(grid, "protection_level"), self.date_blocks.join(self.runs, RUN_KEYS), RUN_KEYS)
        group = (F.shiftleft("run", 32) + F.col("date_cluster")).alias("group")
        is_open = ~spatial.is_protected()
        points = rows.select(group, "day_n", "date", "lon", "lat", "return_period", "dmg", "pop", "protection_level").groupBy("group", "lon", "lat").agg(
            F.min("day_n").alias("first_day"), F.count(F.lit(1)).alias("n_rows"), F.count_if(is_open).alias("n_open"),
            *events.cell_summary(is_open),
        )
        return clustering.cluster_points(stored(points, "flooded-points"), ["group"])

    def named(self, rows: DataFrame) -> DataFrame:
        """Rows with the run, region and date cluster that ``group`` stands for."""
        date_cluster = F.col("group").bitwiseAND((1 << 32) - 1).cast("int")
        return rows.withColumns({"run": F.shiftright("group", 32), "date_cluster": date_cluster}).join(self.runs, "run")

    @cached_property
    def coord_clusters(self) -> DataFrame:
        """Spatial cluster of every point of a date cluster."""
        return self.named(self.located.select("group", "lon", "lat", "coord_cluster")).select(*CLUSTER_KEYS, "lon", "lat", "coord_cluster")

    def cell_events(self) -> DataFrame:
        """Every regional cell row with its event id (clustering uses all cells)."""
        return self.clustered_rows.join(self.coord_clusters, ["lon", "lat", *CLUSTER_KEYS]).withColumn("event_id", events.event_id(*map(F.col, EVENT_PARTS)))

    @cached_property
    def protection_lookup(self) -> DataFrame:
        return broadcast_if_small(self.protection.select("lon", "lat", "protection_level"), POINT_BROADCAST_ROWS)

    def unprotected(self, cells: DataFrame) -> DataFrame:
        return spatial.drop_protected(cells, self.protection_lookup)

    def rollup_cells(self) -> DataFrame:
        """One row per event and point with unprotected cell-days."""
        cells = self.named(self.located.where("n_open > 0"))
        return cells.withColumns({"event_id": events.event_id(*map(F.col, EVENT_PARTS)), "mrio": F.lit(self.mrio)}).select(*ROLLED_COLUMNS)

    @cached_property
    def rollup_events(self) -> DataFrame:
        """One row per event. Events get their names after the roll-up, as they have many cells."""
        found = self.named(events.rollup_events(self.located.where("n_open > 0"), ["group", "coord_cluster"]))
        found = found.withColumns({"event_id": events.event_id(*map(F.col, EVENT_PARTS)), "mrio": F.lit(self.mrio)})
        return checkpoint(found.select(*events.EVENT_COLUMNS, *EVENT_FIGURES))

    def events(self) -> DataFrame:
        """Thresholded events of both periods with their damage split."""
        return events.split_damage(events.filter_min_damage(self.rollup_events, self.threshold))

    def rebased(self) -> DataFrame:
        return events.rebase_periods(self.events())


def project_points(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct flooded point in Web Mercator metres."""
    from floodecon.functions import geo

    pts = FloodInputs(spark, root).points
    return pts.select("lon", "lat", geo.mercator_x(F.col("lon")).alias("x"), geo.mercator_y(F.col("lat")).alias("y"))


def join_within(spark: SparkSession, root: str, mrio: str = DEFAULT_MRIO) -> DataFrame:
    """Every (distinct point, containing region polygon) of one IO dataset; nulls when none."""
    fi = FloodInputs(spark, root, mrio)
    shapes = fi.region_shapes.where(F.col("mrio") == mrio).select("polygon_id", "mrio_region", "geometry")
    return spatial.join_within(fi.points, shapes, ["mrio_region"])


def join_nearest(spark: SparkSession, root: str, mrio: str = DEFAULT_MRIO, limit_m: float = spatial.REGION_LIMIT_M) -> DataFrame:
    """For points outside every region polygon, the nearest polygons within the limit."""
    fi = FloodInputs(spark, root, mrio)
    shapes = fi.region_shapes.where(F.col("mrio") == mrio).select("polygon_id", "mrio_region", "geometry")
    inside = spatial.join_within(fi.points, shapes, []).where(F.col("polygon_id").isNotNull()).select("lon", "lat")
    outside = fi.points.join(inside, ["lon", "lat"], "left_anti")
    return spatial.join_nearest(outside, shapes, ["mrio_region"], limit_m).select(
        "lon", "lat", "polygon_id", "mrio_region", "distance_m"
    )


def assign_regions(spark: SparkSession, root: str, mrio: str = DEFAULT_MRIO) -> DataFrame:
    """Exactly one region per distinct point: containing, else nearest within 30,410 m."""
    return FloodInputs(spark, root, mrio).regions


def attach_protection(spark: SparkSession, root: str) -> DataFrame:
    """Protection area and level per distinct point, nearest within 30,000 m as fallback."""
    return FloodInputs(spark, root).protection


def join_cardinality_audit(spark: SparkSession, root: str, mrio: str = DEFAULT_MRIO, strict: bool = False) -> DataFrame:
    """Points contained in no region polygon or in several, with their cell counts."""
    fi = FloodInputs(spark, root, mrio)
    shapes = fi.region_shapes.where(F.col("mrio") == mrio).select("polygon_id", "geometry")
    counts = spatial.within_counts(fi.points, shapes).where(F.col("n_within") != 1)
    n_cells = fi.raw.groupBy(F.col("long").alias("lon"), F.col("lat")).agg(F.count(F.lit(1)).alias("n_cells"))
    report = counts.join(n_cells, ["lon", "lat"]).select("lon", "lat", "n_within", "n_cells")
    if strict:
        bad = report.where(F.col("n_within") > 1).limit(5).collect()
        if bad:
            raise ValueError(f"points inside several region polygons: {[(r.lon, r.lat) for r in bad]}")
    return report


def drop_protected(spark: SparkSession, root: str) -> DataFrame:
    """Tagged cell rows not shielded by their protection level, with the level."""
    fi = FloodInputs(spark, root)
    return fi.unprotected(fi.cells).select(
        "model", "period", "date", "lon", "lat", "return_period", "dmg", "pop", "protection_level", "protected"
    )


def cluster_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date cluster of every (run, period, region, day) with flooded cells."""
    return FloodInputs(spark, root).date_clusters


def cluster_coords(spark: SparkSession, root: str) -> DataFrame:
    """Spatial cluster label of every distinct point of every date cluster."""
    return FloodInputs(spark, root).coord_clusters


def event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event id of every distinct regional (run, period, region, date, point)."""
    return (
        FloodInputs(spark, root)
        .cell_events()
        .select("model", "period", "mrio_region", "date", "lon", "lat", "event_id")
        .distinct()
    )


def rollup_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and flooded cell over its unprotected cell-days."""
    return FloodInputs(spark, root).rollup_cells()


def rollup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event over its flooded cells."""
    return FloodInputs(spark, root).rollup_events


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Start year, end year and span of every event."""
    return events.event_calendar(FloodInputs(spark, root).rollup_events)


def filter_min_damage(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Events with total damage strictly above the threshold."""
    return events.filter_min_damage(FloodInputs(spark, root).rollup_events, threshold).select(
        "model", "period", "event_id", "mrio_region", "total_event_dmg"
    )


def split_damage(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Thresholded events with damage split by asset type and capital damage."""
    return FloodInputs(spark, root, threshold=threshold).events().select(
        "model", "period", "event_id", "total_event_dmg", "residential_dmg", "industrial_dmg",
        "commercial_dmg", "infrastructure_dmg", "capital_dmg",
    )


def rebase_periods(spark: SparkSession, root: str) -> DataFrame:
    """Events of both periods after moving early projected ones to the historic set."""
    return FloodInputs(spark, root).rebased().select("source_period", "period", "model", "event_id", "date_start")


def select_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebased events in each standard slice of start years; each slice is also written as a dataset.

    The rebased catalogue is materialised once; every slice is a date-range filter on
    it, and the returned rows are the stored slices read back.
    """
    from floodecon.config import run_dir
    from floodecon.sources import datasets

    base = out or run_dir(spark, "slices")
    rebased = checkpoint(FloodInputs(spark, root).rebased())
    parts = []
    for lo, hi in events.PERIOD_SLICES:
        name = f"{lo}-{hi}"
        cut = events.select_period(rebased, lo, hi)
        datasets.write_dataset(cut, f"{base}/slice_{lo}_{hi}", name)
        kept, _ = datasets.read_dataset(spark, f"{base}/slice_{lo}_{hi}")
        parts.append(kept.select(F.lit(name).alias("slice"), "source_period", "model", "event_id", "date_start"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def regional_flood_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Yearly cell-days, distinct points, damage, population and peak return period per region."""
    cells = FloodInputs(spark, root).cells_with_region()
    return cells.groupBy("model", "period", "mrio_region", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("cell_days"),
        F.countDistinct("lon", "lat").alias("points"),
        F.sum("dmg").alias("dmg"),
        F.sum("pop").alias("pop"),
        F.max("return_period").alias("max_return_period"),
    )


def top_flooded_points(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most often flooded points of each region (null region included)."""
    fi = FloodInputs(spark, root)
    per_point_day = fi.cells.groupBy("lon", "lat", "model", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_point = per_point_day.groupBy("lon", "lat").agg(
        F.count(F.lit(1)).alias("flood_days"), F.sum("_n").alias("cell_days")
    )
    ranked = per_point.join(fi.regions.select("lon", "lat", "mrio_region"), ["lon", "lat"], "left")
    w = Window.partitionBy("mrio_region").orderBy(F.desc("flood_days"), "lon", "lat")
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("mrio_region", "rank", "lon", "lat", "flood_days", "cell_days")
    )


def approx_region_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of cell-day damage per region and period (rank error 1/accuracy)."""
    cells = FloodInputs(spark, root).cells_with_region().where(F.col("mrio_region").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = cells.groupBy("mrio_region", "period").agg(
        F.percentile_approx("dmg", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "mrio_region",
        "period",
        F.posexplode("_v").alias("_i", "value"),
        "n",
    ).select("mrio_region", "period", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value", "n")


def approx_flooded_points(spark: SparkSession, root: str, lg_entries: int = 14) -> DataFrame:
    """Distinct flooded points per region and year from a mergeable theta sketch.

    The sketch keeps every hash below 2**lg_entries distinct points, so small counts
    are exact; above that the relative error is about 1 / sqrt(2**lg_entries).
    """
    cells = FloodInputs(spark, root).cells_with_region()
    key = F.xxhash64("lon", "lat")
    agg = cells.groupBy("mrio_region", F.year("date").alias("year")).agg(
        F.theta_sketch_agg(key, lg_entries).alias("_s"), F.count(F.lit(1)).alias("cell_days")
    )
    return agg.select("mrio_region", "year", F.theta_sketch_estimate("_s").cast("long").alias("points"), "cell_days")


def dedupe_cell_days(spark: SparkSession, root: str) -> DataFrame:
    """One record per run, period, day and point: the latest delivery wins.

    Ties break by larger damage, then larger return period and population (nulls
    lowest). A max over a struct keeps this a partial aggregation, so hot points are
    combined map-side instead of sorting their rows in one task.
    """
    cells = FloodInputs(spark, root).cells
    best = F.max(F.struct("ingested_at", "dmg", "return_period", "pop")).alias("_b")
    return cells.groupBy("model", "period", "date", "lon", "lat").agg(best, F.count(F.lit(1)).alias("copies")).select(
        "model", "period", "date", "lon", "lat",
        F.col("_b.return_period").alias("return_period"), F.col("_b.dmg").alias("dmg"), F.col("_b.pop").alias("pop"),
        F.col("_b.ingested_at").alias("ingested_at"), "copies",
    )
