"""How regions relate through floods: shared flood days, and damage shared by two region schemes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small
from floodecon.operators import spatial
from floodecon.plans.hazard import DEFAULT_MRIO, POINT_BROADCAST_ROWS, FloodInputs, dedupe_cell_days
from floodecon.sources.floods import HISTORIC, PROJECTED

# Calendar years that the climate runs of each period simulate, first and last.
SIMULATED_YEARS = {HISTORIC: (1970, 2015), PROJECTED: (2006, 2130)}


def flood_days(cells: DataFrame) -> DataFrame:
    """Each region's flood days: one row per period, model, date and region, with the day's damage.

    ``cells`` has one row per run, day and point, with its region; days outside the period's
    simulated years and cells without a region are left out.
    """
    within = [(F.col("period") == p) & F.year("date").between(*years) for p, years in SIMULATED_YEARS.items()]
    kept = cells.where(F.col("mrio_region").isNotNull() & (within[0] | within[1]))
    return kept.groupBy("period", "model", "date", "mrio_region").agg(F.sum("dmg").alias("dmg"))


def joint_flood_days(days: DataFrame, models: DataFrame) -> DataFrame:
    """Pairs of regions that flood on the same days, against what independent floods would share.

    ``days`` is as :func:`flood_days` returns it; ``models`` has the distinct (period, model)
    of all runs. A day of one run meets itself only, so a join group holds at most one row per
    region of the scheme, however many cells flood.
    """
    sides = [
        days.select("period", "model", "date", F.col("mrio_region").alias(f"region_{s}"), F.col("dmg").alias(f"dmg_{s}")) for s in "ab"
    ]
    joint = (
        sides[0]
        .join(sides[1], ["period", "model", "date"])
        .where("region_a < region_b")
        .groupBy("period", "region_a", "region_b")
        .agg(F.count("*").alias("joint_days"), F.sum(F.col("dmg_a") + F.col("dmg_b")).alias("joint_dmg"))
    )
    single = days.groupBy("period", "mrio_region").agg(F.count("*").alias("n"))
    for s in "ab":
        joint = joint.join(single.select("period", F.col("mrio_region").alias(f"region_{s}"), F.col("n").alias(f"days_{s}")), ["period", f"region_{s}"])
    first, last = ([F.when(F.col("period") == p, F.lit(years[k])) for p, years in SIMULATED_YEARS.items()] for k in (0, 1))
    calendar = F.datediff(F.make_date(F.coalesce(*last) + 1, F.lit(1), F.lit(1)), F.make_date(F.coalesce(*first), F.lit(1), F.lit(1)))
    simulated = models.groupBy("period").agg(F.count("*").alias("n_models")).withColumn("simulated", F.col("n_models") * calendar)
    expected = F.col("days_a").cast("double") * F.col("days_b") / F.col("simulated")
    return (
        joint.join(F.broadcast(simulated), "period")
        .withColumn("expected_days", expected)
        .select(
            "period", "region_a", "region_b", "days_a", "days_b", "joint_days", "expected_days",
            (F.col("joint_days") / F.col("expected_days")).alias("lift"), "joint_dmg",
        )
    )


def co_flooded_regions(spark: SparkSession, root: str, mrio: str = DEFAULT_MRIO) -> DataFrame:
    """Regions that flood on the same days more often than chance would have it.

    Repeated deliveries of a cell-day count once, and cells that flood protection shields not at all.
    """
    inputs = FloodInputs(spark, root, mrio)
    lookup = broadcast_if_small(inputs.regions.select("lon", "lat", "mrio_region"), POINT_BROADCAST_ROWS)
    flooded = inputs.unprotected(dedupe_cell_days(spark, root)).join(lookup, ["lon", "lat"])
    return joint_flood_days(flood_days(flooded), inputs.cells.select("period", "model").distinct())


def crosswalk(points: DataFrame) -> DataFrame:
    """Pairs of regions of two schemes with common points, and the share of each one's damage they hold.

    ``points`` has one row per point: from_region and to_region (null where the scheme has
    none), cell_days and dmg. A share is null where the region has no damage.
    """
    pairs = points.groupBy("from_region", "to_region").agg(
        F.count("*").alias("points"), F.sum("cell_days").alias("cell_days"), F.sum("dmg").alias("dmg")
    )
    found = pairs.where("from_region is not null and to_region is not null")
    for side in ("from", "to"):
        total = points.groupBy(f"{side}_region").agg(F.sum("dmg").alias("total"))
        share = F.when(F.col("total") != 0, F.col("dmg") / F.col("total"))
        found = found.join(total, f"{side}_region").withColumn(f"{side}_share", share).drop("total")
    return found.select("from_region", "to_region", "points", "cell_days", "dmg", "from_share", "to_share")


def build_region_crosswalk(spark: SparkSession, root: str, source: str = DEFAULT_MRIO, target: str = "mry") -> DataFrame:
    """Relate the regions of two IO datasets by the flood damage they share."""
    inputs = FloodInputs(spark, root, source)
    points = dedupe_cell_days(spark, root).groupBy("lon", "lat").agg(F.count("*").alias("cell_days"), F.sum("dmg").alias("dmg"))
    for name, mrio in (("from_region", source), ("to_region", target)):
        regions = spatial.assign_regions(inputs.points, inputs.region_shapes, mrio)
        points = points.join(regions.select("lon", "lat", F.col("mrio_region").alias(name)), ["lon", "lat"], "left")
    return crosswalk(points)
