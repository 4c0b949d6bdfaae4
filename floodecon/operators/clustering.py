"""Clustering of flood cell-days in time, then in space.

Both steps are single-linkage clusterings with a distance limit, i.e. the connected
components of the graph linking items at most ``eps`` apart:

* in time, distinct flood days of one run and region chain when at most 4 days apart;
  on a sorted axis that is a gap test, done with ``lag`` and a running sum;
* in space, distinct points of one date cluster link when at most 50 km apart on the
  sphere. Points are bucketed into cubes of a 3-D grid on the unit sphere whose
  diagonal equals the chord of 50 km, so all points of one cube are linked; cube
  pairs are linked when any of their points are; the components of the cube graph
  come from :mod:`floodecon.operators.components`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small, checkpoint, look_up
from floodecon.functions import geo
from floodecon.operators.components import connected_components

DATE_EPS_DAYS = 4
COORD_EPS_KM = 50.0
SINGLE_ROW_LABEL = "u"
# Rows of the date cluster lookup above which it is shuffled, not broadcast.
DATE_BLOCK_ROWS = 1_000_000
# Distinct points above which their cubes are shuffled to them, not broadcast.
PLACE_ROWS = 2_000_000

# Bits per axis of a cube id; offsets keep indices non-negative.
_AXIS_BITS = 21
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)


def date_blocks(cells: DataFrame, keys: list[str], eps_days: int = DATE_EPS_DAYS) -> DataFrame:
    """Date clusters per ``keys`` and 64 days: a day more than ``eps_days`` after the previous starts one.

    Returns keys, _block, and bits for its days with cells (``_days``) and for those that start
    a cluster (``_firsts``), and the number of the last cluster before it (``_before``). The
    calendar bounds the rows, so repeated rows and hot points are combined where they lie.
    """
    days = cells.groupBy(*keys, F.shiftright("day_n", 6).alias("_block")).agg(
        F.bit_or(F.expr("shiftleft(1L, day_n & 63)")).alias("_days"), F.min("day_n").alias("_low"), F.max("day_n").alias("_high")
    )
    followed = F.lit(0).cast("long")  # days with another one shortly before them in the block
    for step in range(1, min(eps_days, 63) + 1):
        followed = followed.bitwiseOR(F.shiftleft("_days", step))
    w = Window.partitionBy(*keys).orderBy("_block")
    carried = F.when(F.col("_low") - F.lag("_high").over(w) <= eps_days, F.expr("shiftleft(1L, _low & 63)")).otherwise(F.lit(0).cast("long"))
    starts = days.withColumn("_firsts", F.col("_days").bitwiseAND(F.bitwise_not(followed.bitwiseOR(carried))))
    upto = F.sum(F.bit_count("_firsts")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return starts.select(*keys, "_block", "_days", "_firsts", (upto - F.bit_count("_firsts") - 1).cast("int").alias("_before"))


def _cluster_of(day: str) -> Column:
    """Cluster of a day (0 to 63) of a block."""
    return (F.col("_before") + F.bit_count(F.expr(f"shiftleft(_firsts, 63 - ({day}))"))).cast("int").alias("date_cluster")


def days_of_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Date cluster per (keys, day_n), from the result of :func:`date_blocks`."""
    days = blocks.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(63)))).where(F.getbit("_days", "_day") == 1)
    return days.select(*keys, (F.shiftleft("_block", 6) + F.col("_day")).alias("day_n"), _cluster_of("_day"))


def cluster_dates(cells: DataFrame, keys: list[str], eps_days: int = DATE_EPS_DAYS) -> DataFrame:
    """Date cluster per (keys, day_n): a day more than ``eps_days`` after the previous starts one."""
    return days_of_blocks(date_blocks(cells, keys, eps_days), keys)


def with_date_cluster(cells: DataFrame, clusters: DataFrame, keys: list[str]) -> DataFrame:
    """Cell rows with the date cluster of their day, from the result of :func:`cluster_dates` or :func:`date_blocks`.

    The clusters are looked up in a table with one row per 64 days of a run and region, which
    the calendar bounds. Further columns of blocks are added to the rows.
    """
    block = F.shiftright("day_n", 6).alias("_block")
    if "_block" not in clusters.columns:
        firsts = clusters.groupBy(*keys, block, "date_cluster").agg(F.min(F.col("day_n").bitwiseAND(63)).alias("_day"))
        clusters = checkpoint(firsts.groupBy(*keys, "_block").agg(
            (F.min("date_cluster") - 1).alias("_before"), F.bit_or(F.expr("shiftleft(1L, _day)")).alias("_firsts")
        ))
    found = look_up(cells.select("*", block), clusters.drop("_days"), [*keys, "_block"], DATE_BLOCK_ROWS)
    return found.withColumn("date_cluster", _cluster_of("day_n & 63")).drop("_block", "_before", "_firsts")


def _chord(eps_km: float) -> float:
    return 2.0 * math.sin(eps_km / (2.0 * geo.EARTH_RADIUS_KM))


def _cube_index(u: Column, side: float) -> Column:
    return F.floor(u / side).cast("long")


def _cube_id(ix: Column, iy: Column, iz: Column) -> Column:
    off = F.lit(_AXIS_OFFSET)
    return (
        F.shiftleft(ix + off, 2 * _AXIS_BITS) + F.shiftleft(iy + off, _AXIS_BITS) + (iz + off)
    )


def cluster_coords(
    rows: DataFrame, group: list[str], eps_km: float = COORD_EPS_KM
) -> DataFrame:
    """Spatial cluster label per (group, lon, lat) within each group of cell rows.

    ``rows`` are cell rows with the group columns, day_n, lon and lat (repeats counted).
    A group of exactly one row is labelled `u`; otherwise components are numbered
    from `0` by earliest day_n, then smallest lon, then smallest lat.
    """
    points = rows.groupBy(*group, "lon", "lat").agg(
        F.min("day_n").alias("first_day"), F.count(F.lit(1)).alias("n_rows")
    )
    return cluster_points(checkpoint(points), group, eps_km).select(*group, "lon", "lat", "coord_cluster")


def _node_bit(node: str) -> Column:
    """One of 64 bits that stands for a cube."""
    return F.expr(f"shiftleft(1L, cast(xxhash64({node}) & 63 as int))")


def cluster_points(points: DataFrame, group: list[str], eps_km: float = COORD_EPS_KM) -> DataFrame:
    """``points`` with the labels of :func:`cluster_coords` as ``coord_cluster``.

    ``points`` is read several times, so it should be stored. It has one row per group, lon and
    lat, with the first day_n as ``first_day``, the number of cell rows as ``n_rows``, and any
    other columns, which are kept.
    """
    chord = _chord(eps_km)
    side = chord / math.sqrt(3.0)
    ix, iy, iz = (_cube_index(u, side) for u in geo.unit_vector(F.col("lon"), F.col("lat")))
    # The points lie on a grid that bounds their number, so each is placed once for all groups.
    places = checkpoint(points.select("lon", "lat").distinct().select("lon", "lat", ix.alias("ix"), iy.alias("iy"), iz.alias("iz")))
    places = places.withColumn("node", _cube_id(F.col("ix"), F.col("iy"), F.col("iz")))
    placed = points.join(broadcast_if_small(places.select("lon", "lat", "node"), PLACE_ROWS), ["lon", "lat"])

    # Cubes more than two steps apart on an axis are farther than the chord. Which cubes are
    # neighbours is found once for all groups, each pair from its smaller cube.
    reach = range(-2, 3)
    offsets = [(x, y, z) for x in reach for y in reach for z in reach if (x, y, z) > (0, 0, 0)]
    cubes = places.select("node", "ix", "iy", "iz").distinct()
    off = F.explode(F.array(*[F.array(*map(F.lit, o)) for o in offsets])).alias("o")
    beside = _cube_id(F.col("ix") + F.col("o")[0], F.col("iy") + F.col("o")[1], F.col("iz") + F.col("o")[2])
    beside = cubes.select("node", "ix", "iy", "iz", off).select(F.col("node").alias("src"), beside.alias("dst"))
    beside = checkpoint(beside.join(cubes.select(F.col("node").alias("dst")), "dst", "left_semi").withColumn("bit", _node_bit("dst")))

    # One row per group and cube with its points, so that a pair of cubes ends at its first link.
    # ``seen`` has the bits of the group's cubes: most neighbours that a group lacks are passed over by it.
    whole = Window.partitionBy(*group)
    filled = placed.select(*group, "node", "lon", "lat", "first_day", "n_rows").repartition(*group).groupBy(*group, "node").agg(
        F.collect_list(F.struct("lon", "lat")).alias("at"),
        F.min("first_day").alias("d"), F.min("lon").alias("x"), F.min("lat").alias("y"), F.sum("n_rows").alias("n_rows"),
    )
    filled = checkpoint(filled.withColumn("seen", F.bit_or(_node_bit("node")).over(whole)))
    a = filled.select(F.col("node").alias("src"), *group, F.col("at").alias("at1"), "seen")
    b = filled.select(F.col("node").alias("dst"), *group, F.col("at").alias("at2"))
    reach_deg = math.degrees(eps_km / geo.EARTH_RADIUS_KM) * (1 + 1e-9)  # latitudes further apart need no distance

    def linked_points(p: Column, q: Column) -> Column:
        return (F.abs(p["lat"] - q["lat"]) <= reach_deg) & (geo.haversine_km(p["lon"], p["lat"], q["lon"], q["lat"]) <= eps_km)

    near = F.exists("at1", lambda p: F.exists("at2", lambda q: linked_points(p, q)))
    pairs = a.join(broadcast_if_small(beside), "src").where(F.col("seen").bitwiseAND(F.col("bit")) != 0).drop("seen", "bit")
    edges = pairs.join(b, ["dst", *group]).where(near).select(*group, "src", "dst")
    linked = connected_components(edges, group)

    labelled = filled.select(*group, "node", "d", "x", "y", "n_rows").join(linked, ["node", *group], "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node")).repartition(*group)
    one = Window.partitionBy(*group, "component")
    labelled = labelled.withColumns({c: F.min(c).over(one) for c in "dxy"})
    number = (F.dense_rank().over(whole.orderBy("d", "x", "y", "component")) - 1).cast("string")
    label = F.when(F.sum("n_rows").over(whole) == 1, F.lit(SINGLE_ROW_LABEL)).otherwise(number)
    labels = checkpoint(labelled.select(*group, "node", label.alias("coord_cluster")))
    return placed.join(labels, ["node", *group]).drop("node")
