"""Spatial joins of flooded points to polygon layers, planned as grid equi-joins.

Polygons are cut up before any point meets them. Each ring edge is listed under the grid
cells it touches, and each ring under the cells whose lower left corner it surrounds. A
point joins the rows of its own cell alone: the corner's side of a ring, changed by the
edges between corner and point, is the point's side. A cell wholly inside a polygon has one
row, whatever the outline's length, and a large outline is spread over its cells.

Joins work on *distinct* points, which are bounded by the hazard grid however many
cell-days arrive; results join back to the cell-days afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small
from floodecon.functions import geo

# Grid cell of the containment join, degrees.
WITHIN_CELL_DEG = 1.0
# Grid cell of the nearest-polygon join, projected metres.
NEAREST_CELL_M = 100_000.0
# Fallback distance limits, projected metres.
REGION_LIMIT_M = 30_410.0
PROTECTION_LIMIT_M = 30_000.0
# Cells take in edges this close to them, degrees: far more than rounding can move an edge.
CELL_PAD_DEG = 1e-9
EDGE = ["ax", "ay", "bx", "by"]
# Pieces of polygons in grid cells above which the polygon side is shuffled, not broadcast.
POLYGON_CELL_ROWS = 500_000


def distinct_points(cells: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row per distinct (lon, lat), aggregated map-side first."""
    return cells.select(F.col(lon).alias("lon"), F.col(lat).alias("lat")).distinct()


def _grid_cells(lo: F.Column, hi: F.Column, size: float) -> F.Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def _ring_edges(polygons: DataFrame, attrs: list[str]) -> DataFrame:
    """Every ring edge, from (ax, ay) to (bx, by), with its ``part`` and ``ring`` (0: the outer one)."""
    parts = polygons.select("polygon_id", *attrs, F.posexplode("geometry").alias("part", "_rings"))
    rings = parts.select("polygon_id", *attrs, "part", F.posexplode("_rings").alias("ring", "_v"))
    following = F.concat(F.slice("_v", 2, F.size("_v")), F.slice("_v", 1, 1))
    edges = rings.select("polygon_id", *attrs, "part", "ring", F.explode(F.arrays_zip(F.col("_v").alias("a"), following.alias("b"))).alias("e"))
    return edges.select("polygon_id", *attrs, "part", "ring", *(F.col(f"e.{end}.{axis}").alias(end + axis) for end in "ab" for axis in "xy"))


def polygon_segments(polygons: DataFrame, attrs: list[str]) -> DataFrame:
    """Every ring edge of every polygon, projected to Web Mercator metres: (polygon_id, attrs, ax, ay, bx, by)."""
    return _ring_edges(polygons.withColumn("geometry", geo.project_geometry(F.col("geometry"))), attrs).drop("part", "ring")


def _x_at(y: F.Column) -> F.Column:
    """Where the line through an edge is at height ``y``; null for level edges."""
    return F.try_divide((F.col("bx") - F.col("ax")) * (y - F.col("ay")), F.col("by") - F.col("ay")) + F.col("ax")


def _crosses(x: F.Column, y: F.Column) -> F.Column:
    """Whether an edge crosses the ray from (x, y) towards greater x."""
    return ((F.col("ay") > y) != (F.col("by") > y)) & (x < _x_at(y))


def polygon_pieces(polygons: DataFrame, cell_deg: float) -> DataFrame:
    """Polygon rings by grid cell (cx, cy): edges that touch it, and a row without an edge if its corner is inside."""
    edges = _ring_edges(polygons, [])
    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    rows = edges.withColumn("cy", F.explode(_grid_cells(low - CELL_PAD_DEG, high + CELL_PAD_DEG, cell_deg)))
    bottom = F.col("cy") * F.lit(cell_deg)
    ends = [F.greatest(low, bottom - CELL_PAD_DEG), F.least(high, bottom + cell_deg + CELL_PAD_DEG)]
    ends = [F.when(low == high, F.col(x)).otherwise(_x_at(y)) for x, y in zip(("ax", "bx"), ends, strict=True)]  # clipped to the row of cells
    touched = rows.withColumn("cx", F.explode(_grid_cells(F.least(*ends) - CELL_PAD_DEG, F.greatest(*ends) + CELL_PAD_DEG, cell_deg)))

    ring = ["polygon_id", "part", "ring"]
    crossings = rows.where((F.col("ay") > bottom) != (F.col("by") > bottom)).groupBy(*ring, "cy").agg(F.collect_list(_x_at(bottom)).alias("xs"))
    columns = crossings.select("*", F.explode(_grid_cells(F.array_min("xs"), F.array_max("xs"), cell_deg)).alias("cx"))
    inside = columns.where(F.size(F.filter("xs", lambda x: F.col("cx") * F.lit(cell_deg) < x)) % 2 == 1)
    return touched.select(*ring, "cx", "cy", *EDGE).unionByName(inside.select(*ring, "cx", "cy"), allowMissingColumns=True)


def join_within(points: DataFrame, polygons: DataFrame, attrs: Iterable[str], cell_deg: float = WITHIN_CELL_DEG) -> DataFrame:
    """Every (point, containing polygon); a point in none keeps one row with nulls.

    ``polygons`` has a unique polygon_id, geometry (degrees) and the ``attrs`` columns. A point
    on a boundary is not contained; overlapping polygons give several rows.
    """
    attrs = list(attrs)
    pieces = broadcast_if_small(polygon_pieces(polygons, cell_deg), POLYGON_CELL_ROWS)
    x, y = F.col("lon"), F.col("lat")
    keyed = points.select("lon", "lat", F.floor(x / cell_deg).cast("long").alias("cx"), F.floor(y / cell_deg).cast("long").alias("cy"))
    left, bottom = F.col("cx") * F.lit(cell_deg), F.col("cy") * F.lit(cell_deg)
    # Over a whole ring the last two terms cancel; with them, edges outside the cell count 0.
    turns = [_crosses(x, y), _crosses(left, bottom)]
    turns += [((F.col(f"{end}y") > bottom) != (F.col(f"{end}y") > y)) & (left < F.col(f"{end}x")) for end in "ab"]
    changes = F.when(F.col("ax").isNull(), F.lit(1)).otherwise(sum((F.coalesce(t, F.lit(False)).cast("int") for t in turns), F.lit(0)))
    ax, ay, bx, by = (F.col(name) for name in EDGE)
    on_line = (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0
    on_edge = F.coalesce(on_line & x.between(F.least(ax, bx), F.greatest(ax, bx)) & y.between(F.least(ay, by), F.greatest(ay, by)), F.lit(False))
    sides = (
        keyed.join(pieces, ["cx", "cy"])
        .groupBy("lon", "lat", "polygon_id", "part", "ring")
        .agg((F.sum(changes) % 2 == 1).alias("odd"), F.max(on_edge).alias("on"))
    )
    in_outer = F.max((F.col("ring") == 0) & F.col("odd") & ~F.col("on"))
    in_hole = F.max((F.col("ring") > 0) & (F.col("odd") | F.col("on")))
    hits = sides.groupBy("lon", "lat", "polygon_id", "part").agg(in_outer.alias("outer"), in_hole.alias("hole")).where("outer and not hole")
    named = hits.select("lon", "lat", "polygon_id").distinct().join(broadcast_if_small(polygons.select("polygon_id", *attrs)), "polygon_id")
    return points.select("lon", "lat").join(named.select("lon", "lat", "polygon_id", *attrs), ["lon", "lat"], "left")


def segment_cells(segments: DataFrame, size: float, pad: float) -> DataFrame:
    """Each segment once per grid cell its bounding box, padded by ``pad``, touches."""
    return (
        segments.withColumn(
            "cx",
            F.explode(_grid_cells(F.least("ax", "bx") - pad, F.greatest("ax", "bx") + pad, size)),
        ).withColumn(
            "cy",
            F.explode(_grid_cells(F.least("ay", "by") - pad, F.greatest("ay", "by") + pad, size)),
        )
    )


def segment_distance(px: F.Column, py: F.Column) -> F.Column:
    """Euclidean distance from (px, py) to the segment (ax, ay)-(bx, by), as plain column arithmetic."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - F.col("ax")) * dx + (py - F.col("ay")) * dy) / len2))
    )
    qx, qy = F.col("ax") + t * dx, F.col("ay") + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def join_nearest(
    points: DataFrame,
    polygons: DataFrame,
    attrs: Iterable[str],
    limit_m: float = REGION_LIMIT_M,
    cell_m: float = NEAREST_CELL_M,
) -> DataFrame:
    """Nearest polygons within ``limit_m`` projected metres of each point, with the distance.

    Distance is from the projected point to the nearest ring edge. Ring edges, not
    whole polygons, are copied into the grid cells their padded boxes touch, so long
    detailed outlines cost in proportion to their length and the distance is plain
    generated code. Equal least distances give one row each; a point with no polygon
    within the limit keeps one row of nulls.
    """
    attrs = list(attrs)
    cells = broadcast_if_small(segment_cells(polygon_segments(polygons, attrs), cell_m, limit_m), POLYGON_CELL_ROWS)
    px, py = geo.mercator_x(F.col("lon")), geo.mercator_y(F.col("lat"))
    keyed = points.select(
        "lon",
        "lat",
        px.alias("px"),
        py.alias("py"),
    ).select("*", F.floor(F.col("px") / cell_m).cast("long").alias("cx"), F.floor(F.col("py") / cell_m).cast("long").alias("cy"))
    cand = (
        keyed.join(cells, ["cx", "cy"])
        .select("lon", "lat", "polygon_id", *attrs, segment_distance(F.col("px"), F.col("py")).alias("d"))
        .where(F.col("d") <= limit_m)
        .groupBy("lon", "lat", "polygon_id", *attrs)
        .agg(F.min("d").alias("distance_m"))
    )
    best = cand.groupBy("lon", "lat").agg(F.min("distance_m").alias("_best"))
    nearest = cand.join(best, ["lon", "lat"]).where(F.col("distance_m") == F.col("_best")).drop("_best")
    return points.select("lon", "lat").join(nearest, ["lon", "lat"], "left")


def _lowest(df: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per point: the lowest polygon_id among its matches."""
    pick = F.min(F.struct("polygon_id", *attrs)).alias("_m")
    return df.groupBy("lon", "lat").agg(pick).select("lon", "lat", "_m.*")


def assign_one(
    points: DataFrame, polygons: DataFrame, attrs: Iterable[str], limit_m: float
) -> DataFrame:
    """Exactly one polygon per point: the lowest containing one, else the lowest nearest one.

    Only points outside every polygon enter the nearest search. Returns lon, lat,
    polygon_id, the attrs, match (`within`, `nearest` or null) and distance_m.
    """
    attrs = list(attrs)
    within = join_within(points, polygons, attrs)
    inside = _lowest(within.where(F.col("polygon_id").isNotNull()), attrs)
    outside = points.select("lon", "lat").join(inside.select("lon", "lat"), ["lon", "lat"], "left_anti")
    near = join_nearest(outside, polygons, attrs, limit_m)
    near_one = (
        near.groupBy("lon", "lat")
        .agg(F.min(F.struct(F.col("polygon_id"), *[F.col(a) for a in attrs], F.col("distance_m"))).alias("_m"))
        .select("lon", "lat", "_m.*")
    )
    return inside.select(
        "lon", "lat", "polygon_id", *attrs, F.lit("within").alias("match"), F.lit(None).cast("double").alias("distance_m")
    ).unionByName(
        near_one.select(
            "lon",
            "lat",
            "polygon_id",
            *attrs,
            F.when(F.col("polygon_id").isNotNull(), F.lit("nearest")).alias("match"),
            "distance_m",
        )
    )


def assign_regions(points: DataFrame, region_shapes: DataFrame, mrio: str = "mrx", limit_m: float = REGION_LIMIT_M) -> DataFrame:
    """One region of IO dataset ``mrio`` per point: containing, else nearest within the limit.

    Returns lon, lat, mrio, mrio_region, match, distance_m (nulls when no region).
    """
    shapes = region_shapes.where(F.col("mrio") == mrio).select("polygon_id", "mrio_region", "geometry")
    if shapes.limit(1).count() == 0:
        raise ValueError(f"no region shapes for IO dataset {mrio!r}")
    one = assign_one(points, shapes, ["mrio_region"], limit_m)
    return one.select(
        "lon",
        "lat",
        F.when(F.col("mrio_region").isNotNull(), F.lit(mrio)).alias("mrio"),
        "mrio_region",
        "match",
        "distance_m",
    )


def attach_protection(points: DataFrame, protection_shapes: DataFrame, limit_m: float = PROTECTION_LIMIT_M) -> DataFrame:
    """Protection area per point (containing, else nearest within the limit) and its level."""
    shapes = protection_shapes.select("polygon_id", "protection_level", "geometry")
    one = assign_one(points, shapes, ["protection_level"], limit_m)
    return one.select("lon", "lat", "polygon_id", "protection_level")


def within_counts(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Per point, how many polygons contain it."""
    within = join_within(points, polygons, [])
    return within.groupBy("lon", "lat").agg(F.count("polygon_id").cast("int").alias("n_within"))


def is_protected() -> Column:
    """Whether a cell row's return period is strictly below its ``protection_level``; not so if either is null."""
    return F.coalesce(F.col("return_period") < F.col("protection_level"), F.lit(False))


def flag_protected(cells: DataFrame, protection: DataFrame) -> DataFrame:
    """Cell rows with their protection level, and whether it shields them.

    A cell is protected when its return period is strictly below the level; a null
    level or return period means unprotected. Repeats are kept.
    """
    return cells.join(protection.select("lon", "lat", "protection_level"), ["lon", "lat"], "left").withColumn("protected", is_protected())


def drop_protected(cells: DataFrame, protection: DataFrame) -> DataFrame:
    """Cell rows that their protection does not shield, with the level and a false flag."""
    return flag_protected(cells, protection).where(~F.col("protected"))


def polygon_summary(polygons: DataFrame) -> DataFrame:
    """Parts, holes and bounding box of each polygon row."""
    box = geo.bounding_box(F.col("geometry"))
    return polygons.select(
        "*",
        F.size("geometry").cast("int").alias("n_parts"),
        F.aggregate(
            F.transform(F.col("geometry"), lambda p: F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0), lambda a, v: a + v
        ).cast("int").alias("n_holes"),
        box["x_min"].alias("lon_min"),
        box["x_max"].alias("lon_max"),
        box["y_min"].alias("lat_min"),
        box["y_max"].alias("lat_max"),
    )
