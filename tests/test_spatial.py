"""Containment and assignment of points, against plain geometry and values worked by hand."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from floodecon import schemas
from floodecon.operators import spatial
from test_against_brute_force import _contains


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in [*vertices, vertices[0]]]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def star(draw, x, y, size, count):
    angles = sorted(draw.uniform(0, 2 * math.pi) for _ in range(count))
    return ring(*((round(x + size * draw.uniform(0.2, 1) * math.cos(a), draw.choice([0, 1, 9])), round(y + size * draw.uniform(0.2, 1) * math.sin(a), draw.choice([0, 1, 9]))) for a in angles))


def shapes(spark, geometries):
    schema = T.StructType([T.StructField("polygon_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("geometry", schemas.GEOMETRY)])
    return spark.createDataFrame([(i, f"P{i}", geometry) for i, geometry in enumerate(geometries)], schema)


@pytest.mark.parametrize("cell", [1.0, 0.3, 7.0])
def test_containment_matches_plain_geometry(spark, cell):
    draw = random.Random(5)
    geometries = [[[star(draw, draw.uniform(-9, 9), draw.uniform(-9, 9), draw.choice([0.4, 3, 9]), draw.choice([3, 8, 60]))]] for _ in range(12)]
    geometries += [[[square(-6, -6, 12), square(-2, -2, 4), square(3, 3, 1)], [square(-1, -1, 2)]], [[square(0, 0, 1)]], [[square(0.5, 0, 20)]]]
    points = {(round(draw.uniform(-12, 12), draw.choice([0, 1, 7])), round(draw.uniform(-12, 12), draw.choice([0, 1, 7]))) for _ in range(1500)}
    points |= {(v["x"], v["y"]) for geometry in geometries for part in geometry for r in part for v in r}
    found = {p: set() for p in points}
    frame = spark.createDataFrame(sorted(points), "lon double, lat double")
    for row in spatial.join_within(frame, shapes(spark, geometries), ["name"], cell).collect():
        found[row.lon, row.lat].add(row.polygon_id)
        assert row.name == (None if row.polygon_id is None else f"P{row.polygon_id}")
    for point, ids in found.items():
        assert ids == ({i for i, geometry in enumerate(geometries) if _contains(geometry, *point)} or {None}), point


def test_cells_inside_a_polygon_hold_no_edges(spark):
    pieces = spatial.polygon_pieces(shapes(spark, [[[square(0.5, 0.5, 9)]]]), 1.0)
    rows = {(r.cx, r.cy): r.ax for r in pieces.collect() if 1 <= r.cx <= 8 and 1 <= r.cy <= 8}
    assert rows == {(x, y): None for x in range(1, 9) for y in range(1, 9)}


METRES = math.radians(1) * 6_378_137.0  # of a degree of longitude, projected


def test_points_take_one_region(spark):
    """Containing polygons win by lowest id, then the nearest within the limit."""
    frame = shapes(spark, [[[square(0, 0, 2)]], [[square(1, 0, 2)]], [[square(3.2, 0, 1)]]])
    regions = frame.selectExpr("polygon_id", "'m' mrio", "name mrio_region", "geometry")
    points = [(0.5, 1.0), (1.5, 1.0), (2.5, 1.0), (3.05, 1.0), (3.08, 0.5), (-0.2, 1.0), (-0.3, 1.0)]
    found = {r.lon: r for r in spatial.assign_regions(spark.createDataFrame(points, "lon double, lat double"), regions, "m").collect()}
    assert {lon: (r.mrio_region, r.match) for lon, r in found.items()} == {
        0.5: ("P0", "within"), 1.5: ("P0", "within"), 2.5: ("P1", "within"), 3.05: ("P1", "nearest"), 3.08: ("P1", "nearest"), -0.2: ("P0", "nearest"), -0.3: (None, None),
    }
    assert found[3.05].distance_m == pytest.approx(0.05 * METRES) and found[-0.2].distance_m == pytest.approx(0.2 * METRES)
    with pytest.raises(ValueError, match="no region shapes"):
        spatial.assign_regions(spark.createDataFrame(points, "lon double, lat double"), regions, "other")


def test_points_take_one_protection_level(spark):
    areas = shapes(spark, [[[square(0, 0, 1)]], [[square(0, 0, 2)]]]).selectExpr("polygon_id", "if(polygon_id = 0, null, 50d) protection_level", "geometry")
    points = spark.createDataFrame([(0.5, 0.5), (1.5, 1.5), (2.1, 1.0), (9.0, 9.0)], "lon double, lat double")
    found = {r.lon: (r.polygon_id, r.protection_level) for r in spatial.attach_protection(points, areas).collect()}
    assert found == {0.5: (0, None), 1.5: (1, 50.0), 2.1: (1, 50.0), 9.0: (None, None)}
