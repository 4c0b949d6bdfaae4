"""Geometry as Spark column expressions: projection, distances and bounding boxes.

Geometries are ``array<array<array<struct<x, y>>>>``: polygons, each a list of rings
(outer first, then holes), each ring a closed list of vertices. All expressions run inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator sphere radius, metres.
MERCATOR_RADIUS_M = 6_378_137.0
# Mean Earth radius used for great-circle distances, kilometres.
EARTH_RADIUS_KM = 6371.0088


def mercator_x(lon: Column) -> Column:
    return F.lit(MERCATOR_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(MERCATOR_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def project_geometry(geometry: Column) -> Column:
    """Every vertex of a geometry projected to Web Mercator metres."""
    return F.transform(
        geometry,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring, lambda v: F.struct(mercator_x(v["x"]).alias("x"), mercator_y(v["y"]).alias("y"))
            ),
        ),
    )


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; no special case at the poles or the date line."""
    lam, phi = F.radians(lon), F.radians(lat)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def bounding_box(geometry: Column) -> dict[str, Column]:
    """Extremes over all vertices of all rings."""
    verts = F.flatten(F.flatten(geometry))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return {
        "x_min": F.array_min(xs),
        "x_max": F.array_max(xs),
        "y_min": F.array_min(ys),
        "y_max": F.array_max(ys),
    }
