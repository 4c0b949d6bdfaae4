"""Spatial joins and clustering over the small stored tables, checked against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from floodecon.plans import hazard


def _crossings(ring, px, py):
    n = 0
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if (a["y"] > py) != (b["y"] > py):
            x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
            if px < x_at:
                n += 1
    return n


def _on_ring(ring, px, py):
    for a, b in zip(ring, ring[1:] + ring[:1]):
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        if cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]):
            return True
    return False


def _contains(geometry, px, py):
    for part in geometry:
        outer, holes = part[0], part[1:]
        inside = _crossings(outer, px, py) % 2 == 1 and not _on_ring(outer, px, py)
        if inside and not any(_crossings(h, px, py) % 2 == 1 or _on_ring(h, px, py) for h in holes):
            return True
    return False


@pytest.fixture(scope="module")
def shapes(spark, small):
    rows = spark.read.parquet(f"{small}/region_shapes.parquet").where("mrio = 'mrx'").collect()
    return [(r.polygon_id, r.mrio_region, [[[v.asDict() for v in ring] for ring in part] for part in r.geometry]) for r in rows]


def test_join_within_matches_python(spark, small, shapes):
    got = defaultdict(set)
    for r in hazard.join_within(spark, small).collect():
        got[(r.lon, r.lat)].add(r.polygon_id)
    assert got
    for (lon, lat), ids in got.items():
        expected = {pid for pid, _, geom in shapes if _contains(geom, lon, lat)}
        assert ids - {None} == expected


def _haversine(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_cluster_coords_matches_brute_force(spark, small):
    got = hazard.cluster_coords(spark, small).collect()
    groups = defaultdict(dict)
    for r in got:
        groups[(r.model, r.period, r.mrio_region, r.date_cluster)][(r.lon, r.lat)] = r.coord_cluster
    for labels in groups.values():
        pts = list(labels)
        parent = list(range(len(pts)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(pts)):
            for j in range(i + 1, len(pts)):
                if _haversine(pts[i], pts[j]) <= 50.0:
                    parent[find(i)] = find(j)
        by_root = defaultdict(set)
        for i, p in enumerate(pts):
            by_root[find(i)].add(labels[p])
        # Same partition: every brute-force component carries one label, and labels differ between them.
        assert all(len(v) == 1 for v in by_root.values())
        assert len({next(iter(v)) for v in by_root.values()}) == len(by_root)
