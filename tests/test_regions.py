"""Regions related through floods, and publishers' tables compared: values worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from floodecon.plans import hazard, publishers, regions


def test_joint_flood_days(spark):
    day = dt.date(2000, 1, 1)
    rows = [
        ("historic", "r1", day, "A", 1.0), ("historic", "r1", day, "A", 2.0), ("historic", "r1", day, "B", 4.0),
        ("historic", "r2", day, "B", 8.0),  # another run's day is not shared
        ("historic", "r1", day + dt.timedelta(1), "A", 0.0), ("historic", "r1", day + dt.timedelta(1), "B", 5.0),
        ("historic", "r1", dt.date(2016, 1, 1), "A", 9.0), ("historic", "r1", dt.date(2016, 1, 1), "B", 9.0),
        ("historic", "r1", day, None, 7.0), ("projected", "r1", day, "A", 1.0),
    ]
    cells = spark.createDataFrame(rows, "period string, model string, date date, mrio_region string, dmg double")
    models = cells.select("period", "model").distinct()
    (got,) = regions.joint_flood_days(regions.flood_days(cells), models).collect()
    expected = 2 * 3 / (2 * 16_801)
    assert got[:6] == ("historic", "A", "B", 2, 3, 2)
    assert got.expected_days == pytest.approx(expected) and got.lift == pytest.approx(2 / expected)
    assert got.joint_dmg == 12.0


def test_crosswalk_counts_unmatched_cells_in_totals(spark):
    rows = [("A", "x", 2, 6.0), ("A", "x", 1, 2.0), ("A", None, 1, 8.0), (None, "x", 1, 4.0), ("B", "y", 3, 0.0), (None, None, 1, 1.0)]
    points = spark.createDataFrame(rows, "from_region string, to_region string, cell_days long, dmg double")
    got = {tuple(r) for r in regions.crosswalk(points).collect()}
    assert got == {("A", "x", 2, 3, 8.0, 0.5, 8 / 12), ("B", "y", 1, 3, 0.0, None, None)}


def test_crosswalk_of_stored_cells(spark, small):
    """The whole query against plain sums over the same cells and regions."""
    owner = [{(r.lon, r.lat): r.mrio_region for r in hazard.assign_regions(spark, small, m).collect()} for m in ("mrx", "mry")]
    sums = defaultdict(float)
    for r in hazard.dedupe_cell_days(spark, small).collect():
        sums[tuple(o[r.lon, r.lat] for o in owner)] += r.dmg
    got = {(r.from_region, r.to_region): r.dmg for r in regions.build_region_crosswalk(spark, small).collect()}
    assert got == pytest.approx({k: v for k, v in sums.items() if None not in k})


def test_compare_tables(spark):
    rows = [
        ("a", 2010, "R", "s", 10.0, 0.0, 0.5), ("b", 2010, "R", "s", 30.0, 0.0, None), ("c", 2010, "R", "s", 20.0, 3.0, 0.1),
        ("a", 2010, "R", "t", 1.0, 1.0, 1.0), ("d", None, "R", "s", 1.0, 1.0, 1.0), ("e", None, "R", "s", 1.0, 1.0, 1.0),
    ]
    accounts = spark.createDataFrame(rows, "table_name string, year int, region string, sector string, output double, gva double, gva_share double")
    got = {r.table_name: tuple(r)[4:] for r in publishers.compare_tables(accounts).collect()}
    assert got == {"a": (3, 0.5, None, pytest.approx(0.2)), "b": (3, 1.5, None, None), "c": (3, 1.0, None, pytest.approx(-0.2))}
