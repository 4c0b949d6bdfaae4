"""Small hand-worked cases of the flood-event operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodecon import config
from floodecon.functions import geo
from floodecon.operators import clustering, components, events, sampling, spatial
from floodecon.plans import hazard

SQUARE = [[[{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0}, {"x": 0.0, "y": 0.0}]]]
POLY_SCHEMA = "polygon_id bigint, label string, geometry array<array<array<struct<x:double,y:double>>>>"


def test_date_clusters(spark):
    df = spark.createDataFrame([("r1", "X", d) for d in (0, 4, 8, 13, 13)], "model string, region string, day_n int")
    got = {r.day_n: r.date_cluster for r in clustering.cluster_dates(df, ["model", "region"]).collect()}
    assert got == {0: 0, 4: 0, 8: 0, 13: 1}


def test_date_cluster_of_a_day_across_blocks_of_the_lookup(spark):
    days = [0, 4, 9, 62, 63, 64, 67, 73, 127, 128, 200]
    cells = spark.createDataFrame([(run, day) for run in "ab" for day in days if run == "a" or day > 62], "run string, day_n int")
    clusters = clustering.cluster_dates(cells, ["run"])
    got = clustering.with_date_cluster(cells.union(cells), clusters, ["run"])
    assert sorted(got.select("run", "day_n", "date_cluster").collect()) == sorted(clusters.union(clusters).collect())


@pytest.mark.parametrize("eps", [1, 4, 70])
def test_date_clusters_equal_a_walk_over_the_days(spark, eps):
    days = sorted({(i * i * 7) % 1500 for i in range(120)} | {-3, 63, 64, 127, 128})
    number = [0]
    for before, day in zip(days, days[1:]):
        number.append(number[-1] + (day - before > eps))
    cells = spark.createDataFrame([("a", day) for day in days * 2], "run string, day_n int")
    blocks = clustering.date_blocks(cells, ["run"], eps)
    assert sorted(clustering.cluster_dates(cells, ["run"], eps).collect()) == [("a", *row) for row in zip(days, number)]
    found = clustering.with_date_cluster(cells.distinct(), blocks, ["run"]).select("run", "day_n", "date_cluster")
    assert sorted(found.collect()) == [("a", *row) for row in zip(days, number)]


@pytest.mark.parametrize("shared", [False, True])
def test_lookup_by_hash_compares_keys_that_share_one(spark, shared, monkeypatch):
    if shared:
        monkeypatch.setattr(config.F, "xxhash64", lambda *keys: F.lit(1).cast("long"))
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "name string, n int")
    table = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], "name string, tag string")
    got = config.look_up(rows, table, ["name"])
    assert sorted(got.select("n", "tag").collect()) == [(1, "x"), (2, "y"), (3, "x")]
    assert ("_hash" in got._jdf.queryExecution().optimizedPlan().toString()) != shared


def test_events_store_no_copy_of_the_cell_rows(spark, small, monkeypatch):
    kept = []
    monkeypatch.setattr(hazard, "stored", lambda df, name: kept.append(df.columns) or config.stored(df, name))
    assert hazard.rollup_events(spark, small).count() > 0
    assert kept and not any("day_n" in columns for columns in kept)


def test_graphs_of_many_groups_need_no_further_steps(spark, monkeypatch):
    monkeypatch.setattr(components, "CONTRACT_EDGES", 50)
    monkeypatch.setattr(components, "_star_step", lambda stars, group: pytest.fail("every group fits one run"))
    edges = [(f"g{g}", n, n + 1) for g in range(40) for n in range(g % 9 + 1)]
    got = components.connected_components(spark.createDataFrame(edges, "g string, src long, dst long"), ["g"]).collect()
    assert sorted(got) == sorted((g, dst, 0) for g, _, dst in edges)


@pytest.mark.parametrize("run_of_edges", [components.CONTRACT_EDGES, 1])
def test_coordinate_clusters(spark, run_of_edges, monkeypatch):
    monkeypatch.setattr(components, "CONTRACT_EDGES", run_of_edges)
    rows = [("g", 0, lon, 0.0) for lon in (0.0, 0.4, 0.8, 1.3)]
    rows += [("h", 0, 179.9, 0.0), ("h", 1, -179.9, 0.0)]
    rows += [("i", 5, 3.0, 3.0)]
    rows += [("j", 1, 7.0, 7.0), ("j", 2, 7.0, 7.0)]
    df = spark.createDataFrame(rows, "g string, day_n int, lon double, lat double")
    got = {(r.g, r.lon): r.coord_cluster for r in clustering.cluster_coords(df, ["g"]).collect()}
    assert [got[("g", x)] for x in (0.0, 0.4, 0.8, 1.3)] == ["0", "0", "0", "1"]
    assert got[("h", 179.9)] == got[("h", -179.9)] == "0"
    assert got[("i", 3.0)] == "u"
    assert got[("j", 7.0)] == "0"


def test_clustered_points_keep_their_figures(spark):
    rows = [("g", 0.0, 0.0, 3, 1, 7.0), ("g", 0.4, 0.0, 4, 2, 8.0), ("g", 9.0, 0.0, 1, 1, 9.0), ("h", 0.0, 0.0, 3, 1, 6.0)]
    points = spark.createDataFrame(rows, "g string, lon double, lat double, first_day int, n_rows long, dmg double")
    got = clustering.cluster_points(points, ["g"]).select("g", "lon", "dmg", "coord_cluster").collect()
    assert sorted(got) == [("g", 0.0, 7.0, "1"), ("g", 0.4, 8.0, "1"), ("g", 9.0, 9.0, "0"), ("h", 0.0, 6.0, "u")]


def test_summary_of_a_point_counts_only_chosen_days(spark):
    day = dt.date(2001, 5, 1)
    rows = [(1, 10.0, day, 5.0, 1.0, True), (1, 20.0, day, 3.0, None, True), (1, 90.0, dt.date(2001, 5, 2), 99.0, 9.0, False), (2, 1.0, day, 1.0, 1.0, False)]
    df = spark.createDataFrame(rows, "p int, return_period double, date date, dmg double, pop double, counted boolean")
    got = {r.p: r for r in df.groupBy("p").agg(*events.cell_summary(F.col("counted"))).collect()}
    one, none = got[1], got[2]
    assert (one.return_period, one.date_start, one.date_end, one.time_extent, one.dmg, one.pop) == (15.0, day, day, 1, 5.0, 1.0)
    assert (none.return_period, none.date_start, none.time_extent, none.dmg) == (None, None, 0, None)


def test_winding_chain_is_one_cluster(spark):
    """Points 40 km apart on a line that winds back and forth over eight rows."""
    chain = [(0.36 * (x if row % 2 == 0 else 30 - x), 1.08 * row) for row in range(8) for x in range(31)]
    chain += [(0.36 * (30 if row % 2 == 0 else 0), 1.08 * row + step) for row in range(7) for step in (0.36, 0.72)]
    rows = [("g", 3, lon, lat) for lon, lat in chain] + [("g", 1, 50.0, 50.0), ("g", 3, 40.0, 40.0)]
    df = spark.createDataFrame(rows, "g string, day_n int, lon double, lat double")
    got = {(r.lon, r.lat): r.coord_cluster for r in clustering.cluster_coords(df, ["g"]).collect()}
    assert {got[p] for p in chain} == {"1"}  # numbered by earliest day, then smallest longitude
    assert got[(50.0, 50.0)] == "0" and got[(40.0, 40.0)] == "2"


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "_contract", lambda edges, group: edges.select("src", "dst"))
    steps = []
    star_step = components._star_step
    monkeypatch.setattr(components, "_star_step", lambda *a: steps.append(1) or star_step(*a))
    order = [(i * 263) % 601 for i in range(601)]  # a chain through the nodes in scattered order
    edges = [(max(a, b), min(a, b)) for a, b in zip(order, order[1:])]
    got = components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(r.node for r in got) == list(range(1, 601)) and {r.component for r in got} == {0}
    assert len(steps) <= 12


def test_projection():
    import math

    x = geo.MERCATOR_RADIUS_M * math.radians(1)
    assert round(x, 2) == 111_319.49


def test_projection_in_spark(spark):
    df = spark.createDataFrame([(1.0, 45.0)], "lon double, lat double")
    r = df.select(geo.mercator_x(F.col("lon")).alias("x"), geo.mercator_y(F.col("lat")).alias("y")).first()
    assert round(r.x, 2) == 111_319.49 and round(r.y, 2) == 5_621_521.49


def test_within_excludes_boundary(spark):
    polys = spark.createDataFrame([(1, "sq", SQUARE)], POLY_SCHEMA)
    pts = spark.createDataFrame([(1.0, 1.0), (3.0, 1.0), (0.0, 1.0), (2.0, 1.0)], "lon double, lat double")
    got = {(r.lon, r.lat): r.polygon_id for r in spatial.join_within(pts, polys, ["label"]).collect()}
    assert got == {(1.0, 1.0): 1, (3.0, 1.0): None, (0.0, 1.0): None, (2.0, 1.0): None}


def test_hole_and_island(spark):
    outer = [{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 0.0, "y": 10.0}, {"x": 0.0, "y": 0.0}]
    hole = [{"x": 3.0, "y": 3.0}, {"x": 7.0, "y": 3.0}, {"x": 7.0, "y": 7.0}, {"x": 3.0, "y": 7.0}, {"x": 3.0, "y": 3.0}]
    island = [{"x": 4.0, "y": 4.0}, {"x": 6.0, "y": 4.0}, {"x": 6.0, "y": 6.0}, {"x": 4.0, "y": 6.0}, {"x": 4.0, "y": 4.0}]
    polys = spark.createDataFrame([(1, "ring", [[outer, hole]]), (2, "island", [[island]])], POLY_SCHEMA)
    pts = spark.createDataFrame([(1.0, 1.0), (3.5, 5.0), (5.0, 5.0)], "lon double, lat double")
    got = {(r.lon, r.lat): r.polygon_id for r in spatial.join_within(pts, polys, ["label"]).collect()}
    assert got == {(1.0, 1.0): 1, (3.5, 5.0): None, (5.0, 5.0): 2}


def test_nearest_limits(spark):
    polys = spark.createDataFrame([(1, "sq", SQUARE)], POLY_SCHEMA)
    pts = spark.createDataFrame([(2.2, 1.0), (2.272, 1.0), (2.3, 1.0)], "lon double, lat double")
    near = {r.lon: r.distance_m for r in spatial.join_nearest(pts, polys, ["label"], 30_410.0).collect()}
    assert round(near[2.2]) == 22_264 and round(near[2.272]) == 30_279 and near[2.3] is None
    prot = {r.lon: r.polygon_id for r in spatial.join_nearest(pts, polys, ["label"], 30_000.0).collect()}
    assert prot == {2.2: 1, 2.272: None, 2.3: None}


def test_protection_flag(spark):
    cells = spark.createDataFrame(
        [(float(i), 0.0, 100.0) for i in range(3)], "lon double, lat double, return_period double"
    )
    prot = spark.createDataFrame([(0.0, 0.0, 200.0), (1.0, 0.0, 100.0), (2.0, 0.0, None)], "lon double, lat double, protection_level double")
    kept = sorted(r.lon for r in spatial.drop_protected(cells, prot).collect())
    assert kept == [1.0, 2.0]


def test_rollups(spark):
    d = dt.date(2000, 1, 1)
    rows = [
        ("r1", "historic", "e", "X", 0.0, 0.0, 10.0, d, 10.0, 1.0),
        ("r1", "historic", "e", "X", 0.0, 0.0, 20.0, d + dt.timedelta(days=1), 30.0, None),
        ("r1", "historic", "e", "X", 1.0, 1.0, 5.0, d, 5.0, 2.0),
        ("r1", "historic", "e", "X", 1.0, 1.0, None, d + dt.timedelta(days=1), 5.0, 2.0),
        ("r1", "historic", "e", "X", 1.0, 1.0, 7.0, d + dt.timedelta(days=2), 20.0, 2.0),
    ]
    df = spark.createDataFrame(
        rows,
        "model string, period string, event_id string, mrio_region string, lon double, lat double, "
        "return_period double, date date, dmg double, pop double",
    )
    cells = events.rollup_cells(df, "mrx")
    ev = events.rollup_events(cells).first()
    assert ev.total_event_dmg == 50.0
    assert ev.time_extent == 2  # mean of 2 and 3 rounds half to even
    assert ev.affected_pop == 3.0
    by_cell = {(r.lon, r.lat): r for r in cells.collect()}
    assert by_cell[(1.0, 1.0)].return_period == 6.0 and by_cell[(0.0, 0.0)].return_period_std == pytest.approx(7.0710678)


def test_rebase(spark):
    rows = [("projected", "a", dt.date(2015, 5, 1)), ("projected", "b", dt.date(2016, 1, 1)), ("historic", "c", dt.date(2017, 1, 1))]
    df = spark.createDataFrame(rows, "period string, event_id string, date_start date")
    got = {r.event_id: r.period for r in events.rebase_periods(df).collect()}
    assert got == {"a_2015": "historic", "b_2016": "projected", "c_2017": "historic"}


def test_split_damage_rejects_bad_shares(spark):
    df = spark.createDataFrame([(100.0,)], "total_event_dmg double")
    with pytest.raises(ValueError):
        events.split_damage(df, {"a": 0.5, "b": 0.4})
    r = events.split_damage(df).first()
    assert r.residential_dmg + r.industrial_dmg + r.commercial_dmg + r.infrastructure_dmg == pytest.approx(100.0)


def test_representative_classes(spark):
    df = spark.createDataFrame(
        [("X", "p", "r1", f"e{v}", float(v)) for v in (10, 20, 30, 40, 50)],
        "mrio_region string, source_period string, model string, event_id string, v double",
    )
    got = {r["class"]: r.v for r in sampling.representative_events(df, "mrio_region", "v").collect()}
    assert got == {"min": 10, "1%": 20, "33%": 30, "66%": 40, "80%": 50}


def test_ceiling_match_is_forward(spark):
    df = spark.createDataFrame(
        [("X", "p", "r1", "a", 1.0), ("X", "p", "r1", "b", 3.0), ("X", "p", "r1", "c", 3.0), ("Y", "p", "r1", "d", 1.0)],
        "g string, source_period string, model string, event_id string, v double",
    )
    targets = df.sparkSession.createDataFrame([("X", 2.0), ("Y", 5.0)], "g string, target double")
    got = [(r.g, r.event_id) for r in sampling.ceiling_match(df, targets, "g", "v", sampling.EVENT_KEY).collect()]
    assert got == [("X", "b")]
