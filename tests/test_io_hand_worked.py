"""A two-region, two-sector table worked by hand: output, coefficients, repair, accounts, inverse."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodecon.operators import accounts, algebra, impact, iotable

T = "demo_2000_full_sectors_full_regions"
IND = [("A", "agri"), ("A", "manu"), ("B", "agri"), ("B", "manu")]
Z = [
    [10, 20, 5, 5],
    [15, 5, 10, 10],
    [5, 10, 20, 5],
    [10, 5, 5, 70],
]
# Final demand by buying region: (A, B) for each seller.
Y = [(70, -10), (40, 20), (30, 30), (-20, 10)]


@pytest.fixture(scope="module")
def io(spark):
    z = spark.createDataFrame(
        [(T, *IND[i], *IND[j], float(Z[i][j])) for i in range(4) for j in range(4)], iotable_schema_z()
    )
    y = spark.createDataFrame(
        [(T, *IND[i], r, "households", float(Y[i][k])) for i in range(4) for k, r in enumerate("AB")],
        "table_id string, src_region string, src_sector string, dst_region string, category string, value double",
    )
    industries = spark.createDataFrame([(T, r, s) for r, s in IND], "table_id string, region string, sector string")
    tables = spark.createDataFrame([(T, 2000, 1_000_000)], "table_id string, year int, monetary_factor bigint")
    ratios = spark.createDataFrame([("agri", 2.0), ("manu", 4.0)], "sector string, capital_ratio double")
    return {"z": z, "y": y, "ind": industries, "tables": tables, "ratios": ratios}


def iotable_schema_z() -> str:
    return "table_id string, src_region string, src_sector string, dst_region string, dst_sector string, value double"


def as_map(df, value="output"):
    return {(r.region, r.sector): r[value] for r in df.collect()}


def test_gross_output_as_given(io):
    x = as_map(iotable.gross_output(io["ind"], io["z"], io["y"]))
    assert x == {("A", "agri"): 100, ("A", "manu"): 100, ("B", "agri"): 100, ("B", "manu"): 80}


def test_coefficients(io):
    x = iotable.gross_output(io["ind"], io["z"], io["y"])
    a = iotable.technical_coefficients(io["z"], x)
    b = iotable.allocation_coefficients(io["z"], x)
    pick = (F.col("src_region") == "A") & (F.col("src_sector") == "agri") & (F.col("dst_region") == "B") & (F.col("dst_sector") == "manu")
    assert a.where(pick).first().value == pytest.approx(0.0625)
    assert b.where(pick).first().value == pytest.approx(0.05)


def test_clip_then_output(io):
    x = as_map(iotable.gross_output(io["ind"], io["z"], iotable.clip_final_demand(io["y"])))
    assert x == {("A", "agri"): 110, ("A", "manu"): 100, ("B", "agri"): 100, ("B", "manu"): 100}


def test_repair_changes_only_net_negative_sellers(io):
    y = iotable.repair_negative_demand(io["y"])
    rows = {(r.src_region, r.src_sector, r.dst_region): r.value for r in y.collect()}
    assert ("B", "manu", "A") not in rows  # the -20 of a net-negative seller became 0
    assert rows[("A", "agri", "B")] == -10  # a net-positive seller keeps its negative cell
    x = as_map(iotable.gross_output(io["ind"], io["z"], y))
    assert set(x.values()) == {100}


def test_accounts_after_repair(io):
    y = iotable.repair_negative_demand(io["y"])
    x = iotable.gross_output(io["ind"], io["z"], y)
    raw = accounts.raw_value_added(x, io["z"])
    panel = accounts.indicator_panel(raw, y, io["tables"], io["ratios"])
    gva = as_map(panel, "gva_native")
    assert gva == {("A", "agri"): 60, ("A", "manu"): 60, ("B", "agri"): 60, ("B", "manu"): 10}
    assert as_map(panel, "kstock_native") == {("A", "agri"): 120, ("A", "manu"): 240, ("B", "agri"): 120, ("B", "manu"): 40}
    shares = panel.groupBy("region").agg(F.sum("gva_share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)


def test_clipped_and_raw_regional_gva(io):
    x = iotable.gross_output(io["ind"], io["z"], io["y"])
    raw = accounts.raw_value_added(x, io["z"])
    gva_raw = {r.region: r.gva_native for r in accounts.regional_gva(raw, io["tables"]).collect()}
    assert gva_raw["B"] == 50
    panel = accounts.indicator_panel(raw, io["y"], io["tables"], io["ratios"])
    clipped = {r.region: r.gva / 1e6 for r in accounts.regional_totals(panel).collect()}
    assert clipped["B"] == 60


def test_leontief_inverse(io, spark):
    y = iotable.repair_negative_demand(io["y"])
    x = iotable.gross_output(io["ind"], io["z"], y)
    a = iotable.technical_coefficients(io["z"], x)
    index = algebra.industry_index(io["ind"])
    inv, report = algebra.inverse_series(algebra.to_blocks(a, index, block=2), index, block=2)
    assert report.first().converged
    mult = {(r.region, r.sector): r.multiplier for r in algebra.multipliers(algebra.from_blocks(inv, index, block=2)).collect()}
    expected = [2.054143, 1.930151, 1.909485, 4.637322]
    for key, e in zip(IND, expected):
        assert mult[key] == pytest.approx(e, abs=1e-6)
    # Check against a dense solve.
    am = np.array(Z, dtype=float) / np.array([100.0] * 4)[None, :]
    dense = np.linalg.inv(np.eye(4) - am)
    got = {(r.src_region, r.src_sector, r.dst_region, r.dst_sector): r.value for r in algebra.from_blocks(inv, index, block=2).collect()}
    for i in range(4):
        for j in range(4):
            assert got.get((*IND[i], *IND[j]), 0.0) == pytest.approx(dense[i, j], rel=1e-9, abs=1e-12)


def test_divergent_table_is_reported(spark):
    t = "bad_2000_full_sectors_full_regions"
    ind = spark.createDataFrame([(t, "A", "s")], "table_id string, region string, sector string")
    a = spark.createDataFrame([(t, "A", "s", "A", "s", 1.5)], iotable_schema_z())
    index = algebra.industry_index(ind)
    inv, report = algebra.inverse_series(algebra.to_blocks(a, index, block=2), index, block=2)
    assert not report.first().converged
    assert inv.count() == 0


def test_aggregating_sectors_conserves_totals(io, spark):
    m = spark.createDataFrame([("agri", "all"), ("manu", "all")], "original string, target string")
    agg = iotable.aggregate_labels(io["z"], m, ["src_sector", "dst_sector"], iotable.Z_KEY)
    got = {(r.src_region, r.dst_region): r.value for r in agg.collect()}
    assert got == {("A", "A"): 50, ("A", "B"): 30, ("B", "A"): 30, ("B", "B"): 100}


def test_damage_share_and_production_loss(io, spark):
    y = iotable.repair_negative_demand(io["y"])
    x = iotable.gross_output(io["ind"], io["z"], y)
    panel = accounts.indicator_panel(accounts.raw_value_added(x, io["z"]), y, io["tables"], io["ratios"])
    ev = spark.createDataFrame(
        [("historic", "r1", "e1", "A", 36e6 / 0.44, 36e6 * 0.56 / 0.44, 36e6)],
        "source_period string, model string, event_id string, mrio_region string, total_event_dmg double, "
        "residential_dmg double, capital_dmg double",
    )
    gva = accounts.regional_totals(panel).select("region", "gva")
    share = impact.damage_gva_share(ev, gva).first()
    assert share.capital_share == pytest.approx(0.3)
    empty_split = spark.createDataFrame([], "original string, target string")
    cap = impact.affected_capacity(panel, ["agri", "manu"], empty_split).select("region", "output", "kstock")
    loss = impact.direct_production_loss(ev, cap).first()
    assert loss.prodloss == pytest.approx(54_794.52, abs=0.01)


def test_sort_and_missing_sectors(io):
    pos = {(r.region, r.sector): r.position for r in iotable.sort_io_table(io["ind"]).collect()}
    assert pos == {("A", "agri"): 0, ("A", "manu"): 1, ("B", "agri"): 2, ("B", "manu"): 3}
    missing = iotable.missing_sectors(io["ind"], ["agri", "Agri", "manu ", "agri"])
    assert sorted(r.sector for r in missing.collect()) == ["Agri", "manu "]


def test_inverses_of_many_blocks_match_a_dense_solve(spark):
    """Twenty industries in blocks of two: ten products per output block, added up in a tree."""
    n, rng = 20, np.random.default_rng(3)
    flows = rng.random((n, n)) * (rng.random((n, n)) < 0.4)
    output = 1.5 * np.maximum(flows.sum(axis=0), flows.sum(axis=1)) + 1
    dense = {"technical": flows / output, "allocation": flows / output[:, None]}
    ind = spark.createDataFrame([(t, "R", f"s{i:02}") for t in dense for i in range(n)], "table_id string, region string, sector string")
    cells = [(t, "R", f"s{i:02}", "R", f"s{j:02}", float(m[i, j])) for t, m in dense.items() for i in range(n) for j in range(n) if m[i, j]]
    coefficients = spark.createDataFrame(
        cells, "table_id string, src_region string, src_sector string, dst_region string, dst_sector string, value double"
    )
    index = algebra.industry_index(ind)
    inv, report = algebra.inverse_series(algebra.to_blocks(coefficients, index, block=2), index, block=2)
    assert all(r.converged and r.residual < 1e-12 for r in report.collect())
    got = {t: np.zeros((n, n)) for t in dense}
    for r in algebra.from_blocks(inv, index, block=2).collect():
        got[r.table_id][int(r.src_sector[1:]), int(r.dst_sector[1:])] = r.value
    for t, m in dense.items():
        assert np.allclose(got[t], np.linalg.inv(np.eye(n) - m), atol=1e-12)
