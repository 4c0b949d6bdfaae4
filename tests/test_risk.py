"""Loss curves, capital losses and footprints against cases worked by hand, and laws on stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodecon.operators import risk
from floodecon.operators.sampling import EVENT_KEY
from floodecon.plans import economy
from floodecon.plans import risk as plans
from floodecon.plans.hazard import FloodInputs

EVENTS = "period string, model string, mrio_region string, date_start date, total_event_dmg double"


def test_loss_curve_counts_years_without_events(spark):
    rows = [
        ("historic", "r1", "A", dt.date(1970, 1, 1), 2.0),
        ("historic", "r1", "A", dt.date(1970, 12, 31), 3.0),
        ("historic", "r2", "A", dt.date(1970, 5, 1), 3.0),
        ("historic", "r1", "A", dt.date(2020, 1, 1), 99.0),  # outside the simulated years
        ("historic", "r1", "B", dt.date(2020, 1, 1), 99.0),
    ]
    runs = spark.createDataFrame([("historic", "r1"), ("historic", "r2")], "period string, model string")
    got = risk.annual_loss_curve(spark.createDataFrame(rows, EVENTS), runs, {"historic": (1970, 2019)}).collect()
    assert [r.asDict() for r in got] == [
        {"period": "historic", "mrio_region": "A", "sim_years": 100, "mean_loss": 0.08, "loss_10": 0.0, "loss_50": 0.0, "loss_100": 3.0, "max_loss": 5.0}
    ]


def test_capital_is_spread_by_value_added(spark):
    events = spark.createDataFrame(
        [("historic", "r1", "e1", "A", 2000, 3, 80.0), ("historic", "r1", "e2", "B", 2000, 1, 10.0)],
        "source_period string, model string, event_id string, mrio_region string, account_year int, duration int, capital_dmg double",
    )
    accounts = spark.createDataFrame(
        [("A", 2000, "farm", 3.0, 6.0), ("A", 2000, "mine", 1.0, 0.0), ("A", 2000, "other", 9.0, 9.0), ("A", 2001, "farm", 7.0, 7.0), ("B", 2000, "farm", 0.0, 0.0)],
        "region string, year int, sector string, gva double, kstock double",
    )
    got = {(r.event_id, r.sector): (r.capital_loss, r.kstock, r.loss_share) for r in risk.capital_losses(events, accounts, ["farm", "mine"]).collect()}
    assert got == {
        ("e1", "farm"): (60.0, 6.0, 10.0),
        ("e1", "mine"): (20.0, 0.0, None),
        ("e2", "farm"): (None, 0.0, None),
        ("e2", "mine"): (None, None, None),
    }


def test_footprint_of_two_regions(spark):
    """B's industry needs half a unit of A's for each unit it makes, and keeps the rest as value added."""
    inverse = [("t", "A", "x", "A", "x", 1.0), ("t", "A", "x", "B", "x", 0.5), ("t", "B", "x", "B", "x", 1.0)]
    cells = "table_id string, src_region string, src_sector string, dst_region string, {} string, value double"
    added = [("t", "A", "x", 8.0, 8.0), ("t", "B", "x", 10.0, 5.0), ("t", "B", "idle", 0.0, 0.0)]
    demand = [("t", "A", "x", "A", "homes", 3.0), ("t", "B", "x", "B", "homes", 6.0), ("t", "B", "x", "A", "homes", 4.0)]
    got = risk.value_added_footprint(
        spark.createDataFrame(inverse, cells.format("dst_sector")),
        spark.createDataFrame(added, "table_id string, region string, sector string, output double, gva_raw double"),
        spark.createDataFrame(demand, cells.format("category")),
    )
    assert {(r.producer, r.consumer): r.value_added for r in got.collect()} == {
        ("A", "A"): 5.0, ("A", "B"): 3.0, ("B", "A"): 2.0, ("B", "B"): 3.0
    }


def test_stored_footprint_adds_up_to_regional_value_added(spark, small):
    rows = plans.value_added_footprint(spark, small)
    sums = {(r.table_id, r.producer): r.total for r in rows.groupBy("table_id", "producer").agg(F.sum("value_added").alias("total")).collect()}
    regional = {(r.table_id, r.region): r.gva for r in economy.regional_gva(spark, small).collect()}
    scale = sum(map(abs, regional.values()))
    assert sums.keys() == regional.keys()
    assert all(abs(sums[k] - regional[k]) < 1e-9 * scale for k in sums)


def test_stored_shocks_keep_the_damage(spark, small, tmp_path):
    shocks = plans.build_model_shocks(spark, small, out=str(tmp_path))
    losses = shocks.groupBy(*EVENT_KEY).agg(F.count("*").alias("n"), F.sum("capital_loss").alias("loss"))
    found = losses.join(FloodInputs(spark, small).rebased(), EVENT_KEY).collect()
    assert found and len({r.n for r in found}) == 1
    assert all(r.loss is None or r.loss == pytest.approx(r.capital_dmg) for r in found)
    assert any(r.loss for r in found)
    assert spark.read.parquet(str(tmp_path / "shocks")).count() == shocks.count()
    with pytest.raises(ValueError, match="no such sector"):
        plans.build_model_shocks(spark, small, sectors=["no such sector"])
