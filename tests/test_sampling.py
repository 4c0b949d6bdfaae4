"""Percentiles, representative events and yearly impacts, against NumPy and values worked by hand."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from floodecon.operators import events, impact, sampling


@pytest.fixture(scope="module")
def shares(spark):
    """Made-up events: one region with most rows, many ties, one with a single value, one without any."""
    draw = np.random.default_rng(9)
    values = {"hot": draw.integers(0, 60, 4000) / 7, "wide": draw.normal(size=501), "two": np.array([3.0, -1.0]), "one": np.array([2.5])}
    rows = [(region, "p", "r1", f"e{i:04}", float(v)) for region, vs in values.items() for i, v in enumerate(vs)]
    rows += [("hot", "p", "r1", "x", None), ("none", "p", "r1", "y", None), (None, "p", "r1", "z", 1.0)]
    return values, spark.createDataFrame(rows, "mrio_region string, source_period string, model string, event_id string, v double")


def test_percentiles_match_numpy(shares):
    values, frame = shares
    found = {r.mrio_region: r for r in sampling.group_percentiles(frame, "mrio_region", "v").collect()}
    assert set(found) == set(values)
    for region, vs in values.items():
        row = found[region]
        assert (row.n, row.min, row.max) == (len(vs), vs.min(), vs.max()) and row["mean"] == pytest.approx(vs.mean())
        assert row.std is None if len(vs) == 1 else row.std == pytest.approx(vs.std(ddof=1))
        assert [row[f"p{p}"] for p in sampling.PERCENTS] == pytest.approx(list(np.percentile(vs, sampling.PERCENTS)))


def test_representatives_are_the_values_at_or_above_percentiles(shares):
    values, frame = shares
    found = {}
    for r in sampling.representative_events(frame, "mrio_region", "v").collect():
        found.setdefault(r.mrio_region, {})[r["class"]] = (r.event_id, r.v)
    for region, vs in values.items():
        ordered, expected = np.sort(vs), {}
        for name, at in zip(sampling.CLASSES, [0, *((p * (len(vs) - 1) + 99) // 100 for p in sampling.PERCENTS), len(vs) - 1], strict=True):
            if ordered[at] not in [v for _, v in expected.values()]:
                expected[name] = (f"e{np.flatnonzero(vs == ordered[at])[0]:04}", ordered[at])
        assert found[region] == expected


def test_nth_rows_per_region(spark):
    rows = [("a", "e1", 5.0), ("a", "e2", None), ("a", "e3", 1.0), ("a", "e4", 1.0), ("b", "e5", 7.0), ("c", "e6", 2.0), ("c", "e7", 1.0)]
    frame = spark.createDataFrame(rows, "region string, event string, v double")
    found = {(r.region, r.position, r.event) for r in sampling.nth_per_group(frame, "region", "v", ["event"], [0, 2, -1]).collect()}
    assert found == {("a", 0, "e3"), ("a", 2, "e1"), ("a", 3, "e2"), ("b", 0, "e5"), ("c", 0, "e7"), ("c", 1, "e6")}


def test_impact_takes_the_closest_table_year(spark):
    """Tables of 2000 to 2002; events before, within and after them."""
    rows = [("h", "r1", f"e{year}", "A", date(year, 7, 1), 10.0) for year in (1990, 2001, 2050)] + [("h", "r1", "other", "B", date(2001, 1, 1), 10.0)]
    floods = spark.createDataFrame(rows, "source_period string, model string, event_id string, mrio_region string, date_start date, capital_dmg double")
    gva = spark.createDataFrame([("A", 2000, 100.0), ("A", 2001, 200.0), ("A", 2002, 400.0), ("B", 2001, 0.0)], "region string, year int, gva double")
    loss = spark.createDataFrame([("h", "r1", "e1990", 50.0)], "source_period string, model string, event_id string, prodloss double")
    found = {r.event_id: tuple(r)[3:] for r in impact.closest_year_impact(floods, gva, 2000, 2002, 2001, loss).collect()}
    assert found == {
        "e1990": (2000, 100.0, 200.0, 0.1, 0.05, 50.0, 0.25),
        "e2001": (2001, 200.0, 200.0, 0.05, 0.05, None, None),
        "e2050": (2002, 400.0, 200.0, 0.025, 0.05, None, None),
        "other": (2001, 0.0, 0.0, None, None, None, None),
    }


def test_editions_must_cover_their_years():
    assert impact.covered_years([2003, 2001, 2002, 2002], "x") == (2001, 2003)
    with pytest.raises(ValueError, match=r"lacks years \[2002, 2003\]"):
        impact.covered_years([2001, 2004], "x")
    with pytest.raises(ValueError, match="no tables"):
        impact.covered_years([], "x")


def test_slices_include_both_end_years(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(2015, 12, 31), date(2016, 1, 1), date(2035, 12, 31), date(2036, 1, 1), date(2130, 12, 31)]
    frame = spark.createDataFrame([(d,) for d in days], "date_start date")
    counts = {(first, last): events.select_period(frame, first, last).count() for first, last in events.PERIOD_SLICES}
    assert counts == {(1970, 2015): 2, (2016, 2130): 4, (2016, 2035): 2, (2036, 2050): 1}


def test_periods_are_compared_per_year_and_run(spark):
    rows = [("A", "old", "r1", 4.0, 0.2), ("A", "old", "r1", 2.0, None), ("B", "old", "r2", 8.0, 0.5), ("A", "new", "r1", 6.0, 0.1)]
    frame = spark.createDataFrame(rows, "mrio_region string, period string, model string, total_event_dmg double, capital_share double")
    found = {(r.mrio_region, r.period): tuple(r)[2:] for r in impact.period_comparison(frame, {"old": (2001, 2010), "new": (2011, 2014)}).collect()}
    assert found == {("A", "old"): (2, 2 / 10 / 2, 3.0, 0.2), ("B", "old"): (1, 1 / 10 / 2, 8.0, 0.5), ("A", "new"): (1, 1 / 4, 6.0, 0.1)}
