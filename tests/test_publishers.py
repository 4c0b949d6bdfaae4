"""Publisher sheet layouts: tiny sheets made for the tests, and laws that hold on the stored ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from floodecon.plans import publishers as plans
from floodecon.sources import publishers

SHEETS = "layout string, table_name string, file string, line_no int, cells array<string>"


def _cells(df):
    return {(r.block, r.region, r.sector, r.buyer_region, r.buyer): r.value for r in df.collect()}


def test_two_level_sheet(spark):
    lines = [
        ["region", "", "A", "WA", "A", "WA"],
        ["", "sector", "farm", "farm", "home", "home"],
        ["A", "farm", "1", "", " 2e0 ", "-3"],
        ["WA", "farm", "4", "5", None, "6"],
        ["", "carbon", "9", "9", "9", "9"],
    ]
    sheets = spark.createDataFrame([("two_level", "t-2000", "sheet", i, line) for i, line in enumerate(lines)], SHEETS)
    assert _cells(publishers.read(sheets, "two_level")) == {
        ("flows", "A", "farm", "A", "farm"): 1.0,
        ("demand", "A", "farm", "A", "home"): 2.0,
        ("demand", "A", "farm", "WA", "home"): -3.0,
        ("flows", "WA", "farm", "A", "farm"): 4.0,
        ("flows", "WA", "farm", "WA", "farm"): 5.0,
        ("demand", "WA", "farm", "WA", "home"): 6.0,
    }


def test_joined_labels_keep_codes_with_separators(spark):
    lines = [["V1", "A_C1_2", "A_D", "A_HH", "ALL_HH", "OUT"], ["A_C1_2", "1", "2", "3", "3", "6"], ["A_D", "", "4", "", "", "4"], ["VA", "5", "5", "", "", ""]]
    sheets = spark.createDataFrame([("joined", "t-2000", "sheet", i, line) for i, line in enumerate(lines)], SHEETS)
    got = _cells(publishers.read(sheets, "joined").where("buyer_region = 'A'"))
    assert got == {("flows", "A", "C1_2", "A", "C1_2"): 1.0, ("flows", "A", "C1_2", "A", "D"): 2.0, ("demand", "A", "C1_2", "A", "HH"): 3.0, ("flows", "A", "D", "A", "D"): 4.0}


def test_world_files_meet_by_line(spark):
    files = {"labels_T": [["A", "Industries", "x"], ["A", "Industries", "Re-export & Re-import"]], "labels_FD": [["A", "Final demand", "home"]], "T": [["1", "2"], ["", "3"]], "FD": [["4"], ["-5"]]}
    sheets = spark.createDataFrame([("world", "t-2000", name, i, line) for name, lines in files.items() for i, line in enumerate(lines)], SHEETS)
    got = _cells(publishers.rename(publishers.read(sheets, "world"), publishers.literal_map(publishers.RE_EXPORT), ["sector", "buyer"]))
    assert got == {("flows", "A", "x", "A", "x"): 1.0, ("flows", "A", "x", "A", "Others"): 2.0, ("flows", "A", "Others", "A", "Others"): 3.0, ("demand", "A", "x", "A", "home"): 4.0, ("demand", "A", "Others", "A", "home"): -5.0}


def block_export(regions: list[str], sectors: list[str], categories: list[str], gap: int):
    """A made-up block export of any size and the cells it holds; ``gap`` other columns stand between the blocks."""
    industries = [(r, s) for r in regions for s in sectors]
    n, width = len(industries), len(regions) * len(categories)
    held = {}

    def value(*key):
        held[key] = float(len(held) + 1)
        return str(held[key])

    before, between = [""] * 6, ["9"] * gap
    lines = [[str(i)] for i in range(7)]
    lines.append([*before, *(f"i{i}" for i in range(n)), *["freight, kt"] * gap, *[""] * 5, *categories * len(regions), "total"])
    for i, (r, s) in enumerate(industries):
        flows = [value("flows", r, s, *buyer) for buyer in industries]
        demand = [value("demand", r, s, region, c) for region in regions for c in categories]
        lines.append(["", "X", r, "", str(i), s, *flows, *between, "X", r, "", str(i), s, *demand, "99"])
    rest = [""] * (gap + 5 + width + 1)
    lines.append(["", "", "", "", "", "freight, kt", *["9"] * n, *rest])
    lines += [[*before, *(r for r, _ in industries), *rest], [*before, *(f"u{i}" for i in range(n)), *rest], [*before, *(s for _, s in industries), *rest]]
    for name in [f"kind {k}" for k in range(publishers.VALUE_ADDED_LINES)]:
        lines.append(["", "", "", "", "", name, *(value("value_added", "", name, *buyer) for buyer in industries), *rest])
    lines.append(["", "", "", "", "", "jobs, 1000 persons", *["9"] * n, *rest])
    return lines, held


@pytest.mark.parametrize(("regions", "sectors", "categories", "gap"), [(40, 6, 4, 1), (3, 2, 5, 3), (1, 2, 2, 1)])
def test_block_exports_of_any_size_keep_every_line(spark, regions, sectors, categories, gap):
    names = [[f"{kind}{i}" for i in range(count)] for kind, count in (("R", regions), ("s", sectors), ("c", categories))]
    lines, held = block_export(*names, gap)
    other, _ = block_export(["Z"], ["x", "y"], ["home"], 1)
    rows = [("blocks", table, "sheet", i, line) for table, sheet in (("t-2000", lines), ("u-2000", other)) for i, line in enumerate(sheet)]
    sheets = spark.createDataFrame(rows, SHEETS)
    found = publishers.read(sheets, "blocks").unionByName(publishers.value_added(sheets))
    assert _cells(found.where("table_name = 't-2000'")) == held


@pytest.mark.parametrize("count", [2, 70])
def test_range_tables_of_any_size_keep_every_line(spark, count):
    """A made-up world table with ``count`` regions of two sectors."""
    industries = [(f"R{i}", s) for i in range(count) for s in ("farm", "mine")]
    demand = [(f"R{i}", "home") for i in range(count)]
    heads = [*industries, *demand, ("TOT", "output")]
    lines = [[""], [""], [""], ["", "", "", "", *(s for _, s in heads)], ["", "", "", "", *(r for r, _ in heads)], [""]]
    lines += [["n", s, r, "r", *(str(i + k + 1) for k in range(len(heads)))] for i, (r, s) in enumerate(industries)]
    lines += [["", "all purchases", "TOT", "r0", *["5"] * len(heads)]]
    sheets = spark.createDataFrame([("ranges", "t-2000", "sheet", i, line) for i, line in enumerate(lines)], SHEETS)
    blocks = ["flows"] * len(industries) + ["demand"] * count + ["output"]
    assert _cells(publishers.read(sheets, "ranges")) == {
        (block, *seller, *head): float(i + k + 1) for i, seller in enumerate(industries) for k, (block, head) in enumerate(zip(blocks, heads, strict=True))
    }


def test_published_output_matches_sales(spark, small):
    """Nine in ten published outputs equal the sum of a line's sales."""
    cells = plans.ingest_wiod(spark, small)
    sums = cells.groupBy("table_name", "region", "sector").pivot("block", ["flows", "demand", "output"]).sum("value").na.fill(0.0)
    near = F.abs(F.col("flows") + F.col("demand") - F.col("output")) < 0.01 * F.abs("output") + 0.1
    assert sums.agg(F.avg(near.cast("int"))).first()[0] > 0.85


def test_regional_accounts_balance(spark, small):
    rows = plans.ingest_euregio(spark, small)
    totals = rows.groupBy("table_name").agg(F.sum("sales").alias("s"), F.sum("purchases").alias("p"), F.count("*").alias("n")).collect()
    assert totals and all(r.s == pytest.approx(r.p) and r.n == 30 * 6 for r in totals)
    assert not {r.region for r in rows.select("region").distinct().collect()} & {"XAQ1", "XAQ2", "XAQ3"}


def test_merging_keeps_total_output(spark, small):
    common = plans.build_common_accounts(spark, small)
    assert common.groupBy("table_name", "region", "sector").count().where("count > 1").count() == 0
    assert {r.layout for r in common.select("layout").distinct().collect()} == set(plans.FACTORS)
    merged = {r.table_name: r.x for r in common.where("layout = 'joined'").groupBy("table_name").agg((F.sum("output") / 1e6).alias("x")).collect()}
    cells = plans._repair(plans.ingest_oecd(spark, small))
    for r in cells.groupBy("table_name").agg(F.sum("value").alias("x")).collect():
        assert merged[r.table_name] == pytest.approx(r.x)
