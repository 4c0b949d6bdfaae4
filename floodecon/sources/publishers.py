"""Parse the tables of publishers that each use a sheet layout of their own.

Every table holds flows between industries, in the same order on lines and columns, and
final demand by region and category. A layout only says where a line's seller and values
stand, and what its columns after the flows are called; the rest is common: a line's first
values are sales to the industries, in the order of the lines, and the others go by their
column heads. Lines are exploded where they lie; only a table's labels are joined to them.

All readers return one row per nonzero cell: ``table_name``, ``block`` (``flows``,
``demand``, ``value_added`` or ``output``), the seller's ``region`` and ``sector``, the
``buyer_region`` and ``buyer`` (a sector or demand category) and the ``value``. Industries
without any sale and purchase have no rows here; :func:`industries` lists them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.sources.sheets import number

CELL = ["table_name", "block", "region", "sector", "buyer_region", "buyer"]

# The rest of the world in two-level tables: its parts, and the region they merge into.
REST_OF_WORLD = {part: "ROW" for part in ("WA", "WE", "WF", "WL", "WM")}

# A sector of world tables that only passes goods on, and the one it can be merged into.
RE_EXPORT = {"Re-export & Re-import": "Others"}


# The region of totals in tables with fixed ranges.
TOTAL = "TOT"


def _heads(regions: Column, labels: Column) -> Column:
    return F.transform(F.arrays_zip(regions.alias("r"), labels.alias("l")), lambda x: F.struct(x["r"].alias("region"), x["l"].alias("label")))


def _from(cells: Column, first: int) -> Column:
    """Cells from column ``first`` (0-based) to the end."""
    return F.slice(cells, F.lit(first + 1), F.greatest(F.size(cells) - first, F.lit(0)))


def _line(sheets: DataFrame, line_no: int, name: str) -> DataFrame:
    return sheets.where(F.col("line_no") == line_no).select("table_name", F.col("cells").alias(name))


# Block exports: the line above the first industry names the columns. An industry's region, sector
# and first flow stand in these columns; both labels are repeated before its final demand.
BLOCK_LINE, BLOCK_REGION, BLOCK_SECTOR, BLOCK_FLOW = 8, 2, 5, 6
VALUE_ADDED_LINES = 6  # categories of value added, below the repeated labels of the industries


def _filled(cell: Column) -> Column:
    return F.trim(F.coalesce(cell, F.lit(""))) != ""


def _block_edges(sheets: DataFrame) -> DataFrame:
    """Where the blocks of each table lie, from its labels, so that exports of any size keep every line.

    Industries end at the first line without a region (``n`` of them, and as many columns).
    Final demand follows an industry's second sector label, at column ``demand``; its first
    category recurs every ``each`` columns, once per region.
    """
    line, cells = F.col("line_no"), F.col("cells")
    end = F.min(F.when((line >= BLOCK_LINE) & ~_filled(F.get(cells, F.lit(BLOCK_REGION))), line))
    found = sheets.groupBy("table_name").agg(
        (F.coalesce(end, F.max(line) + 1) - BLOCK_LINE).alias("n"),
        F.first(F.when(line == BLOCK_LINE - 1, cells), ignorenulls=True).alias("names"),
        F.first(F.when(line == BLOCK_LINE, cells), ignorenulls=True).alias("one"),
    )
    after = F.col("n") + BLOCK_FLOW
    label = F.array_position(F.slice("one", after + 1, F.size("one")), F.get("one", F.lit(BLOCK_SECTOR)))
    found = found.withColumn("demand", (after + label).cast("int"))
    found = found.withColumn("names", F.slice("names", F.col("demand") + 1, F.size("names")))
    first, others = F.get("names", F.lit(0)), F.slice("names", 2, F.size("names"))
    ends = F.array_position(F.transform(others, lambda name: (name == first) | ~_filled(name) | (F.trim(name) == "total")), F.lit(True))
    return found.select("table_name", "n", "demand", "names", F.when(ends > 0, ends).otherwise(F.size("names")).cast("int").alias("each"))


def _blocks(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells, edges = F.col("cells"), _block_edges(sheets)
    own = sheets.join(edges, "table_name").where((F.col("line_no") >= BLOCK_LINE) & (F.col("line_no") < F.col("n") + BLOCK_LINE))
    own = own.select("table_name", "line_no", cells[BLOCK_REGION].alias("region"), cells[BLOCK_SECTOR].alias("sector"), "cells", "n", "demand", "each")
    order = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "region"))), lambda x: x["region"])
    regions = own.groupBy("table_name").agg(F.array_distinct(order).alias("regions"))
    width = F.col("each") * F.size("regions")
    values = F.concat(F.slice(cells, BLOCK_FLOW + 1, F.col("n")), F.slice(cells, F.col("demand") + 1, width))
    lines = own.join(regions, "table_name").select("table_name", "line_no", "region", "sector", values.alias("values"))
    # Demand columns name only their category; they follow the regions in order.
    spread = F.transform(
        F.slice("names", 1, width), lambda name, i: F.struct(F.get("regions", F.floor(i / F.col("each")).cast("int")).alias("region"), name.alias("label"))
    )
    return lines, edges.join(regions, "table_name").select("table_name", spread.alias("heads"))


def _two_level(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = F.col("cells")
    lines = sheets.where((F.col("line_no") >= 2) & (F.trim(cells[0]) != ""))  # satellite accounts have no region
    heads = _line(sheets, 0, "r").join(_line(sheets, 1, "l"), "table_name")
    return (
        lines.select("table_name", "line_no", cells[0].alias("region"), cells[1].alias("sector"), _from(cells, 2).alias("values")),
        heads.select("table_name", _heads(_from(F.col("r"), 2), _from(F.col("l"), 2)).alias("heads")),
    )


def _split(label: Column) -> tuple[Column, Column]:
    """Region and code of a joined label; codes may hold the separator too."""
    return F.regexp_extract(label, "^([^_]*)_", 1), F.regexp_extract(label, "^[^_]*_(.*)$", 1)


def _joined(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = F.col("cells")
    region, code = _split(cells[0])
    lines = sheets.where((F.col("line_no") >= 1) & cells[0].contains("_"))  # the last lines are totals
    heads = F.transform(_from(F.col("h"), 1), lambda x: F.struct(_split(x)[0].alias("region"), _split(x)[1].alias("label")))
    return (
        lines.select("table_name", "line_no", region.alias("region"), code.alias("sector"), _from(cells, 1).alias("values")),
        _line(sheets, 0, "h").select("table_name", heads.alias("heads")),
    )


def _ranges(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells, region = F.col("cells"), F.get("cells", F.lit(2))
    heads = _line(sheets, 4, "r").join(_line(sheets, 3, "l"), "table_name")
    lines = sheets.where((F.col("line_no") >= 6) & _filled(region) & (region != TOTAL))  # lines of totals follow
    return (
        lines.select("table_name", "line_no", region.alias("region"), cells[1].alias("sector"), _from(cells, 4).alias("values")),
        heads.select("table_name", _heads(_from(F.col("r"), 4), _from(F.col("l"), 4)).alias("heads")),
    )


def _world(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    def part(name: str, *columns: Column) -> DataFrame:
        return sheets.where(F.col("file") == name).select("table_name", "line_no", *columns)

    cells = F.col("cells")
    label = part("labels_T", cells[0].alias("region"), cells[2].alias("sector"))
    flows, demand = part("T", cells.alias("flows")), part("FD", cells.alias("demand"))
    lines = label.join(flows, ["table_name", "line_no"]).join(demand, ["table_name", "line_no"])
    order = F.array_sort(F.collect_list(F.struct("line_no", cells[0].alias("region"), cells[2].alias("label"))))
    heads = sheets.where(F.col("file") == "labels_FD").groupBy("table_name").agg(order.alias("h"))
    return (
        lines.select("table_name", "line_no", "region", "sector", F.concat("flows", "demand").alias("values")),
        heads.select("table_name", F.transform("h", lambda x: F.struct(x["region"].alias("region"), x["label"].alias("label"))).alias("heads")),
    )


LAYOUTS = {"blocks": _blocks, "two_level": _two_level, "world": _world, "joined": _joined, "ranges": _ranges}


def _lines(sheets: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    own = sheets.where(F.col("layout") == layout).dropDuplicates(["table_name", "file", "line_no"])
    return LAYOUTS[layout](own)


def industries(sheets: DataFrame, layout: str) -> DataFrame:
    """(table_name, region, sector) of every industry, idle ones included."""
    return _lines(sheets, layout)[0].select("table_name", "region", "sector")


def read(sheets: DataFrame, layout: str) -> DataFrame:
    """Flows, demand and published output of all tables of one layout."""
    lines, heads = _lines(sheets, layout)
    order = F.array_sort(F.collect_list(F.struct("line_no", "region", F.col("sector").alias("label"))))
    buyers = lines.groupBy("table_name").agg(order.alias("buyers"))  # as many as a sheet has lines
    shift = F.size("heads") - F.size("values")  # heads end where values end
    flow = F.col("at") < F.size("buyers")
    head = F.get("heads", F.col("at") + F.col("shift"))
    buyer_region = F.when(flow, F.get("buyers", F.col("at"))["region"]).otherwise(head["region"])
    buyer = F.when(flow, F.get("buyers", F.col("at"))["label"]).otherwise(head["label"])
    cells = (
        lines.join(buyers.join(heads, "table_name"), "table_name")
        .select("table_name", "region", "sector", "buyers", "heads", shift.alias("shift"), F.posexplode("values").alias("at", "text"))
        .withColumn("value", number(F.col("text")))
        .where("value != 0")
        .select("table_name", F.when(flow, "flows").otherwise("demand").alias("block"), "region", "sector", buyer_region.alias("buyer_region"), buyer.alias("buyer"), "value")
    )
    if layout == "ranges":  # the last column is published output
        cells = cells.withColumn("block", F.when(F.col("buyer_region") == TOTAL, "output").otherwise(F.col("block")))
    return cells


def value_added(sheets: DataFrame) -> DataFrame:
    """Published value added of block exports, by category (``sector``) and industry (the buyer).

    Its lines follow the one below the industries that repeats all their sectors.
    """
    own = sheets.where("layout = 'blocks'").dropDuplicates(["table_name", "line_no"])
    lines = _blocks(own)[0]
    order = F.array_sort(F.collect_list(F.struct("line_no", "region", F.col("sector").alias("label"))))
    buyers = lines.groupBy("table_name").agg(order.alias("heads"))
    under = own.join(buyers, "table_name").withColumn("row", F.slice("cells", BLOCK_FLOW + 1, F.size("heads")))
    titles = under.where((F.col("line_no") >= F.size("heads") + BLOCK_LINE) & (F.col("row") == F.col("heads.label")))
    titles = titles.groupBy("table_name").agg(F.min("line_no").alias("title"))
    listed = under.join(titles, "table_name").where(F.col("line_no").between(F.col("title") + 1, F.col("title") + VALUE_ADDED_LINES))
    head = F.get("heads", F.col("at"))
    return (
        listed.select("table_name", "heads", F.col("cells")[BLOCK_SECTOR].alias("sector"), F.posexplode("row").alias("at", "text"))
        .withColumn("value", number(F.col("text")))
        .where("value != 0")
        .select("table_name", F.lit("value_added").alias("block"), F.lit("").alias("region"), "sector", head["region"].alias("buyer_region"), head["label"].alias("buyer"), "value")
    )


def rename(cells: DataFrame, names: Column, columns: list[str]) -> DataFrame:
    """Rename labels through a map column, keeping unlisted ones, and sum cells that then coincide."""
    renamed = cells.withColumns({c: F.coalesce(F.try_element_at(names, F.col(c)), F.col(c)) for c in columns})
    return renamed.groupBy(*CELL).agg(F.sum("value").alias("value")).where("value != 0")


def literal_map(names: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
