"""Parse published IO tables stored as raw sheet lines into long-form tables.

A sheet is stored one line per row with its cells as an array of text. Line 0 names
the buying region of every column, line 1 the buying sector (or final-demand
category); each data line holds the selling region, sector and a note, then the
square block of intermediate flows, the final-demand block, and the published total
output in the last cell. The last line is a short source note.

The parse joins each data line to its table's two header lines once (a line-level
join, so the wide header travels once per line, not once per cell), then explodes
the line by position. Nothing is collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small

# Table names in sheets are `<basename>-<year>`; stored tables are
# `<basename>_<year>_<sectors_agg>_<regions_agg>`.
SHEET_NAME_PATTERN = r"^(.+)-([0-9]{4})$"
FULL_SECTORS = "full_sectors"
FULL_REGIONS = "full_regions"

# Number of label cells before the first value cell of every data line.
LABEL_CELLS = 3

# Final-demand categories: the square block ends where the column labels turn to these.
DEMAND_CATEGORIES = ("households", "government", "capital formation", "inventory change")

# A join side with more header rows than this is shuffled instead of broadcast.
HEADER_BROADCAST_TABLES = 256


def number(cell: Column) -> Column:
    """Cell text as a number: blanks trimmed, empty or null as 0, exponent notation allowed."""
    return F.coalesce(F.trim(cell).try_cast("double"), F.lit(0.0))


def number_or_null(cell: Column) -> Column:
    """Cell text as a number, keeping a blank or null cell null."""
    return F.nullif(F.trim(cell), F.lit("")).try_cast("double")


def table_identity(table_name: Column) -> dict[str, Column]:
    """Basename, year and table_id of a sheet named `<basename>-<year>`."""
    basename = F.nullif(F.regexp_extract(table_name, SHEET_NAME_PATTERN, 1), F.lit(""))
    year = F.nullif(F.regexp_extract(table_name, SHEET_NAME_PATTERN, 2), F.lit("")).cast("int")
    table_id = F.concat(
        basename, F.lit("_"), year.cast("string"), F.lit(f"_{FULL_SECTORS}_{FULL_REGIONS}")
    )
    return {"basename": basename, "year": year, "table_id": table_id}


class ParsedSheets(NamedTuple):
    """Lazily defined long-form views of a set of sheets."""

    tables: DataFrame  # table_name, table_id, basename, year, n, width
    industries: DataFrame  # table_id, line_no, region, sector, published_total, fd_total, n_cells, output
    z: DataFrame  # table_id, src_region, src_sector, dst_region, dst_sector, value (nonzero)
    y: DataFrame  # table_id, src_region, src_sector, dst_region, category, value (nonzero, as published)
    z_header: DataFrame  # table_id, position, region, sector of the square block's columns
    fd_header: DataFrame  # table_id, first final-demand column label
    unreadable: DataFrame  # table_id, line_no, region, sector, column, text of values that are no numbers


def parse_sheets(sheets: DataFrame) -> ParsedSheets:
    """Parse every sheet of ``sheets`` (table_name, line_no, cells) in one plan."""
    lines = sheets.dropDuplicates(["table_name", "line_no"])
    data = lines.where((F.col("line_no") >= 2) & (F.size("cells") > LABEL_CELLS))

    counts = data.groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("n"))
    head0 = lines.where(F.col("line_no") == 0).select("table_name", F.col("cells").alias("h_region"))
    head1 = lines.where(F.col("line_no") == 1).select("table_name", F.col("cells").alias("h_sector"))
    ident = table_identity(F.col("table_name"))
    tables = (
        counts.join(head0, "table_name")
        .join(head1, "table_name")
        .select(
            "table_name",
            ident["table_id"].alias("table_id"),
            ident["basename"].alias("basename"),
            ident["year"].alias("year"),
            "n",
            F.size("h_region").alias("width"),
            F.size(F.filter(F.slice("h_sector", LABEL_CELLS + 1, F.size("h_sector") - LABEL_CELLS - 1), lambda c: ~c.isin(*DEMAND_CATEGORIES))).alias("flow_columns"),
            "h_region",
            "h_sector",
        )
    )

    lined = data.join(broadcast_if_small(tables, HEADER_BROADCAST_TABLES), "table_name")

    n = F.col("n")
    width = F.col("width")
    cells = F.col("cells")
    first_z = F.lit(LABEL_CELLS + 1)  # 1-based position of the first flow cell
    last_z = n + LABEL_CELLS
    first_fd = last_z + 1
    last_fd = width - 1

    def positions(lo: Column, hi: Column) -> Column:
        return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)

    def numbers(first: Column, count: Column) -> Column:
        return F.transform(F.slice(cells, first, F.greatest(count, F.lit(0))), number)

    demand = numbers(first_fd, last_fd - first_fd + 1)
    fd_sum = total(demand)
    # A seller whose demand adds up to less than nothing loses its negative cells.
    repaired = F.when(fd_sum < 0, total(F.filter(demand, lambda v: v > 0))).otherwise(fd_sum)
    industries = lined.select(
        "table_id",
        "line_no",
        cells[0].alias("region"),
        cells[1].alias("sector"),
        number_or_null(F.try_element_at(cells, width)).alias("published_total"),
        fd_sum.alias("fd_total"),
        F.size(cells).alias("n_cells"),
        (total(numbers(first_z, n)) + repaired).alias("output"),
    )
    texts = F.transform(F.slice(cells, first_z, F.size(cells)), lambda c, i: F.struct((i + LABEL_CELLS).alias("column"), c.alias("text")))
    wrong = F.filter(texts, lambda c: (F.trim(c["text"]) != "") & F.trim(c["text"]).try_cast("double").isNull())
    unreadable = lined.select("table_id", "line_no", cells[0].alias("region"), cells[1].alias("sector"), F.inline(wrong))

    def block(lo: Column, hi: Column) -> Column:
        return F.explode(
            F.transform(
                positions(lo, hi),
                lambda p: F.struct(
                    F.try_element_at(cells, p).alias("txt"),
                    F.try_element_at(F.col("h_region"), p).alias("col_region"),
                    F.try_element_at(F.col("h_sector"), p).alias("col_label"),
                ),
            )
        ).alias("c")

    z = (
        lined.select(
            "table_id",
            cells[0].alias("src_region"),
            cells[1].alias("src_sector"),
            block(first_z, last_z),
        )
        .select(
            "table_id",
            "src_region",
            "src_sector",
            F.col("c.col_region").alias("dst_region"),
            F.col("c.col_label").alias("dst_sector"),
            number(F.col("c.txt")).alias("value"),
        )
        .where(F.col("value") != 0)
    )
    y = (
        lined.select(
            "table_id",
            cells[0].alias("src_region"),
            cells[1].alias("src_sector"),
            block(first_fd, last_fd),
        )
        .select(
            "table_id",
            "src_region",
            "src_sector",
            F.col("c.col_region").alias("dst_region"),
            F.col("c.col_label").alias("category"),
            number(F.col("c.txt")).alias("value"),
        )
        .where(F.col("value") != 0)
    )
    z_header = tables.select(
        "table_id",
        F.posexplode(F.slice(F.col("h_region"), LABEL_CELLS + 1, F.col("n"))).alias("position", "region"),
        F.col("h_sector"),
        F.col("n"),
    ).select(
        "table_id",
        "position",
        "region",
        F.element_at(F.col("h_sector"), F.col("position") + LABEL_CELLS + 1).alias("sector"),
    )
    fd_header = tables.select(
        "table_id",
        F.try_element_at(F.col("h_region"), F.col("n") + LABEL_CELLS + 1).alias("region"),
        F.try_element_at(F.col("h_sector"), F.col("n") + LABEL_CELLS + 1).alias("sector"),
    )
    return ParsedSheets(
        tables.drop("h_region", "h_sector"), industries, z, y, z_header, fd_header, unreadable
    )


def square_check(parsed: ParsedSheets) -> DataFrame:
    """Per table: is the intermediate block square, its columns the same industries as its rows?

    Its width is the number of columns before the total that no final-demand category
    labels. It is square when there are as many data lines and the columns name exactly
    the data lines' industries, so a sheet that lost a line is not.
    """
    ind = parsed.industries.select("table_id", "region", "sector").distinct()
    matched = (
        parsed.z_header.join(ind, ["table_id", "region", "sector"], "left_semi")
        .groupBy("table_id")
        .agg(F.countDistinct("region", "sector").alias("matched"))
    )
    return (
        parsed.tables.join(matched, "table_id", "left")
        .select(
            "table_id",
            "n",
            F.coalesce("matched", F.lit(0)).alias("matched"),
            ((F.coalesce("matched", F.lit(0)) == F.col("n")) & (F.col("flow_columns") == F.col("n"))).alias("square"),
        )
    )
