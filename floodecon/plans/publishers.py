"""Queries over published IO tables in their publishers' own layouts, and accounts that compare them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodecon.config import run_dir
from floodecon.sources import publishers
from floodecon.sources.concordance import concordance, validate_concordance
from floodecon.sources.publishers import REST_OF_WORLD, RE_EXPORT, literal_map
from floodecon.sources.sheets import table_identity
from floodecon.sources.tables import read_table

MILLION, THOUSAND = 1_000_000, 1_000
FACTORS = {"blocks": MILLION, "two_level": MILLION, "world": THOUSAND, "joined": MILLION, "ranges": MILLION}
INDUSTRY = ["table_name", "region", "sector"]


def _sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publisher_sheets")


def _labels(spark: SparkSession, root: str, layout: str, mapping: str) -> dict[str, str]:
    """One of a layout's label maps; these are fixed lists of at most some hundred names."""
    rows = read_table(spark, root, "publisher_labels").where((F.col("layout") == layout) & (F.col("mapping") == mapping))
    return {r.original: r.target for r in validate_concordance(rows, f"{layout} {mapping}").collect()}


def _split_regions(spark: SparkSession, root: str) -> dict[str, str]:
    return {r.original: r.target for r in concordance(spark, root, "region", "fix_split").collect()}


def ingest_euregio_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Flows, demand and value added of regional block exports, regions as published."""
    sheets = _sheets(spark, root)
    return publishers.read(sheets, "blocks").unionByName(publishers.value_added(sheets))


def ingest_exiobase(spark: SparkSession, root: str, merge_rest: bool = True) -> DataFrame:
    """Flows and demand of two-level tables, without satellite accounts; the rest of the world is one region."""
    cells = publishers.read(_sheets(spark, root), "two_level")
    return publishers.rename(cells, literal_map(REST_OF_WORLD), ["region", "buyer_region"]) if merge_rest else cells


def ingest_eora(spark: SparkSession, root: str, merge_re_export: bool = False) -> DataFrame:
    """Flows and demand of world tables, negative demand dropped; re-exports can be merged into other sectors."""
    cells = publishers.read(_sheets(spark, root), "world").where("block != 'demand' or value > 0")
    return publishers.rename(cells, literal_map(RE_EXPORT), ["sector", "buyer"]) if merge_re_export else cells


def ingest_oecd(spark: SparkSession, root: str) -> DataFrame:
    """Flows and demand of tables with joined labels, without the total-demand group, sectors by name."""
    cells = publishers.read(_sheets(spark, root), "joined").where("buyer_region not in ('ALL', '')")
    return publishers.rename(cells, literal_map(_labels(spark, root, "joined", "sector_name")), ["sector", "buyer"])


def ingest_wiod(spark: SparkSession, root: str) -> DataFrame:
    """Flows, demand and published output of world tables with fixed ranges."""
    return publishers.read(_sheets(spark, root), "ranges")


def ingest_euregio(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accounts of every regional industry of the block exports, with split regions merged.

    Stores the cells and a catalogue row per table below ``out``. Returns sales, final demand
    (negative cells as 0), output, purchases, gross value added, and the published one.
    """
    base = out or run_dir(spark, "regional-tables")
    regions = literal_map(_split_regions(spark, root))
    merged = publishers.rename(ingest_euregio_blocks(spark, root), regions, ["region", "buyer_region"])
    merged.write.mode("overwrite").partitionBy("block").parquet(f"{base}/cells")
    cells = spark.read.schema(merged.schema).parquet(f"{base}/cells")
    _write_catalogue(cells, F.lit(MILLION), base)

    def total(block: str, name: str, value=F.col("value"), side=("region", "sector")) -> DataFrame:
        keys = [F.col(c).alias(k) for c, k in zip(("table_name", *side), INDUSTRY, strict=True)]
        return cells.where(F.col("block") == block).groupBy(*keys).agg(F.sum(value).alias(name))

    buyer = ("buyer_region", "buyer")
    listed = publishers.industries(_sheets(spark, root), "blocks")
    listed = listed.withColumn("region", F.coalesce(F.try_element_at(regions, F.col("region")), F.col("region"))).distinct()
    parts = [
        total("flows", "sales"),
        total("demand", "final_demand", F.greatest("value", F.lit(0.0))),
        total("flows", "purchases", side=buyer),
        total("value_added", "published_va", side=buyer),
    ]
    joined = reduce(lambda left, right: left.join(right, INDUSTRY, "left"), parts, listed).na.fill(0.0)
    identity = table_identity(F.col("table_name"))
    output = F.col("sales") + F.col("final_demand")
    return joined.select(
        "table_name", identity["basename"].alias("basename"), identity["year"].alias("year"), "region", "sector",
        "sales", "final_demand", output.alias("output"), "purchases", (output - F.col("purchases")).alias("gva"), "published_va",
    )


def _write_catalogue(cells: DataFrame, factor, base: str) -> None:
    identity = table_identity(F.col("table_name"))
    names = cells.select("table_name", factor.alias("monetary_factor")).distinct()
    names.select("table_name", identity["basename"].alias("basename"), identity["year"].alias("year"), "monetary_factor").write.mode("overwrite").parquet(f"{base}/catalogue")


def _repair(cells: DataFrame) -> DataFrame:
    """Zero the negative demand cells of sellers whose total demand is negative."""
    demand = F.sum(F.when(F.col("block") == "demand", F.col("value"))).over(Window.partitionBy(*INDUSTRY))
    lost = (F.col("block") == "demand") & (F.col("value") < 0) & (F.col("_demand") < 0)
    return cells.withColumn("_demand", demand).where(~F.coalesce(lost, F.lit(False))).drop("_demand")


def build_common_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Output, demand and value added of all publishers' tables by common regions and sectors.

    Stores the aggregated cells and a catalogue row per table below ``out``. Values are in
    currency units; value added is at least 0.
    """
    base = out or run_dir(spark, "common-tables")
    sheets = _sheets(spark, root)
    readers = {"blocks": ingest_euregio_blocks, "two_level": ingest_exiobase, "world": ingest_eora, "joined": ingest_oecd, "ranges": ingest_wiod}
    first_names = {  # what a reader renames before the common labels apply
        "blocks": (_split_regions(spark, root), {}),
        "two_level": (REST_OF_WORLD, {}),
        "joined": ({}, _labels(spark, root, "joined", "sector_name")),
    }
    tables, listed = [], []
    for layout, read in readers.items():
        regions, sectors = first_names.get(layout, ({}, {}))
        common = [_labels(spark, root, layout, f"common_{kind}") for kind in ("region", "sector")]
        region, sector = (
            literal_map(names | {a: names.get(b, b) for a, b in first.items()} | {"": ""}) for names, first in zip(common, (regions, sectors), strict=True)
        )
        cells = _repair(read(spark, root).where("block in ('flows', 'demand')"))
        cells = publishers.rename(publishers.rename(cells, region, ["region", "buyer_region"]), sector, ["sector", "buyer"])
        tables.append(cells.withColumn("layout", F.lit(layout)))
        names = publishers.industries(sheets, layout).withColumns(
            {c: F.coalesce(F.try_element_at(m, F.col(c)), F.col(c)) for c, m in (("region", region), ("sector", sector))}
        )
        listed.append(names.distinct().withColumn("layout", F.lit(layout)))
    merged = reduce(DataFrame.unionByName, tables)
    merged.write.mode("overwrite").partitionBy("layout").parquet(f"{base}/cells")
    cells = spark.read.schema(merged.schema).parquet(f"{base}/cells")
    factor = F.try_element_at(F.create_map(*[F.lit(x) for pair in FACTORS.items() for x in pair]), F.col("layout"))
    _write_catalogue(cells, factor, base)

    sold = cells.groupBy("layout", *INDUSTRY).agg(F.sum("value").alias("output"), F.sum(F.when(F.col("block") == "demand", F.col("value"))).alias("final_demand"))
    bought = cells.where("block = 'flows'").groupBy("layout", "table_name", F.col("buyer_region").alias("region"), F.col("buyer").alias("sector"))
    keys = ["layout", *INDUSTRY]
    joined = reduce(DataFrame.unionByName, listed).join(sold, keys, "left").join(bought.agg(F.sum("value").alias("purchases")), keys, "left").na.fill(0.0)
    gva = F.greatest(F.col("output") - F.col("purchases"), F.lit(0.0))
    year = table_identity(F.col("table_name"))["year"]
    accounts = joined.select("layout", "table_name", year.alias("year"), "region", "sector", *[(c * factor).alias(n) for c, n in ((F.col("output"), "output"), (F.col("final_demand"), "final_demand"), (gva, "gva"))])
    regional = F.sum("gva").over(Window.partitionBy("table_name", "region"))
    return accounts.withColumn("gva_share", F.when(regional != 0, F.col("gva") / regional))


def compare_tables(accounts: DataFrame) -> DataFrame:
    """Each industry's output and value added against the median of all tables of its year.

    Industries of the same year, region and sector are peers; those without another one have
    no row. A window holds one row per table of that year. Ratios to a median of 0 are null.
    """
    peers = Window.partitionBy("year", "region", "sector")
    ratios = [F.when(F.median(c).over(peers) != 0, F.col(c) / F.median(c).over(peers)).alias(f"{c}_ratio") for c in ("output", "gva")]
    gap = F.col("gva_share") - F.median("gva_share").over(peers)
    compared = accounts.where(F.col("year").isNotNull()).select(
        "table_name", "year", "region", "sector", F.count("*").over(peers).alias("tables"), *ratios, gap.alias("share_gap")
    )
    return compared.where("tables > 1")


def compare_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Where one publisher's table departs from all others for the same year."""
    return compare_tables(build_common_accounts(spark, root))
