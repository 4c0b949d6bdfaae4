"""Queries over the stored IO sheets: parse, repair, derive output, coefficients and accounts.

Each function takes a session and the folder of stored tables and returns a DataFrame.
Parsing runs inside the plan, so every query reads the raw sheets and grows with them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import checkpoint
from floodecon.operators import accounts, iotable
from floodecon.sources import sheets as sheet_source
from floodecon.sources.concordance import concordance, validate_concordance
from floodecon.sources.tables import read_table

# Sectors whose capital a flood damages directly, by default: farming, the
# manufacturing industries, utilities, building and transport (names exactly as in
# the sheets, trailing blank included).
DEFAULT_AFF_SECTORS = (
    "Crop and animal farming",
    "Food, drinks and tobacco",
    "Chemicals, plastics ",
    "Metals and machinery",
    "Vehicles and transport equipment",
    "Electricity and gas",
    "Construction",
    "Transport and storage",
)


class IOInputs:
    """The parsed sheets of one folder with their editions, defined lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.parsed = sheet_source.parse_sheets(read_table(spark, root, "io_sheets"))
        editions = read_table(spark, root, "io_editions").select("basename", "mrio", "unit", "monetary_factor")
        self.tables = self.parsed.tables.join(F.broadcast(editions), "basename", "left")

    @property
    def industries(self) -> DataFrame:
        return self.parsed.industries

    @property
    def z(self) -> DataFrame:
        return self.parsed.z

    @property
    def y(self) -> DataFrame:
        return self.parsed.y

    def y_repaired(self) -> DataFrame:
        return iotable.repair_negative_demand(self.parsed.y)

    def output(self) -> DataFrame:
        """Gross output of every industry, summed within its own line of the sheet."""
        return self.industries.select("table_id", "region", "sector", "output")

    def raw_value_added(self) -> DataFrame:
        return accounts.raw_value_added(self.output(), self.z)

    def panel(self) -> DataFrame:
        ratios = read_table(self.spark, self.root, "capital_ratios")
        return accounts.indicator_panel(self.raw_value_added(), self.y_repaired(), self.tables, ratios)


def repair_negative_demand(spark: SparkSession, root: str) -> DataFrame:
    """Final demand with the negative cells of net-negative sellers set to 0 (nonzero cells)."""
    return IOInputs(spark, root).y_repaired()


def clip_final_demand(spark: SparkSession, root: str) -> DataFrame:
    """Final demand with every negative cell set to 0, for every seller (nonzero cells)."""
    return iotable.clip_final_demand(IOInputs(spark, root).y)


def drop_total_demand(spark: SparkSession, root: str) -> DataFrame:
    """Final demand without the aggregate total-demand column group, repaired after that group is gone."""
    return iotable.repair_negative_demand(iotable.drop_total_demand(IOInputs(spark, root).y))


def gross_output(spark: SparkSession, root: str) -> DataFrame:
    """Gross output of every industry, after demand repair; idle industries give 0."""
    return IOInputs(spark, root).output()


def technical_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Input coefficients: each nonzero flow over the buyer's gross output."""
    io = IOInputs(spark, root)
    return iotable.technical_coefficients(io.z, io.output())


def allocation_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Output coefficients: each nonzero flow over the seller's gross output."""
    io = IOInputs(spark, root)
    return iotable.allocation_coefficients(io.z, io.output())


def regional_gva(spark: SparkSession, root: str) -> DataFrame:
    """Unclipped GVA of each region of each table, native and in currency units."""
    io = IOInputs(spark, root)
    return accounts.regional_gva(io.raw_value_added(), io.tables)


def indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """The per-industry indicator panel of every table."""
    return IOInputs(spark, root).panel()


def regional_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per table and region: clipped GVA and final demand in currency units."""
    return accounts.regional_totals(IOInputs(spark, root).panel())


def impacted_shares(spark: SparkSession, root: str, aff_sectors: Iterable[str] = DEFAULT_AFF_SECTORS) -> DataFrame:
    """GVA shares among the affected sectors, rescaled to sum to 1 per table and region."""
    return accounts.impacted_shares(IOInputs(spark, root).panel(), aff_sectors)


def impacted_kstock(spark: SparkSession, root: str, aff_sectors: Iterable[str] = DEFAULT_AFF_SECTORS) -> DataFrame:
    """Capital stock of the affected sectors by table, region and sector."""
    return accounts.impacted_kstock(IOInputs(spark, root).panel(), aff_sectors)


def complete_system(spark: SparkSession, root: str) -> DataFrame:
    """Gross output per industry: published when still valid, derived otherwise."""
    io = IOInputs(spark, root)
    return iotable.complete_system(io.industries, io.y, io.output())


def sort_io_table(spark: SparkSession, root: str) -> DataFrame:
    """Matrix position of every industry, sorted by region then sector."""
    return iotable.sort_io_table(IOInputs(spark, root).industries)


def missing_sectors(spark: SparkSession, root: str, sectors: Iterable[str] | None = None, strict: bool = False) -> DataFrame:
    """Requested sector names that a table lacks.

    By default the request is the sectors named in the capital-ratio table, which the
    accounts job needs. In strict mode a non-empty report raises after it is computed.
    """
    if sectors is None:
        sectors = [r.sector for r in read_table(spark, root, "capital_ratios").select("sector").distinct().collect()]
    report = iotable.missing_sectors(IOInputs(spark, root).industries, sectors)
    if strict:
        rows = report.limit(20).collect()
        if rows:
            raise ValueError(f"sectors missing from tables: {[tuple(r) for r in rows]}")
    return report


def unpivot_io_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per table and data line: labels, published total and published final-demand sum."""
    return IOInputs(spark, root).industries.select("table_id", "region", "sector", "published_total", "fd_total")


def io_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Industries whose published total is missing or differs from their published sales.

    The tolerance is 0.0005 per cell of the line, the rounding of three-decimal cells.
    """
    io = IOInputs(spark, root)
    zs = io.z.groupBy("table_id", F.col("src_region").alias("region"), F.col("src_sector").alias("sector")).agg(
        F.sum("value").alias("_z")
    )
    lines = io.industries.join(zs, ["table_id", "region", "sector"], "left").select(
        "table_id",
        "region",
        "sector",
        "published_total",
        (F.coalesce("_z", F.lit(0.0)) + F.col("fd_total")).alias("sales"),
        "n_cells",
    )
    gap = F.col("published_total") - F.col("sales")
    return lines.where(F.col("published_total").isNull() | (F.abs(gap) > F.lit(0.0005) * F.col("n_cells"))).select(
        "table_id", "region", "sector", "published_total", "sales", gap.alias("gap")
    )


def relabel(spark: SparkSession, root: str, mapping: str = "s16_to_6") -> DataFrame:
    """Intermediate flows with sector labels mapped on both axes; no rows merge."""
    m = concordance(spark, root, "sector", mapping)
    return iotable.map_labels(IOInputs(spark, root).z, m, ["src_sector", "dst_sector"])


def merge_duplicate_labels(spark: SparkSession, root: str, mapping: str = "s16_to_4") -> DataFrame:
    """Relabelled flows summed to one cell per label pair; exact zero sums dropped."""
    return iotable.merge_duplicate_labels(relabel(spark, root, mapping), iotable.Z_KEY)


def correct_regions(spark: SparkSession, root: str, mapping: str = "fix_split") -> DataFrame:
    """Intermediate flows with split region parts merged into their single code."""
    m = concordance(spark, root, "region", mapping)
    return iotable.aggregate_labels(IOInputs(spark, root).z, m, ["src_region", "dst_region"], iotable.Z_KEY)


def aggregate_regions(spark: SparkSession, root: str) -> DataFrame:
    """Repaired final demand aggregated to macro regions on the selling and buying side.

    Each table's region scheme picks the mapping `<scheme>_to_macro`; split parts are
    first merged. The two maps compose into one (original -> macro) map per scheme.
    """
    io = IOInputs(spark, root)
    split = concordance(spark, root, "region", "fix_split")
    regions = read_table(spark, root, "region_concordance")
    macro = (
        regions.where(F.col("mapping").endswith("_to_macro"))
        .select(F.regexp_replace("mapping", "_to_macro$", "").alias("mrio"), "original", "target")
        .distinct()
    )
    # A split part first maps to its merged code, then through its scheme's macro map.
    y = io.y_repaired().join(F.broadcast(io.tables.select("table_id", "mrio")), "table_id")
    y = iotable.map_labels(y, split, ["src_region", "dst_region"])
    m = F.broadcast(macro)
    for c in ["src_region", "dst_region"]:
        y = (
            y.join(m.withColumnRenamed("original", c).withColumnRenamed("target", "_t"), ["mrio", c], "left")
            .withColumn(c, F.coalesce(F.col("_t"), F.col(c)))
            .drop("_t")
        )
    return iotable.merge_duplicate_labels(y.drop("mrio"), iotable.Y_KEY)


def _inverse(spark: SparkSession, root: str, kind: str, report_dir: str | None = None):
    """Inverse of every table, with its convergence report written as a dataset.

    Tables whose series does not converge give no rows; they are listed in the report
    and named in a warning.
    """
    import logging

    from floodecon.config import run_dir
    from floodecon.operators import algebra
    from floodecon.sources import datasets

    io = IOInputs(spark, root)
    index = checkpoint(algebra.industry_index(io.industries))
    block = algebra.block_size(index)
    if kind == "leontief":
        coef = iotable.technical_coefficients(io.z, io.output())
    else:
        coef = iotable.allocation_coefficients(io.z, io.output())
    blocks = checkpoint(algebra.to_blocks(coef.where(F.col("value") != 0), index, block))
    inv, report = algebra.inverse_series(blocks, index, block)
    path = f"{report_dir or run_dir(spark, kind + '_report')}/report"
    datasets.write_dataset(report, path, f"{kind}_report")
    stored, _ = datasets.read_dataset(spark, path)
    failed = [r.table_id for r in stored.where(~F.col("converged")).select("table_id").collect()]
    if failed:
        logging.getLogger(__name__).warning("%s inverse does not exist or does not converge for %s", kind, failed)
    return algebra.from_blocks(inv, index, block), stored, index


def leontief_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Total requirements L = (I - A)^-1 of every table whose series converges (nonzero entries)."""
    return _inverse(spark, root, "leontief")[0]


def ghosh_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Supply-driven inverse G = (I - B)^-1 of every table whose series converges."""
    return _inverse(spark, root, "ghosh")[0]


def output_multipliers(spark: SparkSession, root: str) -> DataFrame:
    """Output multiplier per industry (column sum of L), total and within its own region."""
    from floodecon.operators import algebra

    return algebra.multipliers(leontief_inverse(spark, root))


def merge_rest_of_world(spark: SparkSession, root: str, mapping: str = "rest_of_world") -> DataFrame:
    """Intermediate flows with the sub-regions that a concordance lists merged on both axes.

    Without a region concordance of that name, and for tables without its regions, flows
    come out unchanged. Totals are conserved.
    """
    names = read_table(spark, root, "region_concordance").where(F.col("mapping") == mapping)
    names = validate_concordance(names, mapping)
    return iotable.aggregate_labels(IOInputs(spark, root).z, names, ["src_region", "dst_region"], iotable.Z_KEY)


def build_regional_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-industry indicator panel of every table; also writes regional totals and the wide panel.

    The panel is materialised once and the three outputs are written from it; the wide
    form has one column per (year, indicator) over the years present.
    """
    from floodecon.config import run_dir
    from floodecon.sources import datasets

    base = out or run_dir(spark, "accounts")
    panel = IOInputs(spark, root).panel()
    datasets.write_dataset(panel, f"{base}/panel", "panel", ["table_id"])
    stored, _ = datasets.read_dataset(spark, f"{base}/panel")
    stored = stored.select(*panel.columns)
    datasets.write_dataset(accounts.regional_totals(stored), f"{base}/regional_totals", "regional_totals")
    years = sorted(r.year for r in stored.select("year").distinct().collect())
    datasets.write_dataset(accounts.wide_panel(stored, years), f"{base}/wide_panel", "wide_panel")
    return stored
