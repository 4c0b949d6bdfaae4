"""Regional accounts: value added, capital stock, final demand and GVA shares per industry."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDUSTRY = ["table_id", "region", "sector"]


def raw_value_added(output: DataFrame, z: DataFrame) -> DataFrame:
    """Per industry, x minus the column sum of the intermediate flows it buys (negatives kept)."""
    bought = (
        z.groupBy("table_id", "dst_region", "dst_sector")
        .agg(F.sum("value").alias("_bought"))
        .withColumnRenamed("dst_region", "region")
        .withColumnRenamed("dst_sector", "sector")
    )
    return output.join(bought, INDUSTRY, "left").select(
        *INDUSTRY, "output", (F.col("output") - F.coalesce("_bought", F.lit(0.0))).alias("gva_raw")
    )


def regional_gva(raw: DataFrame, tables: DataFrame) -> DataFrame:
    """Unclipped GVA per table and region, native and scaled by the table's monetary factor.

    ``tables`` carries table_id, year and monetary_factor.
    """
    return (
        raw.groupBy("table_id", "region")
        .agg(F.sum("gva_raw").alias("gva_native"))
        .join(tables.select("table_id", "year", "monetary_factor"), "table_id")
        .select(
            "table_id",
            "year",
            "region",
            "gva_native",
            (F.col("gva_native") * F.col("monetary_factor")).alias("gva"),
        )
    )


def final_demand_totals(y: DataFrame) -> DataFrame:
    """Row sum of final demand per selling industry."""
    return (
        y.groupBy("table_id", "src_region", "src_sector")
        .agg(F.sum("value").alias("final_demand_native"))
        .withColumnRenamed("src_region", "region")
        .withColumnRenamed("src_sector", "sector")
    )


def indicator_panel(
    raw: DataFrame, y: DataFrame, tables: DataFrame, capital_ratios: DataFrame
) -> DataFrame:
    """Nine indicators per table and industry, in table units and in currency units.

    gva is value added clipped at 0 (a null stays null); kstock is gva times the sector's
    capital ratio (null without a ratio); gva_share is gva over the region's total gva
    (null when that total is 0).
    """
    fd = final_demand_totals(y)
    ratios = F.broadcast(capital_ratios.select("sector", "capital_ratio"))
    gva_native = F.when(F.col("gva_raw") < 0, F.lit(0.0)).otherwise(F.col("gva_raw"))
    factor = F.col("monetary_factor")
    panel = (
        raw.join(fd, INDUSTRY, "left")
        .join(tables.select("table_id", "year", "monetary_factor"), "table_id")
        .join(ratios, "sector", "left")
        .select(
            "table_id",
            "year",
            "region",
            "sector",
            gva_native.alias("gva_native"),
            (gva_native * factor).alias("gva"),
            (gva_native * F.col("capital_ratio")).alias("kstock_native"),
            (gva_native * F.col("capital_ratio") * factor).alias("kstock"),
            F.col("output").alias("output_native"),
            (F.col("output") * factor).alias("output"),
            F.coalesce("final_demand_native", F.lit(0.0)).alias("final_demand_native"),
            (F.coalesce("final_demand_native", F.lit(0.0)) * factor).alias("final_demand"),
        )
    )
    region_total = F.sum("gva").over(Window.partitionBy("table_id", "region"))
    return panel.withColumn(
        "gva_share", F.when(region_total == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("gva"), region_total))
    ).select(
        "table_id",
        "year",
        "region",
        "sector",
        "gva_native",
        "gva",
        "kstock_native",
        "kstock",
        "gva_share",
        "output_native",
        "output",
        "final_demand_native",
        "final_demand",
    )


def regional_totals(panel: DataFrame) -> DataFrame:
    """Per table and region: total clipped GVA and total final demand, currency units."""
    return panel.groupBy("table_id", "year", "region").agg(
        F.sum("gva").alias("gva"), F.sum("final_demand").alias("final_demand")
    )


def impacted_kstock(panel: DataFrame, aff_sectors: Iterable[str]) -> DataFrame:
    """Capital stock of the listed sectors, by table, region and sector (exact names)."""
    return panel.where(F.col("sector").isin(list(aff_sectors))).select(
        "table_id", "year", "region", "sector", "kstock"
    )


def impacted_shares(panel: DataFrame, aff_sectors: Iterable[str]) -> DataFrame:
    """GVA shares of the listed sectors, rescaled to sum to 1 per table and region."""
    total = F.sum("gva_share").over(Window.partitionBy("table_id", "region"))
    return (
        panel.where(F.col("sector").isin(list(aff_sectors)))
        .withColumn("_t", total)
        .select(
            "table_id",
            "year",
            "region",
            "sector",
            F.when((F.col("_t") == 0) | F.col("_t").isNull(), F.lit(None).cast("double"))
            .otherwise(F.try_divide(F.col("gva_share"), F.col("_t")))
            .alias("share"),
        )
    )


# A table id without its year: the family of tables whose years a wide panel lines up.
FAMILY_PATTERN = r"^(.+)_[0-9]{4}_(.+)$"


def wide_panel(panel: DataFrame, years: Iterable[int]) -> DataFrame:
    """One row per table family, region and sector; one column per (year, indicator), for export.

    A family is an edition at one aggregation (the table id without its year), so
    editions that publish the same year never share a column.
    """
    indicators = [
        "gva_native", "gva", "kstock_native", "kstock", "gva_share",
        "output_native", "output", "final_demand_native", "final_demand",
    ]
    family = F.concat(
        F.regexp_extract("table_id", FAMILY_PATTERN, 1), F.lit("_"), F.regexp_extract("table_id", FAMILY_PATTERN, 2)
    )
    return (
        panel.groupBy(family.alias("family"), "region", "sector")
        .pivot("year", list(years))
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in indicators])
    )
