"""Operators on long-form IO tables: demand treatment, output, coefficients, relabelling.

Every operator keeps ``table_id`` in its keys, so one plan handles all tables and years.
``z`` rows are (table_id, src_region, src_sector, dst_region, dst_sector, value); ``y``
rows are (table_id, src_region, src_sector, dst_region, category, value); an absent
cell is 0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SELLER = ["table_id", "src_region", "src_sector"]
Z_KEY = ["table_id", "src_region", "src_sector", "dst_region", "dst_sector"]
Y_KEY = ["table_id", "src_region", "src_sector", "dst_region", "category"]


def repair_negative_demand(y: DataFrame) -> DataFrame:
    """Zero the negative final-demand cells of sellers whose total final demand is negative.

    Sellers with a non-negative total keep every cell, negatives included. Cells that
    become 0 are dropped, so the output holds nonzero cells only.
    """
    total = F.sum("value").over(Window.partitionBy(*SELLER))
    return (
        y.withColumn("_total", total)
        .withColumn(
            "value",
            F.when((F.col("_total") < 0) & (F.col("value") < 0), F.lit(0.0)).otherwise(F.col("value")),
        )
        .where(F.col("value") != 0)
        .drop("_total")
    )


def repaired_sellers(y: DataFrame) -> DataFrame:
    """Sellers whose final demand the repair changes: (table_id, src_region, src_sector)."""
    return (
        y.groupBy(*SELLER)
        .agg(F.sum("value").alias("total"), F.min("value").alias("low"))
        .where((F.col("total") < 0) & (F.col("low") < 0))
        .select(*SELLER)
    )


def clip_final_demand(y: DataFrame) -> DataFrame:
    """Set every negative final-demand cell to 0, whatever its seller's total."""
    return y.where(F.col("value") > 0)


def drop_total_demand(y: DataFrame, groups: Iterable[str] = ("ALL",)) -> DataFrame:
    """Remove the aggregate total-demand column group (a buying region such as ``ALL``)."""
    return y.where(~F.col("dst_region").isin(list(groups)))


def gross_output(industries: DataFrame, z: DataFrame, y: DataFrame) -> DataFrame:
    """x = row sum of intermediate sales + row sum of final demand, for every listed industry.

    ``y`` is the final demand to use (normally repaired). Idle industries get 0.
    """
    zs = z.groupBy(*SELLER).agg(F.sum("value").alias("_z"))
    ys = y.groupBy(*SELLER).agg(F.sum("value").alias("_y"))
    ind = industries.select("table_id", F.col("region").alias("src_region"), F.col("sector").alias("src_sector"))
    return (
        ind.join(zs, SELLER, "left")
        .join(ys, SELLER, "left")
        .select(
            "table_id",
            F.col("src_region").alias("region"),
            F.col("src_sector").alias("sector"),
            (F.coalesce("_z", F.lit(0.0)) + F.coalesce("_y", F.lit(0.0))).alias("output"),
        )
    )


def _divide_or_zero(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def technical_coefficients(z: DataFrame, output: DataFrame) -> DataFrame:
    """A(i, j) = Z(i, j) / x(j), the buyer's output; 0 where x(j) is 0."""
    x = output.select(
        "table_id", F.col("region").alias("dst_region"), F.col("sector").alias("dst_sector"), F.col("output").alias("_x")
    )
    return z.join(x, ["table_id", "dst_region", "dst_sector"], "left").select(
        *Z_KEY, _divide_or_zero(F.col("value"), F.coalesce("_x", F.lit(0.0))).alias("value")
    )


def allocation_coefficients(z: DataFrame, output: DataFrame) -> DataFrame:
    """B(i, j) = Z(i, j) / x(i), the seller's output; 0 where x(i) is 0."""
    x = output.select(
        "table_id", F.col("region").alias("src_region"), F.col("sector").alias("src_sector"), F.col("output").alias("_x")
    )
    return z.join(x, SELLER, "left").select(
        *Z_KEY, _divide_or_zero(F.col("value"), F.coalesce("_x", F.lit(0.0))).alias("value")
    )


def complete_system(
    industries: DataFrame, y: DataFrame, output: DataFrame
) -> DataFrame:
    """Gross output per industry, published where still valid, otherwise derived.

    A table keeps its published totals only when the demand repair changed none of its
    sellers; any null published total, or any repair, makes the industry ``derived``.
    """
    repaired_tables = repaired_sellers(y).select("table_id").distinct().withColumn("_repaired", F.lit(True))
    pub = industries.select("table_id", "region", "sector", "published_total")
    return (
        output.join(pub, ["table_id", "region", "sector"], "left")
        .join(repaired_tables, "table_id", "left")
        .select(
            "table_id",
            "region",
            "sector",
            F.when(F.col("_repaired").isNull() & F.col("published_total").isNotNull(), F.col("published_total"))
            .otherwise(F.col("output"))
            .alias("output"),
            F.when(F.col("_repaired").isNull() & F.col("published_total").isNotNull(), F.lit("published"))
            .otherwise(F.lit("derived"))
            .alias("source"),
        )
    )


def map_labels(df: DataFrame, mapping: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each listed column's value by its ``target`` where it is an ``original``.

    ``mapping`` is (original, target) with unique originals; unlisted labels stay.
    The mapping is a fixed concordance, so it is broadcast.
    """
    m = F.broadcast(mapping.select("original", "target"))
    out = df
    for c in columns:
        out = (
            out.join(m.withColumnRenamed("original", c).withColumnRenamed("target", f"_{c}_t"), c, "left")
            .withColumn(c, F.coalesce(F.col(f"_{c}_t"), F.col(c)))
            .drop(f"_{c}_t")
        )
    return out.select(*df.columns)


def merge_duplicate_labels(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Sum rows sharing the same key; sums that are exactly 0 give no row."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.sum("value").alias("value")).where(F.col("value") != 0)


def aggregate_labels(df: DataFrame, mapping: DataFrame, columns: Iterable[str], keys: Iterable[str]) -> DataFrame:
    """Relabel ``columns`` through ``mapping`` and merge the rows that now coincide."""
    return merge_duplicate_labels(map_labels(df, mapping, columns), keys)


def sort_io_table(industries: DataFrame) -> DataFrame:
    """0-based matrix position of every industry, by region then sector in code-point order."""
    ind = industries.select("table_id", "region", "sector").distinct()
    w = Window.partitionBy("table_id").orderBy("region", "sector")
    return ind.select("table_id", "region", "sector", (F.row_number().over(w) - 1).cast("int").alias("position"))


def missing_sectors(industries: DataFrame, sectors: Iterable[str]) -> DataFrame:
    """(table_id, sector) for every requested sector name a table does not contain.

    Comparison is exact text, so case and trailing blanks count; repeated names give
    one row.
    """
    names = sorted(set(sectors))
    tables = industries.select("table_id").distinct()
    wanted = tables.select(
        "table_id", F.explode(F.array(*[F.lit(s) for s in names]).cast("array<string>")).alias("sector")
    )
    have = industries.select("table_id", "sector").distinct()
    return wanted.join(have, ["table_id", "sector"], "left_anti")
