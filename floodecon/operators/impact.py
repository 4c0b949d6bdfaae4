"""Event damage against the regional economy: GVA shares and direct production losses.

Regional quantities are aggregated first (one row per region and table), then joined
to the events; the regional side is bounded by the number of regions and tables, so
it is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small

DAYS_PER_YEAR = 365


def null_safe_share(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(F.try_divide(num, den))


def merge_split_regions(regional: DataFrame, split: DataFrame, value_cols: Iterable[str], keys: Iterable[str]) -> DataFrame:
    """Map split region parts to their single code and sum ``value_cols`` per key."""
    m = F.broadcast(split.select(F.col("original").alias("region"), F.col("target").alias("_t")))
    keys = list(keys)
    mapped = regional.join(m, "region", "left").withColumn("region", F.coalesce("_t", F.col("region"))).drop("_t")
    return mapped.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def damage_gva_share(events: DataFrame, gva: DataFrame) -> DataFrame:
    """Residential, capital and total damage of each event over its region's GVA.

    ``gva`` is (region, gva) in currency units for one reference table. A region
    absent from it or with zero GVA gives nulls; negative GVA gives negative shares.
    """
    g = broadcast_if_small(gva.select(F.col("region").alias("mrio_region"), "gva"))
    joined = events.join(g, "mrio_region", "left")
    return joined.select(
        "source_period",
        "model",
        "event_id",
        "mrio_region",
        "gva",
        null_safe_share(F.col("residential_dmg"), F.col("gva")).alias("house_share"),
        null_safe_share(F.col("capital_dmg"), F.col("gva")).alias("capital_share"),
        null_safe_share(F.col("total_event_dmg"), F.col("gva")).alias("total_share"),
    )


def affected_capacity(panel: DataFrame, aff_sectors: Iterable[str], split: DataFrame) -> DataFrame:
    """Per table and region: output and capital stock of the affected sectors, parts merged."""
    sel = panel.where(F.col("sector").isin(list(aff_sectors))).select("table_id", "year", "region", "output", "kstock")
    return merge_split_regions(sel, split, ["output", "kstock"], ["table_id", "year", "region"])


def direct_production_loss(events: DataFrame, capacity: DataFrame) -> DataFrame:
    """Daily production lost: (affected output / 365) * capital damage / affected capital stock.

    ``capacity`` is (region, output, kstock) for one table. Null when the stock is 0 or
    null or the region is missing.
    """
    c = broadcast_if_small(capacity.select(F.col("region").alias("mrio_region"), "output", "kstock"))
    loss = F.col("output") / DAYS_PER_YEAR * null_safe_share(F.col("capital_dmg"), F.col("kstock"))
    return events.join(c, "mrio_region", "left").select(
        "source_period",
        "model",
        "event_id",
        "mrio_region",
        loss.alias("prodloss"),
        (loss / 1_000_000).alias("prodloss_millions"),
    )


def closest_year_impact(
    events: DataFrame, gva_by_year: DataFrame, first_year: int, last_year: int, ref_year: int, loss: DataFrame
) -> DataFrame:
    """GVA at the event's start year (clamped to the panel's years) and at the reference year.

    ``gva_by_year`` is (region, year, gva); ``loss`` is (source_period, model, event_id,
    prodloss) for the reference table. All ratios are in currency units.
    """
    start = F.year("date_start")
    gva_year = F.least(F.greatest(start, F.lit(first_year)), F.lit(last_year))
    g = broadcast_if_small(gva_by_year.select(F.col("region").alias("mrio_region"), F.col("year").alias("gva_year"), "gva"))
    at_year = g.withColumnRenamed("gva", "gva_at_year")
    at_ref = g.where(F.col("gva_year") == ref_year).select("mrio_region", F.col("gva").alias("gva_at_ref"))
    return (
        events.withColumn("gva_year", gva_year.cast("int"))
        .join(at_year, ["mrio_region", "gva_year"], "left")
        .join(at_ref, "mrio_region", "left")
        .join(loss.select("source_period", "model", "event_id", "prodloss"), ["source_period", "model", "event_id"], "left")
        .select(
            "source_period",
            "model",
            "event_id",
            "gva_year",
            "gva_at_year",
            "gva_at_ref",
            null_safe_share(F.col("capital_dmg"), F.col("gva_at_year")).alias("capital_share_year"),
            null_safe_share(F.col("capital_dmg"), F.col("gva_at_ref")).alias("capital_share_ref"),
            "prodloss",
            null_safe_share(F.col("prodloss"), F.col("gva_at_ref")).alias("prodloss_share_ref"),
        )
    )


def covered_years(years: Iterable[int], name: str) -> tuple[int, int]:
    """First and last year of a table edition; ValueError if it has none or lacks one in between."""
    found = sorted(set(years))
    if not found:
        raise ValueError(f"no tables of edition {name!r}")
    gaps = sorted(set(range(found[0], found[-1] + 1)) - set(found))
    if gaps:
        raise ValueError(f"edition {name!r} lacks years {gaps} inside its range")
    return found[0], found[-1]


def period_comparison(events: DataFrame, period_years: dict[str, tuple[int, int]]) -> DataFrame:
    """Per region and period: events, events a year and run, mean damage and mean capital share.

    ``events`` has mrio_region, period, model, total_event_dmg and capital_share. A period's
    runs are those with any event in it, whatever the region.
    """
    runs = events.groupBy("period").agg(F.countDistinct("model").alias("_runs"))
    years = F.create_map(*[x for name, (first, last) in period_years.items() for x in (F.lit(name), F.lit(last - first + 1))])
    means = events.groupBy("mrio_region", "period").agg(
        F.count(F.lit(1)).alias("events"), F.avg("total_event_dmg").alias("mean_dmg"), F.avg("capital_share").alias("mean_capital_share")
    )
    rate = F.col("events") / F.try_element_at(years, F.col("period")) / F.col("_runs")
    return means.join(F.broadcast(runs), "period").select("mrio_region", "period", "events", rate.alias("events_per_year"), "mean_dmg", "mean_capital_share")
