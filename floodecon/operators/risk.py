"""Flood risk of a region: yearly losses, capital lost per sector, and who depends on its economy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodecon.operators.sampling import EVENT_KEY

RETURN_YEARS = (10, 50, 100)


def annual_loss_curve(
    events: DataFrame, runs: DataFrame, years: Mapping[str, tuple[int, int]], return_years: Sequence[int] = RETURN_YEARS
) -> DataFrame:
    """Mean, largest and rarely exceeded annual losses per period and region.

    ``runs`` has one row per (period, model) simulated and ``years`` the first and last year of
    each period; an event counts in the year it starts in. Years without events lose 0. The
    loss exceeded once in T years is the smallest that at most one in T simulated years exceeds.
    """
    spans = F.create_map(*[x for period, (a, b) in years.items() for x in (F.lit(period), F.array(F.lit(a), F.lit(b)))])
    span = F.try_element_at(spans, F.col("period"))
    simulated = runs.groupBy("period").agg((F.count("*") * (F.max(span[1]) - F.max(span[0]) + 1)).alias("sim_years"))
    year = F.year("date_start")
    annual = events.where(year.between(span[0], span[1])).groupBy("period", "mrio_region", "model", year.alias("year"))
    annual = annual.agg(F.sum("total_event_dmg").alias("loss")).join(F.broadcast(simulated), "period")  # a row per period

    # A region has at most one loss per simulated year, so its ranking stays small.
    rank = F.row_number().over(Window.partitionBy("period", "mrio_region").orderBy(F.desc("loss")))
    exceeded = [
        F.coalesce(F.max(F.when(F.col("rank") == F.floor(F.col("sim_years") / t) + 1, F.col("loss"))), F.lit(0.0)).alias(f"loss_{t}")
        for t in return_years
    ]
    return annual.withColumn("rank", rank).groupBy("period", "mrio_region", "sim_years").agg(
        (F.sum("loss") / F.col("sim_years")).alias("mean_loss"), *exceeded, F.max("loss").alias("max_loss")
    )


def capital_losses(events: DataFrame, accounts: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Spread each event's capital damage over the affected sectors by their value added.

    ``events`` has EVENT_KEY, mrio_region, account_year, duration and capital_dmg; ``accounts``
    has region, year, sector, gva and kstock. Losses are null where the region's affected
    sectors have no value added that year; a share of a sector without capital is null.
    """
    listed = events.withColumn("sector", F.explode(F.array(*map(F.lit, sectors))))
    known = accounts.where(F.col("sector").isin(list(sectors))).withColumnsRenamed({"region": "mrio_region", "year": "account_year"})
    joined = listed.join(known, ["mrio_region", "account_year", "sector"], "left")
    affected = F.sum("gva").over(Window.partitionBy(*EVENT_KEY))
    loss = F.when(affected > 0, F.col("capital_dmg") * F.col("gva") / affected)
    return joined.withColumn("capital_loss", loss).select(
        *EVENT_KEY, "mrio_region", "sector", "account_year", "duration", "capital_loss", "kstock",
        F.when(F.col("kstock") != 0, F.col("capital_loss") / F.col("kstock")).alias("loss_share"),
    )


def value_added_footprint(inverse: DataFrame, value_added: DataFrame, demand: DataFrame) -> DataFrame:
    """Value added of each region by the region whose final demand it serves, all pairs of them.

    ``inverse`` holds total requirements, ``value_added`` has output and gva_raw per industry, and
    ``demand`` the final demand cells. Sums run over producing regions first, so no step is larger
    than the inverse or the regions' purchases.
    """
    per_output = F.when(F.col("output") != 0, F.col("gva_raw") / F.col("output")).otherwise(0.0)
    made = value_added.select("table_id", F.col("region").alias("src_region"), F.col("sector").alias("src_sector"), per_output.alias("v"))
    embodied = (
        inverse.join(made, ["table_id", "src_region", "src_sector"])
        .groupBy("table_id", F.col("src_region").alias("producer"), F.col("dst_region").alias("region"), F.col("dst_sector").alias("sector"))
        .agg(F.sum(F.col("v") * F.col("value")).alias("embodied"))
    )
    bought = demand.groupBy(
        "table_id", F.col("src_region").alias("region"), F.col("src_sector").alias("sector"), F.col("dst_region").alias("consumer")
    ).agg(F.sum("value").alias("bought"))
    traced = embodied.join(bought, ["table_id", "region", "sector"]).groupBy("table_id", "producer", "consumer")
    traced = traced.agg(F.sum(F.col("embodied") * F.col("bought")).alias("value_added"))

    producers = embodied.select("table_id", "producer").distinct()
    consumers = producers.withColumnRenamed("producer", "consumer").union(demand.select("table_id", "dst_region")).distinct()
    pairs = producers.join(consumers, "table_id")
    return pairs.join(traced, ["table_id", "producer", "consumer"], "left").na.fill(0.0, ["value_added"])
