"""Queries on flood risk: loss curves, shocks for an economic impact model, dependence between regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import checkpoint, run_dir
from floodecon.operators import accounts, risk
from floodecon.operators.sampling import EVENT_KEY
from floodecon.plans.economy import IOInputs, leontief_inverse
from floodecon.plans.hazard import FloodInputs
from floodecon.plans.impact import ImpactInputs, representative_events
from floodecon.plans.publishers import MILLION, ingest_euregio
from floodecon.sources import datasets
from floodecon.sources.tables import read_table

# First and last simulated year of each period, before early projected events are moved.
SIMULATED_YEARS = {"historic": (1970, 2015), "projected": (2006, 2130)}
SHOCK_EDITION = "regio_ed00"


def annual_loss_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean annual loss of every flooded region, and losses exceeded once in 10, 50 and 100 years."""
    floods = FloodInputs(spark, root)
    runs = floods.cells.select("period", "model").distinct()
    return risk.annual_loss_curve(floods.rollup_events, runs, SIMULATED_YEARS)


def value_added_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Each region's value added by the region whose final demand it serves, in currency units.

    Tables without an inverse have no rows; the report stored with the inverse names them.
    """
    io = IOInputs(spark, root)
    added = checkpoint(io.raw_value_added())
    traced = risk.value_added_footprint(leontief_inverse(spark, root), added, io.y_repaired())
    regional = accounts.regional_gva(added, io.tables).select("table_id", F.col("region").alias("producer"), "gva")
    tables = io.tables.select("table_id", "year", "monetary_factor")
    value = F.col("value_added") * F.col("monetary_factor")
    return traced.join(tables, "table_id").join(regional, ["table_id", "producer"], "left").select(
        "table_id", "year", "producer", "consumer", value.alias("value_added"), F.when(F.col("gva") != 0, value / F.col("gva")).alias("share")
    )


def build_model_shocks(
    spark: SparkSession, root: str, edition: str = SHOCK_EDITION, sectors: Sequence[str] | None = None, out: str | None = None
) -> DataFrame:
    """Capital that representative floods destroy per sector, against its stock at the time.

    Accounts are those of the flood's start year, or the nearest year that ``edition`` covers.
    ``sectors`` are the affected ones, by default all with a capital ratio. Stores the shocks
    below ``out``. Raises ValueError if the edition lacks a sector, or a year within its range.
    """
    ratios = read_table(spark, root, "capital_ratios").select("sector", "capital_ratio")
    regional = ingest_euregio(spark, root).where(F.col("basename") == edition)
    gva = F.greatest("gva", F.lit(0.0))
    stock = (gva * F.col("capital_ratio") * MILLION).alias("kstock")
    economy = checkpoint(regional.join(ratios, "sector", "left").select("region", "year", "sector", gva.alias("gva"), stock, "capital_ratio"))

    years = sorted(r.year for r in economy.select("year").distinct().collect())
    if not years or years[-1] - years[0] + 1 != len(years):
        raise ValueError(f"edition {edition!r} has tables of the years {years} only")
    known = {r.sector: r.rated for r in economy.groupBy("sector").agg(F.max(F.col("capital_ratio").isNotNull()).alias("rated")).collect()}
    sectors = sorted(s for s, rated in known.items() if rated) if sectors is None else list(sectors)
    if missing := sorted(set(sectors) - set(known)):
        raise ValueError(f"edition {edition!r} lacks the affected sectors {missing}")

    inputs = ImpactInputs(spark, root)
    chosen = representative_events(spark, root, inputs).select(*EVENT_KEY)
    year = F.greatest(F.lit(years[0]), F.least(F.lit(years[-1]), F.year("date_start")))
    events = inputs.events().join(chosen, EVENT_KEY).select(
        *EVENT_KEY, "mrio_region", year.alias("account_year"), F.col("time_extent").alias("duration"), "capital_dmg"
    )
    shocks = risk.capital_losses(events, economy.drop("capital_ratio"), sectors)
    path = f"{out or run_dir(spark, 'shocks')}/shocks"
    datasets.write_dataset(shocks, path, "shocks")
    return datasets.read_dataset(spark, path)[0]
