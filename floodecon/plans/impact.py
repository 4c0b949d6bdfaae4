"""Queries relating flood events to the regional economy, and the representative events.

The event side is the rebased catalogue of both periods (``FloodInputs.rebased``);
the economic side comes from the parsed IO sheets (``IOInputs``). Only catalog rows
(which table to use, which years exist) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import checkpoint
from floodecon.operators import accounts, impact, sampling
from floodecon.plans.economy import DEFAULT_AFF_SECTORS, IOInputs
from floodecon.plans.hazard import DEFAULT_MRIO, FloodInputs
from floodecon.sources.concordance import concordance

# Regions of the larger and the smaller extract, and the last start year they keep.
EXTRACT_REGIONS = ("XAB", "XAQ", "XBA", "XAK", "XAF", "XAT")
SMALL_EXTRACT_REGIONS = ("XAQ", "XAB")
EXTRACT_MAX_YEAR = 2035
# Positions kept per region from the ordered representatives, larger and smaller variant.
EXTRACT_POSITIONS = (0, 2, -1)
SMALL_EXTRACT_POSITIONS = (0, -1)
# Years each period spans after rebasing.
PERIOD_YEARS = {"historic": (1970, 2015), "projected": (2016, 2130)}
SPLIT_MAPPING = "fix_split"


def reference_table(io: IOInputs, mrio: str = DEFAULT_MRIO) -> tuple[str, str, int]:
    """(table_id, basename, year) of the earliest table of the first edition of ``mrio``."""
    row = (
        io.tables.where(F.col("mrio") == mrio)
        .select("table_id", "basename", "year")
        .orderBy("basename", "year")
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError(f"no IO table of region scheme {mrio!r}")
    return row[0].table_id, row[0].basename, int(row[0].year)


class ImpactInputs:
    """Flood events and IO accounts of one folder, with the reference table chosen."""

    def __init__(self, spark: SparkSession, root: str, table_id: str | None = None, mrio: str = DEFAULT_MRIO):
        self.spark = spark
        self.root = root
        self.floods = FloodInputs(spark, root, mrio)
        self.io = IOInputs(spark, root)
        self.split = concordance(spark, root, "region", SPLIT_MAPPING)
        if table_id is None:
            table_id, _, _ = reference_table(self.io, mrio)
        self.table_id = table_id
        self.mrio = mrio
        self._events = None

    def events(self) -> DataFrame:
        """The rebased event catalogue, materialised once and shared by every relation."""
        if self._events is None:
            self._events = checkpoint(self.floods.rebased())
        return self._events

    def gva(self) -> DataFrame:
        """Unclipped GVA per region of the reference table, split parts merged, currency units."""
        raw = accounts.regional_gva(self.io.raw_value_added(), self.io.tables).where(F.col("table_id") == self.table_id)
        return impact.merge_split_regions(raw.select("region", "gva"), self.split, ["gva"], ["region"])

    def shares(self) -> DataFrame:
        return impact.damage_gva_share(self.events(), self.gva())

    def capacity(self, table_id: str, aff_sectors: Iterable[str]) -> DataFrame:
        cap = impact.affected_capacity(self.io.panel(), aff_sectors, self.split)
        return cap.where(F.col("table_id") == table_id).select("region", "output", "kstock")

    def prodloss(self, aff_sectors: Iterable[str], table_id: str | None = None) -> DataFrame:
        return impact.direct_production_loss(self.events(), self.capacity(table_id or self.table_id, aff_sectors))


def damage_gva_share(spark: SparkSession, root: str, table_id: str | None = None) -> DataFrame:
    """Each event's residential, capital and total damage as shares of regional GVA."""
    return ImpactInputs(spark, root, table_id).shares()


def direct_production_loss(
    spark: SparkSession, root: str, aff_sectors: Iterable[str] = DEFAULT_AFF_SECTORS, table_id: str | None = None
) -> DataFrame:
    """Daily production lost by each event in the reference table's economy."""
    return ImpactInputs(spark, root, table_id).prodloss(aff_sectors)


def closest_year_impact(
    spark: SparkSession,
    root: str,
    basename: str | None = None,
    ref_year: int | None = None,
    aff_sectors: Iterable[str] = DEFAULT_AFF_SECTORS,
    inputs: ImpactInputs | None = None,
) -> DataFrame:
    """Event capital damage against GVA of its clamped start year and of the reference year."""
    inp = inputs or ImpactInputs(spark, root)
    _, ref_base, ref_first = reference_table(inp.io, inp.mrio)
    basename = basename or ref_base
    listed = inp.io.tables.where(F.col("basename") == basename).select("year").distinct().collect()
    years = impact.covered_years([int(r.year) for r in listed], basename)
    ref_year = ref_year if ref_year is not None else (ref_first if basename == ref_base else years[0])
    ref_table = f"{basename}_{ref_year}_full_sectors_full_regions"
    totals = accounts.regional_totals(inp.io.panel()).join(
        F.broadcast(inp.io.tables.select("table_id", "basename")), "table_id"
    ).where(F.col("basename") == basename)
    by_year = impact.merge_split_regions(totals.select("region", "year", "gva"), inp.split, ["gva"], ["region", "year"])
    loss = inp.prodloss(aff_sectors, ref_table)
    return impact.closest_year_impact(inp.events(), by_year, *years, ref_year, loss)


def capital_shares(
    spark: SparkSession, root: str, inputs: ImpactInputs | None = None, column: str = "capital_share"
) -> DataFrame:
    """Events with a capital damage share, or another one, the input of the sampling queries."""
    inp = inputs or ImpactInputs(spark, root)
    return checkpoint(inp.shares().where(F.col(column).isNotNull()))


def group_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per region: count, mean, deviation, extremes and ten exact percentiles of capital shares."""
    return sampling.group_percentiles(capital_shares(spark, root), "mrio_region", "capital_share")


def ceiling_match(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the events equal to the mean capital share, else the first one above it."""
    shares = capital_shares(spark, root)
    targets = shares.groupBy("mrio_region").agg(F.avg("capital_share").alias("target"))
    return sampling.ceiling_match(shares, targets, "mrio_region", "capital_share", sampling.EVENT_KEY).select(
        "mrio_region", "target", "source_period", "model", "event_id", F.col("capital_share").alias("value")
    )


def representative_events(
    spark: SparkSession, root: str, inputs: ImpactInputs | None = None, column: str = "capital_share"
) -> DataFrame:
    """Per region, events at the minimum, ten percentiles and maximum of capital share, or another share."""
    reps = sampling.representative_events(capital_shares(spark, root, inputs, column), "mrio_region", column)
    return reps.select("mrio_region", "class", "source_period", "model", "event_id", column).orderBy(
        "mrio_region", "class"
    )


def filter_max_share(spark: SparkSession, root: str, cap: float = 1.0) -> DataFrame:
    """Representative events whose capital share is at or below the cap."""
    reps = representative_events(spark, root)
    return reps.where(F.col("capital_share") <= cap).select("mrio_region", "class", "event_id", "capital_share")


def subset_regions(
    spark: SparkSession,
    root: str,
    regions: Sequence[str] = EXTRACT_REGIONS,
    max_year: int = EXTRACT_MAX_YEAR,
    inputs: ImpactInputs | None = None,
) -> DataFrame:
    """Events of the listed regions starting no later than ``max_year``."""
    inp = inputs or ImpactInputs(spark, root)
    starts = inp.events().select("source_period", "model", "event_id", F.year("date_start").alias("year"))
    return (
        inp.shares()
        .join(starts, ["source_period", "model", "event_id"])
        .where(F.col("mrio_region").isin(list(regions)) & (F.col("year") <= max_year))
        .select("source_period", "model", "event_id", "mrio_region", "year")
    )


def nth_per_group(
    spark: SparkSession,
    root: str,
    regions: Sequence[str] = EXTRACT_REGIONS,
    positions: Sequence[int] = EXTRACT_POSITIONS,
    inputs: ImpactInputs | None = None,
) -> DataFrame:
    """First, third and last representative event of listed regions by production-loss share."""
    inp = inputs or ImpactInputs(spark, root)
    reps = representative_events(spark, root, inp).where(F.col("mrio_region").isin(list(regions)))
    loss = closest_year_impact(spark, root, inputs=inp).select("source_period", "model", "event_id", "prodloss_share_ref")
    joined = reps.join(loss, ["source_period", "model", "event_id"], "left")
    picked = sampling.nth_per_group(joined, "mrio_region", "prodloss_share_ref", sampling.EVENT_KEY, positions)
    return picked.select("mrio_region", "position", "event_id", "prodloss_share_ref")


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per region and period: events, yearly rate per run, mean damage and mean capital share."""
    inp = ImpactInputs(spark, root)
    key = ["source_period", "model", "event_id"]
    shares = inp.shares().select(*key, "mrio_region", "capital_share")
    return impact.period_comparison(inp.events().select(*key, "period", "total_event_dmg").join(shares, key), PERIOD_YEARS)
