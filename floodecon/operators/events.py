"""Flood events: naming, roll-ups from cell-days to cells to events, filters and periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default split of an event's damage by asset type; the parts sum to 1.
DAMAGE_SHARES = {"residential": 0.56, "industrial": 0.16, "commercial": 0.20, "infrastructure": 0.08}
# Share of total damage that destroys productive capital.
CAPITAL_SHARE = 0.44
# Year from which projected events belong to the projected set.
JUNCTION_YEAR = 2016
# Columns that name an event.
EVENT_COLUMNS = ("model", "period", "event_id", "mrio", "mrio_region")
# Standard slices of the rebased catalogue by start year, both ends included.
PERIOD_SLICES = ((1970, 2015), (2016, 2130), (2016, 2035), (2036, 2050))


def event_id(model: Column, region: Column, date_cluster: Column, coord_cluster: Column) -> Column:
    """`<model>_<region>_d<date cluster>c<spatial cluster>`; null if any part is null."""
    return F.concat(model, F.lit("_"), region, F.lit("_d"), date_cluster.cast("string"), F.lit("c"), coord_cluster)


def cell_summary(counted: Column | None = None) -> list[Column]:
    """Aggregates over a point's cell-days, or over those that ``counted`` holds for.

    Return period mean and sample deviation over non-null values (repeats counted),
    first and last date, number of distinct dates, peak damage and peak population.
    """

    def of(name: str) -> Column:
        return F.col(name) if counted is None else F.when(counted, F.col(name))

    return [
        F.avg(of("return_period")).alias("return_period"),
        F.stddev_samp(of("return_period")).alias("return_period_std"),
        F.min(of("date")).alias("date_start"),
        F.max(of("date")).alias("date_end"),
        F.countDistinct(of("date")).cast("int").alias("time_extent"),
        F.max(of("dmg")).alias("dmg"),
        F.max(of("pop")).alias("pop"),
    ]


def rollup_cells(rows: DataFrame, mrio: str) -> DataFrame:
    """One row per (model, period, event_id, mrio_region, lon, lat) with the summary of its cell-days."""
    return rows.groupBy("lon", "lat", "event_id", "model", "period", "mrio_region").agg(*cell_summary()).select(
        "model", "period", "event_id", F.lit(mrio).alias("mrio"), "mrio_region", "lon", "lat",
        "return_period", "return_period_std", "date_start", "date_end", "time_extent", "dmg", "pop",
    )


def rollup_events(cells: DataFrame, keys: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per event over its cells: unweighted centroid, return periods, span, totals.

    ``keys`` tell events apart. time_extent is the mean cell time extent rounded half to even.
    """
    return cells.groupBy(*keys).agg(
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.avg("return_period").alias("return_period"),
        F.max("return_period").alias("return_period_max"),
        F.min("date_start").alias("date_start"),
        F.max("date_end").alias("date_end"),
        F.bround(F.avg("time_extent"), 0).cast("int").alias("time_extent"),
        F.sum("dmg").alias("total_event_dmg"),
        F.sum("pop").alias("affected_pop"),
    )


def event_calendar(events: DataFrame) -> DataFrame:
    """Start year, end year and inclusive span in days of each event."""
    return events.select(
        "model",
        "period",
        "event_id",
        F.year("date_start").alias("year"),
        F.year("date_end").alias("end_year"),
        (F.datediff("date_end", "date_start") + 1).cast("int").alias("span_days"),
        "time_extent",
    )


def filter_min_damage(events: DataFrame, threshold: float) -> DataFrame:
    """Events whose total damage is strictly above ``threshold``."""
    return events.where(F.col("total_event_dmg") > F.lit(float(threshold)))


def split_damage(
    events: DataFrame, shares: Mapping[str, float] = DAMAGE_SHARES, capital_share: float = CAPITAL_SHARE
) -> DataFrame:
    """One damage column per asset type, plus capital damage; the shares must sum to 1."""
    if abs(sum(shares.values()) - 1.0) > 1e-9:
        raise ValueError(f"damage shares must sum to 1, got {sum(shares.values())}")
    total = F.col("total_event_dmg")
    cols = {f"{k}_dmg": total * F.lit(v) for k, v in shares.items()}
    cols["capital_dmg"] = total * F.lit(capital_share)
    return events.withColumns(cols)


def rebase_periods(events: DataFrame, junction_year: int = JUNCTION_YEAR) -> DataFrame:
    """Projected events starting before the junction year join the historic set.

    Historic events never move and nothing is deduplicated. ``source_period`` keeps
    the period before the move; the event id gains `_<start year>`.
    """
    start_year = F.year("date_start")
    return events.withColumn("source_period", F.col("period")).withColumn(
        "period",
        F.when((F.col("period") == "projected") & (start_year < junction_year), F.lit("historic")).otherwise(F.col("period")),
    ).withColumn("event_id", F.concat(F.col("event_id"), F.lit("_"), start_year.cast("string")))


def select_period(events: DataFrame, start: int, end: int) -> DataFrame:
    """Events whose start date falls in years [start, end], as a date range the scan can use."""
    lo = F.lit(f"{start:04d}-01-01").cast("date")
    hi = F.lit(f"{end:04d}-12-31").cast("date")
    return events.where((F.col("date_start") >= lo) & (F.col("date_start") <= hi))
