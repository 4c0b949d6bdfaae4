"""End-to-end jobs: events, the event catalogue, representative events and extracts.

Each job runs its stages as one plan, writes its stage outputs as datasets (Parquet
plus sidecar) below a fresh folder of the shared checkpoint location, and returns its
final table read back from storage, so downstream readers never recompute the chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import run_dir
from floodecon.operators import events as ev
from floodecon.operators import impact as impact_ops
from floodecon.plans import impact
from floodecon.plans.hazard import DEFAULT_MRIO, DEFAULT_THRESHOLD, FloodInputs
from floodecon.sources import datasets

DEFAULT_CAP = 1.0


def _store(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = f"{base}/{name}"
    datasets.write_dataset(df, path, name, partition_by)
    stored, _ = datasets.read_dataset(df.sparkSession, path)
    return stored


def build_events(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    mrio: str = DEFAULT_MRIO,
    threshold: float = DEFAULT_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Flood events of one period (or both, keyed by period) with damage split.

    Stages written: cell-days with their event id, protection of every point, and
    the thresholded events. Clustering uses all cells; protected cells are dropped
    only before the roll-ups, as the method prescribes.
    """
    base = out or run_dir(spark, "events")
    fi = FloodInputs(spark, root, mrio, threshold, period=period)
    _store(fi.cell_events(), base, "cell_events", ["period"])
    _store(fi.protection, base, "protection")
    return _store(fi.events(), base, "events", ["period"])


def build_event_catalogue(
    spark: SparkSession,
    root: str,
    mrio: str = DEFAULT_MRIO,
    threshold: float = DEFAULT_THRESHOLD,
    table_id: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Events of both periods, rebased, with damage as shares of regional GVA, cut into slices.

    Writes the catalogue and one dataset per standard slice of start years; returns the
    catalogue with its shares.
    """
    base = out or run_dir(spark, "catalogue")
    inp = impact.ImpactInputs(spark, root, table_id, mrio)
    inp.floods.threshold = threshold
    rebased = inp.events()
    shares = impact_ops.damage_gva_share(rebased, inp.gva())
    catalogue = rebased.join(
        shares.select("source_period", "model", "event_id", "gva", "house_share", "capital_share", "total_share"),
        ["source_period", "model", "event_id"],
        "left",
    )
    stored = _store(catalogue, base, "catalogue", ["period"])
    for lo, hi in ev.PERIOD_SLICES:
        _store(ev.select_period(stored, lo, hi), base, f"slice_{lo}_{hi}")
    return stored


def build_representatives(
    spark: SparkSession, root: str, cap: float = DEFAULT_CAP, out: str | None = None, column: str = "capital_share"
) -> DataFrame:
    """Representative events per region by a damage share, then those at or below the cap."""
    base = out or run_dir(spark, "representatives")
    reps = impact.representative_events(spark, root, column=column)
    return _store(reps.where(F.col(column) <= cap), base, "representatives")


def build_extracts(
    spark: SparkSession,
    root: str,
    regions: Sequence[str] = impact.EXTRACT_REGIONS,
    small_regions: Sequence[str] = impact.SMALL_EXTRACT_REGIONS,
    max_year: int = impact.EXTRACT_MAX_YEAR,
    out: str | None = None,
) -> DataFrame:
    """Event and representative extracts for listed regions, in a larger and a smaller variant.

    Returns one row per written extract with its row count.
    """
    base = out or run_dir(spark, "extracts")
    inp = impact.ImpactInputs(spark, root)
    parts = {
        "events_large": impact.subset_regions(spark, root, regions, max_year, inputs=inp),
        "events_small": impact.subset_regions(spark, root, small_regions, max_year, inputs=inp),
        "representatives_large": impact.nth_per_group(spark, root, regions, impact.EXTRACT_POSITIONS, inputs=inp),
        "representatives_small": impact.nth_per_group(
            spark, root, small_regions, impact.SMALL_EXTRACT_POSITIONS, inputs=inp
        ),
    }
    counts = []
    for name, df in parts.items():
        stored = _store(df, base, name)
        counts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract"), "rows"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df
