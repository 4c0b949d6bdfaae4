"""Flood cell-days: tag each row with its climate run and period, quarantine untagged rows.

Exported files live at `<root>/<scenario>_<run>/batchNNNN/df_flood_filtered.feather`;
the run is `r` plus one digit at the end of the folder name, and a folder whose name
contains `SSP3` holds the historic period. Tags come from each row's own path, so a
file can never be paired with another run's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import checkpoint, look_up, run_dir
from floodecon.sources.tables import read_table

# A run folder ends in `_r` and one digit.
RUN_PATTERN = r"_r[0-9]$"
HISTORIC_MARK = "SSP3"
HISTORIC = "historic"
PROJECTED = "projected"

CELL_COLUMNS = [
    "model", "period", "source_file", "date", "day_n", "lon", "lat",
    "return_period", "dmg", "pop", "ingested_at",
]


def run_folder(source_file: Column) -> Column:
    """The path component before `batchNNNN/<file>` (null for paths with fewer components).

    Counting `/` from the end makes no list of components and needs no pattern, as
    streams do this for every row.
    """
    last = F.substring_index(source_file, "/", -2)  # the whole path if it has no more components
    return F.when(F.length(last) < F.length(source_file), F.substring_index(F.substring_index(source_file, "/", -3), "/", 1))


def model_of(source_file: Column) -> Column:
    """`r` plus the run digit, or null when the folder carries no run number."""
    folder = run_folder(source_file)
    return F.when(folder.rlike(RUN_PATTERN), F.concat(F.lit("r"), F.substring(folder, -1, 1)))


def period_of(source_file: Column, historic_mark: str = HISTORIC_MARK) -> Column:
    return F.when(F.coalesce(run_folder(source_file).contains(historic_mark), F.lit(False)), F.lit(HISTORIC)).otherwise(
        F.lit(PROJECTED)
    )


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _clean_columns() -> list[Column]:
    """The raw columns under their clean names, NaN return periods as null."""
    renamed = {"day_n": F.col("dayN"), "lon": F.col("long"), "return_period": nan_to_null(F.col("return_period"))}
    return [renamed.get(c, F.col(c)).alias(c) for c in CELL_COLUMNS if c not in ("model", "period")]


def tag_runs(raw: DataFrame, historic_mark: str = HISTORIC_MARK) -> DataFrame:
    """Every raw cell row with model (null when untagged), period and clean column names.

    NaN return periods become null; nothing is deduplicated.
    """
    sf = F.col("source_file")
    return raw.select(
        model_of(sf).alias("model"),
        period_of(sf, historic_mark).alias("period"),
        *_clean_columns(),
    )


def tagged_cells(raw: DataFrame) -> DataFrame:
    """Rows whose folder names a run, tagged; untagged rows are left out.

    Each file's path is read once and its rows look the tags up: there are few files, and many rows in each.
    """
    files = checkpoint(raw.select("source_file").distinct())  # else the patterns would run on every row
    tags = files.select("source_file", model_of(F.col("source_file")).alias("model"), period_of(F.col("source_file")).alias("period"))
    return look_up(raw, tags, ["source_file"]).where(F.col("model").isNotNull()).select("model", "period", *_clean_columns())


def quarantined_cells(raw: DataFrame) -> DataFrame:
    """Rows whose folder names no run, as they arrived."""
    return raw.where(model_of(F.col("source_file")).isNull())


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """Tagged cell-days of the stored flood_cells table, read with its declared schema."""
    return tagged_cells(read_table(spark, root, "flood_cells"))


def ingest_flood_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store tagged cells partitioned by period and untagged rows in a quarantine.

    Returns the stored cells, read back from the written dataset.
    """
    out = out or run_dir(spark, "flood_runs")
    raw = read_table(spark, root, "flood_cells")
    tagged_cells(raw).write.mode("overwrite").partitionBy("period").parquet(f"{out}/cells")
    quarantined_cells(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cells").select(*CELL_COLUMNS)
