"""Many-to-one label maps (concordances) for sectors and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.sources.tables import read_table

KIND_TABLES = {"sector": "sector_concordance", "region": "region_concordance"}


def validate_concordance(pairs: DataFrame, name: str) -> DataFrame:
    """Distinct (original, target) pairs; raises when an original has two targets.

    The check aggregates on the executors and brings back at most a few offending labels.
    """
    distinct = pairs.select("original", "target").distinct()
    conflicts = (
        distinct.groupBy("original").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(5).collect()
    )
    if conflicts:
        raise ValueError(f"concordance {name!r} maps these originals to several targets: {[r.original for r in conflicts]}")
    return distinct


def concordance(spark: SparkSession, root: str, kind: str, mapping: str) -> DataFrame:
    """Load one named map as (original, target), labels kept exactly.

    Exactly repeated rows count once; an unknown mapping name or a conflicting original
    is an error.
    """
    if kind not in KIND_TABLES:
        raise ValueError(f"unknown concordance kind {kind!r}; expected one of {sorted(KIND_TABLES)}")
    rows = read_table(spark, root, KIND_TABLES[kind]).where(F.col("mapping") == mapping)
    if rows.limit(1).count() == 0:
        raise ValueError(f"unknown {kind} mapping {mapping!r}")
    return validate_concordance(rows, mapping)
