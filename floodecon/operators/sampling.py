"""Distribution statistics per group and the events that sit at chosen points of it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodecon.config import checkpoint

PERCENTS = (1, 5, 10, 33, 50, 66, 75, 80, 90, 99)
# Classes of representative events, in priority order.
CLASSES = ("min",) + tuple(f"{p}%" for p in PERCENTS) + ("max",)
EVENT_KEY = ["source_period", "model", "event_id"]


def value_ranks(df: DataFrame, group: str, value: str, *also: Column) -> DataFrame:
    """Each group's distinct values with the ranks they take: (group, value, _equal, _start, _n, also).

    A value fills the 0-based ranks from ``_start`` on, one for each of its ``_equal`` rows, of
    the group's ``_n``. ``also`` are further aggregates per value. Values are spread over
    partitions by range and only counts pass between these, so a group of any size is spread too.
    """
    known = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    counted = known.groupBy(group, value).agg(F.count(F.lit(1)).alias("_equal"), *also)
    ranged = checkpoint(counted.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(group, "_part").agg(F.sum("_equal").alias("_rows"))
    whole = Window.partitionBy(group)  # a row for each partition
    parts = parts.select(group, "_part", (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")).alias("_before"), F.sum("_rows").over(whole).alias("_n"))
    within = F.sum("_equal").over(Window.partitionBy(group, "_part").orderBy(value)) - F.col("_equal")
    return ranged.withColumn("_within", within).join(parts, [group, "_part"]).withColumn("_start", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def _holds(rank: Column) -> Column:
    """Whether a row of :func:`value_ranks` is the value at ``rank``."""
    return (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_equal"))


def group_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated percentiles per group.

    Percentile q of n sorted values sits at zero-based position q * (n - 1), linearly
    interpolated. Null values are ignored; groups without values have no row.
    """
    sums = [F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max")]
    overall = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(*sums)
    scaled = [F.lit(p) * (F.col("_n") - 1) for p in percents]  # positions times 100, as whole numbers
    ranks = [(F.floor(at / 100), F.ceil(at / 100)) for at in scaled]
    ends = [F.max(F.when(_holds(rank), F.col(value))).alias(f"_{side}{p}") for p, pair in zip(percents, ranks, strict=True) for side, rank in zip("ab", pair, strict=True)]
    found = value_ranks(df, group, value).groupBy(group).agg(*ends)
    share = [F.lit(p) * (F.col("n") - 1) % 100 / 100 for p in percents]
    between = [(F.col(f"_a{p}") + (F.col(f"_b{p}") - F.col(f"_a{p}")) * part).alias(f"p{p}") for p, part in zip(percents, share, strict=True)]
    return overall.join(found, group).select(group, "n", "mean", "std", "min", "max", *between)


def ceiling_match(df: DataFrame, targets: DataFrame, group: str, value: str, key: Iterable[str]) -> DataFrame:
    """Per group and target: every row equal to it, else the first row above it.

    ``targets`` holds the group column and ``target``. Ties above the target break by
    ``key``. A target above every value gives no row; this never picks a value below.
    """
    key = list(key)
    v = df.where(F.col(value).isNotNull()).select(group, value, *key)
    cand = v.join(targets.select(group, "target"), group).where(F.col(value) >= F.col("target"))
    best = cand.groupBy(group, "target").agg(F.min(F.struct(value, *key)).alias("_b"))
    exact = cand.where(F.col(value) == F.col("target"))
    above = best.select(group, "target", "_b.*").join(
        exact.select(group, "target").distinct(), [group, "target"], "left_anti"
    )
    return exact.select(group, "target", *key, value).unionByName(above.select(group, "target", *key, value))


def representative_events(df: DataFrame, group: str, value: str, key: Iterable[str] = EVENT_KEY) -> DataFrame:
    """Per group, the events at the minimum, ten percentiles and maximum of ``value``.

    The percentile p of n sorted values is matched by the value at zero-based index
    (p * (n - 1) + 99) div 100, the smallest value at or above the interpolated
    percentile. Each distinct matched value is kept once, under the earliest class in
    the list and with the lowest event key among events of that value.
    """
    key = list(key)
    ranks = value_ranks(df, group, value, F.min(F.struct(*key)).alias("_k"))
    last = F.col("_n") - 1
    sought = F.array(F.lit(0).cast("long"), *[F.floor((F.lit(p) * last + 99) / 100) for p in PERCENTS], last)
    first = F.array_position(F.transform(sought, _holds), F.lit(True))
    classes = F.array(*[F.lit(c) for c in CLASSES])
    chosen = ranks.withColumn("_class", first).where("_class > 0")
    return chosen.select(group, F.element_at(classes, F.col("_class").cast("int")).alias("class"), *[F.col(f"_k.{k}").alias(k) for k in key], value)


def nth_per_group(df: DataFrame, group: str, value: str, key: Iterable[str], positions: Sequence[int]) -> DataFrame:
    """Rows at the given 0-based positions per group (negative counts from the end).

    Order is ``value`` ascending with nulls last, ties by ``key``; a row at several
    positions appears once.
    """
    key = list(key)
    w = Window.partitionBy(group).orderBy(F.col(value).asc_nulls_last(), *key)
    r = df.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(group))
    )
    cond = None
    for p in positions:
        c = (F.col("position") == (F.col("_n") + p)) if p < 0 else (F.col("position") == p)
        cond = c if cond is None else (cond | c)
    return r.where(cond).drop("_n")
