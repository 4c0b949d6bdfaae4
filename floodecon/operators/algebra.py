"""Input-output algebra on blocked matrices: Leontief and Ghosh inverses, multipliers.

A matrix of every table is held as dense square blocks, one row per
(table_id, block row, block column) with the block as ``array<double>`` in row-major
order. Products join the blocks on the inner block index and add up the block products
of an output block in a tree, ``FAN`` at a time; Spark partitions and shuffles the blocks,
NumPy multiplies pairs of blocks inside a task. The inverse (I - A)^-1 is the series
I + A + A^2 + ..., summed by doubling: S <- S + S P and P <- P P with P = A^(2^m), which
needs log2(terms) rounds. S and P are stacked, so a round is one product and one checkpoint
in the shared folder, and tables leave the rounds once they have converged. Per-table
convergence scalars are the only values brought to the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodecon.config import broadcast_if_small, checkpoint

BLOCK = 256
# Largest block side; a table smaller than this fits in one block rounded up to 64.
MAX_BLOCK = 1024
TOLERANCE = 1e-18
DIVERGED = 1e100
MAX_ROUNDS = 48  # 2^48 terms: a series that still shrinks then is reported as not converged
FAN = 8  # block products that one task adds up
BLOCK_SCHEMA = "table_id string, bi long, bj long, blk array<double>"


def industry_index(industries: DataFrame) -> DataFrame:
    """Matrix position of every industry: (table_id, region, sector, pos, n)."""
    from floodecon.operators.iotable import sort_io_table

    pos = sort_io_table(industries).withColumnRenamed("position", "pos")
    n = pos.groupBy("table_id").agg(F.count(F.lit(1)).alias("n"))
    return pos.join(n, "table_id")


def block_size(index: DataFrame) -> int:
    """Block side for a set of tables: the largest table rounded up to 64, at most MAX_BLOCK."""
    n_max = index.agg(F.max("n")).first()[0] or 1
    return int(min(MAX_BLOCK, max(64, -(-n_max // 64) * 64)))


def _dense_block(block: int):
    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros(block * block)
        m[pdf["off"].to_numpy()] = pdf["value"].to_numpy()
        return pd.DataFrame({"table_id": [key[0]], "bi": [key[1]], "bj": [key[2]], "blk": [m]})

    return build


def to_blocks(entries: DataFrame, index: DataFrame, block: int = BLOCK) -> DataFrame:
    """Long-form (table_id, src_region, src_sector, dst_region, dst_sector, value) to blocks."""
    idx = broadcast_if_small(index.select("table_id", "region", "sector", "pos"))
    src = idx.select("table_id", F.col("region").alias("src_region"), F.col("sector").alias("src_sector"), F.col("pos").alias("i"))
    dst = idx.select("table_id", F.col("region").alias("dst_region"), F.col("sector").alias("dst_sector"), F.col("pos").alias("j"))
    cells = entries.join(src, ["table_id", "src_region", "src_sector"]).join(dst, ["table_id", "dst_region", "dst_sector"])
    keyed = cells.select(
        "table_id",
        F.floor(F.col("i") / block).cast("long").alias("bi"),
        F.floor(F.col("j") / block).cast("long").alias("bj"),
        ((F.col("i") % block) * block + (F.col("j") % block)).cast("long").alias("off"),
        "value",
    )
    return keyed.groupBy("table_id", "bi", "bj").applyInPandas(_dense_block(block), BLOCK_SCHEMA)


def identity_blocks(index: DataFrame, block: int = BLOCK) -> DataFrame:
    """Diagonal identity blocks covering every table's industries."""
    nb = index.select("table_id", "n").distinct().select(
        "table_id", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block).cast("int") - 1)).alias("k")
    )
    eye = F.transform(
        F.sequence(F.lit(0), F.lit(block * block - 1)),
        lambda k: F.when(F.floor(k / block) == (k % block), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return nb.select("table_id", F.col("k").cast("long").alias("bi"), F.col("k").cast("long").alias("bj"), eye.alias("blk"))


def add(x: DataFrame, y: DataFrame, y_sign: float = 1.0) -> DataFrame:
    """x + y_sign * y, blockwise; a block missing on one side counts as zero."""
    a = x.withColumnRenamed("blk", "_a")
    b = y.withColumnRenamed("blk", "_b")
    j = a.join(b, ["table_id", "bi", "bj"], "full_outer")
    both = F.zip_with(F.col("_a"), F.col("_b"), lambda u, v: u + F.lit(y_sign) * v)
    only_b = F.transform(F.col("_b"), lambda v: F.lit(y_sign) * v)
    return j.select(
        "table_id",
        "bi",
        "bj",
        F.when(F.col("_a").isNull(), only_b).when(F.col("_b").isNull(), F.col("_a")).otherwise(both).alias("blk"),
    )


def _multiply_sum(block: int, plus_left: bool):
    def mul(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, bi, bj, _ = key
        acc = np.zeros((block, block))
        for bk, xa, ya in zip(pdf["bk"], pdf["xb"], pdf["yb"]):
            left = np.asarray(xa).reshape(block, block)
            acc += left @ np.asarray(ya).reshape(block, block)
            if plus_left and bk == bj and bi >= 0:
                acc += left
        return pd.DataFrame({"table_id": [key[0]], "bi": [bi], "bj": [bj], "part": [key[3]], "blk": [acc.ravel()]})

    return mul


def _sum_blocks(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["blk"].to_list()), axis=0)
    return pd.DataFrame({"table_id": [key[0]], "bi": [key[1]], "bj": [key[2]], "part": [key[3]], "blk": [total]})


def matmul(x: DataFrame, y: DataFrame, block: int, inner: int, plus_left: bool = False) -> DataFrame:
    """Blockwise product per table, over at most ``inner`` inner blocks.

    With ``plus_left``, ``x`` is added to the product in block rows from 0 on; ``y`` must
    then hold all its diagonal blocks.
    """
    xs = x.select("table_id", "bi", F.col("bj").alias("bk"), F.col("blk").alias("xb"))
    ys = y.select("table_id", F.col("bi").alias("bk"), "bj", F.col("blk").alias("yb"))
    keys, schema = ["table_id", "bi", "bj", "part"], f"{BLOCK_SCHEMA}, part long"
    parent = F.floor(F.col("part") / FAN).cast("long")
    pairs = xs.join(ys, ["table_id", "bk"]).withColumn("part", F.col("bk")).withColumn("part", parent)
    sums, parts = pairs.groupBy(keys).applyInPandas(_multiply_sum(block, plus_left), schema), -(-inner // FAN)
    while parts > 1:
        sums, parts = sums.withColumn("part", parent).groupBy(keys).applyInPandas(_sum_blocks, schema), -(-parts // FAN)
    return sums.drop("part")


def max_abs(x: DataFrame) -> DataFrame:
    """Largest absolute entry per table (NaN or inf propagate as a large value)."""
    m = F.array_max(F.transform(F.col("blk"), lambda v: F.when(F.isnan(v), F.lit(float("inf"))).otherwise(F.abs(v))))
    return x.groupBy("table_id").agg(F.max(m).alias("max_abs"))


def inverse_series(a: DataFrame, index: DataFrame, block: int = BLOCK, max_rounds: int = MAX_ROUNDS):
    """(I - A)^-1 per table by the doubling series, with a per-table report.

    Returns (inverse blocks of converged tables, report). The report has table_id,
    rounds, converged and residual = max |L (I - A) - I|. Tables whose series does not
    shrink (spectral radius 1 or more) are reported unconverged and give no blocks.
    """
    eye = identity_blocks(index, block)
    sizes = {r.table_id: r.n for r in index.select("table_id", "n").distinct().collect()}
    inner = -(-max(sizes.values(), default=1) // block)
    below = (-1 - F.col("bi")).alias("bi")  # block rows of P in the stack are numbered from -1 down
    flip = ["table_id", below, "bj", "blk"]
    stack = eye.unionByName(add(a, eye, 0.0).select(flip))
    active, outcome, finished = list(sizes), {}, [eye.where("false")]
    for done in range(1, max_rounds + 1):
        if not active:
            break
        powers = stack.where("bi < 0").select(flip)
        stack = checkpoint(matmul(stack, powers, block, inner, plus_left=True))
        peaks = {r.table_id: r.max_abs for r in max_abs(stack.where("bi < 0")).collect()}
        good = [t for t in active if peaks.get(t, 0.0) <= TOLERANCE]
        bad = [t for t in active if not peaks.get(t, 0.0) <= DIVERGED]
        outcome |= {t: (done, t in good) for t in (*good, *bad)}
        finished.append(stack.where((F.col("bi") >= 0) & F.col("table_id").isin(good)))
        active = [t for t in active if t not in outcome]
        stack = stack.where(F.col("table_id").isin(active))
    outcome |= {t: (max_rounds, False) for t in active}
    inv = reduce(DataFrame.unionByName, finished)
    known = F.col("table_id").isin([t for t, (_, converged) in outcome.items() if converged])
    product = matmul(inv, a.where(known), block, inner)
    resid = max_abs(add(add(inv, product, -1.0), eye.where(known), -1.0))
    report = a.sparkSession.createDataFrame(
        [(t, *found) for t, found in outcome.items()], "table_id string, rounds int, converged boolean"
    ).join(resid.withColumnRenamed("max_abs", "residual"), "table_id", "left")
    return inv, report


def from_blocks(blocks: DataFrame, index: DataFrame, block: int = BLOCK) -> DataFrame:
    """Blocks back to long form with labels, nonzero entries of real industries only."""
    idx = broadcast_if_small(index.select("table_id", "region", "sector", "pos", "n"))
    cells = blocks.select("table_id", "bi", "bj", F.posexplode("blk").alias("off", "value")).where(F.col("value") != 0)
    ij = cells.select(
        "table_id",
        (F.col("bi") * block + F.floor(F.col("off") / block)).cast("long").alias("i"),
        (F.col("bj") * block + F.col("off") % block).cast("long").alias("j"),
        "value",
    )
    src = idx.select("table_id", F.col("pos").cast("long").alias("i"), F.col("region").alias("src_region"), F.col("sector").alias("src_sector"))
    dst = idx.select("table_id", F.col("pos").cast("long").alias("j"), F.col("region").alias("dst_region"), F.col("sector").alias("dst_sector"))
    return ij.join(src, ["table_id", "i"]).join(dst, ["table_id", "j"]).select(
        "table_id", "src_region", "src_sector", "dst_region", "dst_sector", "value"
    )


def multipliers(inverse_long: DataFrame) -> DataFrame:
    """Column sums of the inverse per industry, total and within the industry's own region."""
    return inverse_long.groupBy("table_id", F.col("dst_region").alias("region"), F.col("dst_sector").alias("sector")).agg(
        F.sum("value").alias("multiplier"),
        F.sum(F.when(F.col("src_region") == F.col("dst_region"), F.col("value")).otherwise(F.lit(0.0))).alias(
            "domestic_multiplier"
        ),
    )
