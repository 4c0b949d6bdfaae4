"""Connected components of many graphs at once, at any size.

Edges are first contracted where they lie: each task replaces a bounded run of edges by
its spanning forest, which settles graphs that fit one run. Only what is left is joined up by
alternating star steps: every node hands the least node it knows to its larger, then to
its smaller neighbours. The steps halve distances, so a chain of n nodes takes on the
order of log n of them, and they end when nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from floodecon.config import checkpoint

CONTRACT_EDGES = 250_000  # edges that a task contracts at a time


def union_find(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Least node index of the component of every node 0..max, for an undirected edge list."""
    parent = np.arange(max(src.max(initial=-1), dst.max(initial=-1)) + 1)
    while True:
        a, b = parent[src], parent[dst]
        differ = a != b
        if not differ.any():
            return parent
        np.minimum.at(parent, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _stars(edges: pd.DataFrame, group: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    """Stars around the least node of each component, and for each of their rows its group's number by first appearance."""
    number = edges.groupby(group, sort=False, dropna=False).ngroup().to_numpy() if group else np.zeros(len(edges), np.int64)
    number, ends = np.tile(number, 2), np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    order = np.lexsort((number, ends))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(ends[order]) != 0) | (np.diff(number[order]) != 0)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(first) - 1
    root = union_find(codes[: len(edges)], codes[len(edges) :])
    at = order[first]  # where each node is an end
    leaf = np.flatnonzero(root != np.arange(len(root)))
    stars = edges[group].iloc[at[leaf] % max(len(edges), 1)].assign(src=ends[at[leaf]], dst=ends[at[root[leaf]]])
    return stars, number[at[leaf]]


def _contract(edges: DataFrame, group: list[str]) -> DataFrame:
    """Replace runs of edges by stars around the least node of each of their components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CONTRACT_EDGES:
                yield _stars(pd.concat(held, ignore_index=True), group)[0]
                held = []
        if held:
            yield _stars(pd.concat(held, ignore_index=True), group)[0]

    edges = edges.select(*group, "src", "dst")
    return edges.mapInPandas(run, edges.schema)


def _contract_groups(edges: DataFrame, group: list[str]) -> DataFrame:
    """As :func:`_contract`, but with each group's edges in a row; ``settled`` tells whether its components are final.

    A run's last group stays for the next run, with its stars in place of its edges. Only a
    group with too many nodes for this is passed on in parts, whose stars are not final.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        parted = False  # whether a part of the first group was passed on
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < CONTRACT_EDGES:
                continue
            stars, number = _stars(pd.concat(held, ignore_index=True), group)
            last = number.max(initial=0)
            stars["settled"] = ~(parted & (number == 0))
            kept = number == last
            if kept.sum() > CONTRACT_EDGES // 2:
                stars.loc[kept, "settled"] = False
                held, parted = [], True
                yield stars
            else:
                held, parted = [stars[kept].drop(columns="settled")], parted and last == 0
                yield stars[~kept]
        if held:
            stars, number = _stars(pd.concat(held, ignore_index=True), group)
            yield stars.assign(settled=~(parted & (number == 0)))

    edges = edges.select(*group, "src", "dst")
    # The hash comes first as numbers sort faster than names.
    sorted_edges = edges.repartition(*group).sortWithinPartitions(F.xxhash64(*group), *group)
    return sorted_edges.mapInPandas(run, StructType([*edges.schema, StructField("settled", BooleanType())]))


def _star_step(edges: DataFrame, group: list[str]) -> DataFrame:
    """One large-star and one small-star step over edges from a node ``src`` to a smaller ``dst``."""
    both = edges.unionByName(edges.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy(*group, "src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    large = both.where("dst > src").join(least, [*group, "src"]).select(*group, F.col("dst").alias("src"), F.col("least").alias("dst"))
    large = large.distinct()
    least = large.groupBy(*group, "src").agg(F.min("dst").alias("least"))
    small = large.join(least, [*group, "src"]).select(*group, F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("least").alias("dst"))
    return small.distinct()


def connected_components(edges: DataFrame, group: list[str] | None = None) -> DataFrame:
    """(group, node, component) of every node that has an edge to another node.

    ``edges`` has the group columns, ``src`` and ``dst`` (long, not null); a component is
    named by its smallest node. Nodes without edges are their own component and have no row.
    """
    group = group or []

    def state(stars: DataFrame):
        return stars.agg(F.count("*"), F.sum(F.xxhash64(*stars.columns).cast("decimal(38,0)"))).first()

    if group:
        found = checkpoint(_contract_groups(edges, group))
        settled, stars = found.where("settled").drop("settled"), found.where("not settled").drop("settled")
    else:
        settled, stars = None, checkpoint(_contract(edges, group))
    before = state(stars)
    while before[0]:
        stars = checkpoint(_star_step(stars, group))
        after = state(stars)
        if after == before:
            break
        before = after
    linked = stars if settled is None else settled.unionByName(stars)
    return linked.select(*group, F.col("src").alias("node"), F.col("dst").alias("component"))
