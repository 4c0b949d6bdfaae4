"""Walk over sorted partitions group by group, one group in memory at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal ``key``, from batches in which equal keys adjoin."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key]
        changes = pc.indices_nonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1))).to_pylist()
        edges = [0, *(c + 1 for c in changes), batch.num_rows]
        if held and held[-1][key][-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Tables of about ``least`` bytes or more that cut no group of consecutive rows with equal ``key``, a long."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < least:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1])
        if len(ends):
            yield table.slice(0, ends[-1] + 1)
            held = table.slice(ends[-1] + 1).to_batches()
            size = sum(rest.nbytes for rest in held)
    if sum(rest.num_rows for rest in held):
        yield pa.Table.from_batches(held)
