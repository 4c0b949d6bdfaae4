"""Suffix arrays of byte strings by two-stage sorting, and common prefixes of neighbours.

Only suffixes smaller than the one that starts a byte later are sorted by their bytes. The
others follow from them: in a scan over the buckets of first bytes, each suffix found puts
the one before it, if that is larger, next in its own bucket.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every offset as one big-endian number, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), ">u8", padded, 0, (1,)).astype(np.uint64)


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _by_bytes(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by ``keys``, the first one first; rows equal in all keys come in any order.

    Later keys are looked at only for rows that agree so far with others they differ from.
    """
    order = np.argsort(keys[0])
    equal = np.ones(max(len(order) - 1, 0), bool)  # to the row before, in the keys so far
    for k in range(1, len(keys)):
        before = keys[k - 1][order]
        equal &= before[1:] == before[:-1]
        rest = equal.copy()
        for key in keys[k:]:
            ahead = key[order]
            rest &= ahead[1:] == ahead[:-1]
        group = np.cumsum(np.append(True, ~equal)) if len(order) else order
        mixed = np.zeros(len(order) + 1, bool)
        mixed[group[1:][equal & ~rest]] = True
        places = np.flatnonzero(mixed[group])
        if not len(places):
            break
        rows = order[places]
        order[places] = rows[np.lexsort((keys[k][rows], group[places]))]
    return order


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of the ``wanted`` suffixes (default: all) in the order of their first ``depth`` bytes.

    Suffixes that agree in these bytes adjoin, in any order. A string precedes those that it begins.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    smaller = _smaller_than_next(data)
    needed = np.ones(size, bool)
    if wanted is not None:  # those that are induced need all up to the next sorted one
        following = np.minimum.accumulate(np.where(smaller, np.arange(size), size - 1)[::-1])[::-1]
        edges = np.append(wanted, False).astype(np.int64) - np.bincount(following[wanted] + 1, minlength=size + 1)
        needed = np.cumsum(edges[:-1]) > 0

    direct = np.flatnonzero(needed & smaller)
    words = _words(data)
    keys = [words[np.minimum(direct + k, size)] for k in range(0, depth, 8)]
    if depth % 8:
        keys[-1] = keys[-1] >> np.uint64(64 - 8 * (depth % 8))
    short = direct + depth > size  # the zeros after the end must not pass for bytes
    direct = direct[_by_bytes([*keys, np.where(short, size - direct, depth)] if short.any() else keys)]

    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        induced[data[-1]].append(np.array([size - 1]))
    order = []
    for byte in range(256):
        found = []
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(wave):  # each wave is one byte further back in runs of this byte
            found.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == byte) & needed[wave]]
        found.append(direct[bounds[byte] : bounds[byte + 1]])
        bucket = np.concatenate(found)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & needed[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        present, starts = np.unique(data[before], return_index=True)
        for target, part in zip(present, np.split(before, starts[1:]), strict=False):
            induced[target].append(part)
    out = np.concatenate(order)
    return out if wanted is None else out[wanted[out]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes, ``depth`` at most, that each suffix in ``order`` shares with the one before it; the first has 0."""
    words, size = _words(data), len(data)
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(b), np.int64)
    open_ = np.arange(len(b))
    for k in range(0, depth, 8):
        differ = words[np.minimum(a[open_] + k, size)] ^ words[np.minimum(b[open_] + k, size)]
        equal = 8 - (np.frexp(differ.astype(np.float64))[1] + 7) // 8
        near = differ > np.uint64(1 << 53)  # rounding may lift these to the next power of two
        equal[near] = 8 - (np.frexp((differ[near] >> np.uint64(32)).astype(np.float64))[1] + 39) // 8
        shared[open_] += equal
        open_ = open_[equal == 8]
    return np.concatenate([np.zeros(min(len(order), 1), np.int64), np.minimum(np.minimum(shared, depth), size - np.maximum(a, b))])
