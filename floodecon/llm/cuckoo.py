"""Cuckoo filters over 16-byte keys: approximate sets that also forget.

A filter is a chain of tables with four 16-bit fingerprints per bucket. A key lies in one
of two buckets, each found from the other and the fingerprint. When a table has no room
left, the chain grows by one of twice the size, so no key is ever turned away.
"""

from __future__ import annotations

import numpy as np

from floodecon.llm.textblocks import mix

SLOTS = 4
MAX_MOVES = 200


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both buckets of keys given as rows of two 64-bit integers."""
    mark = np.maximum(keys[:, 0] & np.uint64(0xFFFF), np.uint64(1))
    first = keys[:, 1] & np.uint64(buckets - 1)
    return mark.astype(np.uint16), first.astype(np.int64), (first ^ (mix(mark) & np.uint64(buckets - 1))).astype(np.int64)


class CuckooFilter:
    def __init__(self, tables: list[np.ndarray] | None = None) -> None:
        self.tables = tables or []

    @classmethod
    def load(cls, parts: list[bytes]) -> CuckooFilter:
        return cls([np.frombuffer(part, np.uint16).reshape(-1, SLOTS).copy() for part in parts])

    def dump(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; never false for one that is."""
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            mark, first, second = _places(keys, len(table))
            found |= ((table[first] == mark[:, None]) | (table[second] == mark[:, None])).any(axis=1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        """Add keys that are not in the set yet."""
        if not self.tables:
            self._grow(len(keys))
        for key in keys:
            if not self._place(self.tables[-1], key):
                self._grow(2 * self.tables[-1].size)
                self._place(self.tables[-1], key)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are in the set.

        If several tables hold a key's fingerprint, all but one are those of other keys. As
        nothing tells which, they all stay, and the key may still seem to be in the set.
        """
        for key in keys:
            hits = []
            for table in self.tables:
                mark, first, second = (int(x[0]) for x in _places(key[None], len(table)))
                own = [(table, b, s) for b in (first, second) for s in range(SLOTS) if table[b, s] == mark]
                hits += own[:1]
            if len(hits) == 1:
                table, bucket, slot = hits[0]
                table[bucket, slot] = 0

    def _grow(self, keys: int) -> None:
        self.tables.append(np.zeros((1 << max(4, int(keys / SLOTS / 0.85).bit_length()), SLOTS), np.uint16))

    @staticmethod
    def _place(table: np.ndarray, key: np.ndarray) -> bool:
        """Put a key's fingerprint into a table, moving others along; undo the moves if that fails."""
        mark, first, second = (int(x[0]) for x in _places(key[None], len(table)))
        moves: list[tuple[int, int, int]] = []
        for bucket in (first, second):
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = (mark + move) % SLOTS
            moves.append((bucket, slot, int(table[bucket, slot])))
            table[bucket, slot], mark = mark, moves[-1][2]
            bucket ^= int(mix(np.array([mark], np.uint64))[0]) & (len(table) - 1)
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, before in reversed(moves):
            table[bucket, slot] = before
        return False
