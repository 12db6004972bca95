"""Cuckoo filter: a compact set of keys that answers "surely not" or "maybe", and can forget keys."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLOTS = 4
MOVES = 200
_MIX = 0x9E3779B1


class CuckooFilter:
    """Filter over 16-byte keys that are themselves uniformly distributed hashes.

    A key leaves a 16-bit mark in one of two buckets of four slots. When a table
    has no room left, a larger one is added beside it, so the filter grows with
    its keys and never loses one. Only keys that were added may be removed.
    """

    def __init__(self, tables: Iterable[bytes] = ()) -> None:
        self.tables = [np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy() for table in tables]

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def add(self, key: bytes) -> None:
        if not self.tables:
            self.tables.append(np.zeros((4, SLOTS), np.uint16))
        place, mark = self._place_and_mark(key)
        if not self._put(self.tables[-1], place, mark):
            self.tables.append(np.zeros((4 * len(self.tables[-1]), SLOTS), np.uint16))
            self._put(self.tables[-1], place, mark)

    def remove(self, key: bytes) -> None:
        """Clear the key's mark, unless several tables hold an equal one.

        Any of those may be another key's, so all of them stay: the filter then
        still answers "maybe" for the removed key, but never loses another.
        """
        place, mark = self._place_and_mark(key)
        held = []
        for table in self.tables:
            buckets = self._buckets(table, place, mark)
            held.append(next(((table, b, s) for b in buckets for s in np.flatnonzero(table[b] == mark)), None))
        found = [where for where in held if where]
        if len(found) == 1:
            table, bucket, slot = found[0]
            table[bucket, slot] = 0

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        """For rows of two 64-bit halves of a key: False where the key was surely never added."""
        places, marks = keys[:, 0], np.maximum(keys[:, 1] & np.uint64(0xFFFF), 1)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            mask = np.uint64(len(table) - 1)
            one = places & mask
            other = one ^ ((marks * np.uint64(_MIX) >> np.uint64(16)) & mask)
            marked = marks.astype(np.uint16)[:, None]
            found |= (table[one] == marked).any(axis=1) | (table[other] == marked).any(axis=1)
        return found

    @staticmethod
    def _place_and_mark(key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:8], "little"), max(int.from_bytes(key[8:10], "little"), 1)

    @staticmethod
    def _buckets(table: np.ndarray, place: int, mark: int) -> tuple[int, int]:
        mask = len(table) - 1
        return place & mask, (place & mask) ^ ((mark * _MIX >> 16) & mask)

    def _put(self, table: np.ndarray, place: int, mark: int) -> bool:
        """Store a mark, moving others to their second bucket; undo the moves when no room is found."""
        moved = []
        bucket = self._buckets(table, place, mark)[0]
        for step in range(MOVES):
            for bucket in self._buckets(table, bucket, mark):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    return True
            slot = step % SLOTS
            moved.append((bucket, slot))
            mark, table[bucket, slot] = int(table[bucket, slot]), mark
        for bucket, slot in reversed(moved):
            mark, table[bucket, slot] = int(table[bucket, slot]), mark
        return False
