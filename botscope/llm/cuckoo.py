"""A cuckoo filter on numpy arrays: a set of 32-bit fingerprints that supports removal.

Every fingerprint has two buckets of four slots, both computed from the fingerprint
itself, so a full filter can be rebuilt at twice its size from what it holds.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.85
MAX_MOVES = 200


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(factor)
    return x ^ (x >> np.uint32(15))


class CuckooFilter:
    """Fingerprints are nonzero unsigned 32-bit integers; each is held once."""

    def __init__(self, stored: bytes = b""):
        self.slots = np.frombuffer(stored, np.uint32).reshape(-1, SLOTS).copy() if stored else np.zeros((16, SLOTS), np.uint32)

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self.slots))

    def _home(self, prints: np.ndarray) -> np.ndarray:
        return _mix(prints, 0x7FEB352D) & np.uint32(len(self.slots) - 1)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (_mix(prints, 0x846CA68B) & np.uint32(len(self.slots) - 1))

    def _found(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and slot of every fingerprint; slot SLOTS where it is absent."""
        bucket, slot = self._home(prints), np.full(len(prints), SLOTS)
        for place in (self._other(prints, bucket), bucket):
            equal = self.slots[place] == prints[:, None]
            here = equal.any(axis=1)
            slot[here], bucket[here] = equal[here].argmax(axis=1), place[here]
        return bucket, slot

    def contains(self, prints: np.ndarray) -> np.ndarray:
        return self._found(prints)[1] < SLOTS

    def remove(self, prints: np.ndarray) -> None:
        bucket, slot = self._found(prints)
        held = slot < SLOTS
        self.slots[bucket[held], slot[held]] = 0

    def add(self, prints: np.ndarray) -> None:
        """Add fingerprints; those already held change nothing."""
        new = np.unique(prints)
        left = new[~self.contains(new)]
        held = len(self)
        while len(left):
            size = len(self.slots)
            while held + len(left) > MAX_LOAD * SLOTS * size:
                size *= 2
            if size > len(self.slots):
                left = np.concatenate([self.slots[self.slots > 0], left])
                self.slots, held = np.zeros((size, SLOTS), np.uint32), 0
            left = self._place(left)
            if len(left):  # no free slot within reach: a larger table has one
                left = np.concatenate([self.slots[self.slots > 0], left])
                self.slots, held = np.zeros((2 * size, SLOTS), np.uint32), 0

    def _place(self, prints: np.ndarray) -> np.ndarray:
        """Put all fingerprints into slots, moving others to their second bucket; returns those without a slot."""
        bucket = self._home(prints)
        for move in range(MAX_MOVES):
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            first = np.searchsorted(bucket, bucket)  # equal buckets share their free slots in this order
            rank = np.arange(len(bucket)) - first
            free = self.slots[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = (np.cumsum(free[fits], axis=1) == rank[fits, None] + 1).argmax(axis=1)
            self.slots[bucket[fits], slot] = prints[fits]
            prints, bucket = prints[~fits], bucket[~fits]
            if not len(prints):
                break
            if move:  # both buckets are full: one fingerprint per bucket takes the slot of another
                taken = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                place = bucket[taken], move % SLOTS
                prints[taken], self.slots[place] = self.slots[place], prints[taken]
            bucket = self._other(prints, bucket)
        return prints
