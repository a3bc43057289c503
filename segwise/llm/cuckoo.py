"""Cuckoo filters over 128-bit keys: small approximate sets that allow removal."""

from __future__ import annotations

import numpy as np

_U = np.uint64
#: Fingerprints per bucket, and how often an insertion may move one before the filter counts as full.
SLOTS, MOST_MOVES = 4, 500
_LOW = 0xFFFFFFFF


def _jump(fingerprint):
    """How far apart the two buckets of a fingerprint are (for numbers and arrays)."""
    return (fingerprint * 0x9E3779B1 & _LOW) >> 3


class CuckooFilter:
    """Fingerprints of 32 bits in buckets of four; each has two possible buckets.

    ``cells`` has one row per bucket and 0 for a free slot; the number of buckets is a power of
    two.  A key is given as two 64-bit halves: the first chooses the bucket, the second is the
    source of the fingerprint.  A key that was inserted is always found; another one is found by
    mistake with a chance of about 2 in a thousand million.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys."""
        buckets = 1 << max(0, int(n / (SLOTS * 0.9))).bit_length()
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint32))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def _place(self, high: int, low: int) -> tuple[int, int, int]:
        fingerprint, last = (low & _LOW) or 1, len(self.cells) - 1
        first = high & last
        return fingerprint, first, first ^ _jump(fingerprint) & last

    def insert(self, high: int, low: int) -> bool:
        """Add a key; False means that the filter is full and must be built anew, larger."""
        fingerprint, first, second = self._place(high, low)
        for bucket in (first, second):
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = fingerprint
                return True
        bucket = second
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            fingerprint, self.cells[bucket, slot] = int(self.cells[bucket, slot]), fingerprint
            bucket ^= _jump(fingerprint) & (len(self.cells) - 1)
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = fingerprint
                return True
        return False

    def remove(self, high: int, low: int) -> None:
        """Take out a key that was inserted before."""
        fingerprint, first, second = self._place(high, low)
        for bucket in (first, second):
            held = np.flatnonzero(self.cells[bucket] == fingerprint)
            if len(held):
                self.cells[bucket, held[0]] = 0
                return


class FilterShards:
    """Many filters, one for each value of the leading bits of the keys, looked up together.

    ``mistaken`` holds keys that the filters take for members although the exact tables say
    otherwise; with them, the answer for every key of the tables is exact.
    """

    def __init__(self, bits: int, filters: dict[int, bytes], mistaken: bytes = b""):
        self.bits = bits
        cells = {shard: np.frombuffer(data, dtype=np.uint32).reshape(-1, SLOTS) for shard, data in sorted(filters.items())}
        self.cells = np.concatenate([np.zeros((1, SLOTS), dtype=np.uint32), *cells.values()])
        self.start, self.last = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits, dtype=np.uint64)
        at = 1  # the empty first bucket serves shards without a filter
        for shard, own in cells.items():
            self.start[shard], self.last[shard] = at, len(own) - 1
            at += len(own)
        self.mistaken = set(map(tuple, np.frombuffer(mistaken, dtype=np.uint64).reshape(-1, 2).tolist()))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each row of ``keys``, an array of two columns of 64 bits, is a member."""
        high, low = keys[:, 0], keys[:, 1]
        shard = high >> _U(64 - self.bits) if self.bits else np.zeros(len(keys), dtype=np.uint64)
        start, last = self.start[shard], self.last[shard]
        fingerprint = np.maximum(low & _U(_LOW), _U(1))
        first = high & last
        second = first ^ (_jump(fingerprint) & last)
        wanted = fingerprint.astype(np.uint32)[:, None]
        found = (self.cells[start + first] == wanted).any(axis=1) | (self.cells[start + second] == wanted).any(axis=1)
        if self.mistaken:
            for i in np.flatnonzero(found):
                found[i] = (int(high[i]), int(low[i])) not in self.mistaken
        return found
