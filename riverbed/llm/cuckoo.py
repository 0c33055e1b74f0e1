"""A cuckoo filter over 64-bit hashes that is filled, probed and emptied a whole array at a time."""

from __future__ import annotations

import numpy as np

from riverbed.llm.textbytes import mix

SLOTS = 4


class CuckooFilter:
    """Approximate membership with deletions: no false negatives, about 1 false positive in 8,000."""

    def __init__(self, table: np.ndarray):
        self.table = table  # (buckets, SLOTS) fingerprints; 0 is free

    @classmethod
    def empty(cls, capacity: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = mix(hashes.astype(np.uint64))
        prints = (mixed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint; applied twice it leads back."""
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add all hashes; False if the table is too full, and then the filter must be built anew, larger."""
        prints, bucket, _ = self._places(hashes)
        rng = np.random.default_rng(0)
        for _ in range(500):
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)  # place among those that want this bucket
            free = np.argsort(self.table[bucket] != 0, axis=1, kind="stable")
            fits = rank < (self.table[bucket] == 0).sum(axis=1)
            self.table[bucket[fits], free[fits, rank[fits]]] = prints[fits]
            prints, bucket = prints[~fits], bucket[~fits]
            if not len(prints):
                return True
            swap = np.unique(bucket, return_index=True)[1]  # one for each full bucket pushes out what is there
            slot = rng.integers(0, SLOTS, len(swap))
            out = self.table[bucket[swap], slot].copy()
            self.table[bucket[swap], slot] = prints[swap]
            prints[swap] = out
            bucket = self._other(bucket, prints)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out one copy of each hash; each must have been inserted."""
        for print_, first, second in zip(*self._places(hashes), strict=True):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
