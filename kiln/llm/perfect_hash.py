"""Minimal perfect hashing: n known keys get the slots 0 to n - 1 without gaps.

Keys fall into small buckets.  Largest first, each bucket gets the first displacement that
sends all its keys to free slots; a bucket of one key names its slot outright.  A stranger also
gets some slot, so callers compare it with the key stored there.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Seed of Spark's own ``xxhash64``, so that both sides agree on a key's hash.
SEED = 42
_STEP = np.uint64(0x9E3779B97F4A7C15)


def hashes(keys: list[bytes], seed: int = SEED) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k, seed) for k in keys), dtype=np.uint64, count=len(keys))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits anew (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _place(hashed: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    return (_mix(hashed + (shift.astype(np.uint64) + np.uint64(1)) * _STEP) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct keys, with the keys stored in order of slot."""

    def __init__(self, keys: list[bytes]):
        size = self.size = len(keys)
        # Two keys with one hash can't be told apart: such a set takes another seed.
        self.seed, hashed = next((s, h) for s in count(SEED) if len(np.unique(h := hashes(keys, s))) == size)
        self.shifts = np.zeros(size // 4 + 1, dtype=np.int64)
        bucket = (_mix(hashed) % np.uint64(len(self.shifts))).astype(np.int64)
        sizes = np.bincount(bucket, minlength=len(self.shifts))
        members = np.split(hashed[np.argsort(bucket, kind="stable")], np.cumsum(sizes)[:-1])
        free = np.ones(size, dtype=bool)
        for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            mine = members[b][:, None]
            for first in count(0, 64):
                tried = np.arange(first, first + 64)
                places = _place(mine, tried[None, :], size)
                fits = free[places].all(axis=0) & (np.diff(np.sort(places, axis=0), axis=0) != 0).all(axis=0)
                if fits.any():
                    at = int(fits.argmax())
                    self.shifts[b] = tried[at]
                    free[places[:, at]] = False
                    break
        self.shifts[sizes == 1] = -1 - np.flatnonzero(free)
        stored = np.empty(size, dtype=object)
        stored[self._slots(hashed)] = keys
        self.keys = pa.array(stored, pa.binary())

    def _slots(self, hashed: np.ndarray) -> np.ndarray:
        shift = self.shifts[(_mix(hashed) % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, _place(hashed, np.maximum(shift, 0), self.size))

    def find(self, keys: pa.Array, hashed: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for strangers; ``hashed`` holds their ``hashes``."""
        if not self.size:
            return np.full(len(keys), -1)
        if self.seed != SEED:
            hashed = hashes(keys.to_pylist(), self.seed)
        slots = self._slots(hashed)
        known = pc.equal(self.keys.take(pa.array(slots)), keys)
        return np.where(known.to_numpy(zero_copy_only=False), slots, -1)
