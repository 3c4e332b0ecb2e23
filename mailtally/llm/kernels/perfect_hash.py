"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

The approach is from Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mailtally.llm.kernels.arrays import mix64, golden_ratio_hash


def _reduce_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


class PerfectHash(NamedTuple):
    """Maps each of n keys to a unique slot in ``[0, n)``.

    Attributes:
        pilots: For each bucket, the seed that maps its keys to free slots, or the bitwise
            complement of the slot for a single-key bucket.
        keys: The key stored in each slot. Used to reject unknown keys, which also map to a slot.
    """

    pilots: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from unsigned keys. The result is independent of key order."""
        keys = np.unique(keys)
        count, hashes = len(keys), mix64(keys)
        bucket = _reduce_to_range(hashes, count)
        sizes = np.bincount(bucket, minlength=count)[bucket]
        pilots = np.zeros(count, np.int32)
        slot_to_key = np.full(count, -1)

        # Place the largest buckets first, while most slots are free, batching buckets by size.
        by_bucket = np.argsort(bucket, kind="stable")
        for size in range(sizes.max(initial=0), 1, -1):
            pending = by_bucket[sizes[by_bucket] == size].reshape(-1, size)
            while len(pending):
                slots = _reduce_to_range(
                    mix64(hashes[pending] + golden_ratio_hash(pilots[bucket[pending]])),
                    count,
                )
                slot_counts = np.bincount(slots.ravel(), minlength=count)
                collision_free = (
                    (slot_counts[slots] == 1) & (slot_to_key[slots] < 0)
                ).all(axis=1)
                slot_to_key[slots[collision_free]] = pending[collision_free]
                pending = pending[~collision_free]
                pilots[bucket[pending[:, 0]]] += 1

        singletons = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        slot_to_key[free_slots], pilots[bucket[singletons]] = singletons, ~free_slots
        return cls(pilots, keys[slot_to_key])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key, or -1 for unknown keys."""
        count = len(self.keys)
        if not count:
            return np.full(len(keys), -1)
        hashes = mix64(keys)
        pilots = self.pilots.take(_reduce_to_range(hashes, count))
        slots = np.where(
            pilots < 0,
            ~pilots,
            _reduce_to_range(mix64(hashes + golden_ratio_hash(pilots)), count),
        )
        return np.where(self.keys.take(slots) == keys, slots, -1)
