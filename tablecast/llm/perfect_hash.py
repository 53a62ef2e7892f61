"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger 2009).

n distinct hashes are split into n / 2 buckets. Each bucket stores one pilot value that maps its
hashes to free slots in 0 to n - 1, so a lookup takes a single read regardless of n.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tablecast.llm.arrays import hash_longs

PILOT_TYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, each with one pilot, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def get_bucket_indices(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each hash's bucket index into the pilot array."""
    return (hash_longs(hashes, seed=0) % bucket_count(num_keys)).astype(np.int64)


def get_slot_indices(
    hashes: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each hash's slot given its bucket's pilot. Negative pilots encode slots directly."""
    pilots = pilots.astype(np.int64)
    displaced = hash_longs(hashes.view(np.uint64) ^ hash_longs(pilots)) % num_keys
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map ``hashes`` one-to-one onto the slots.

    Buckets are processed largest first. Each pilot is tried on all pending buckets of the same size
    at once, and is accepted for those whose slots are free and collision-free. Singleton buckets
    are then assigned the remaining slots.
    """
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("The hashes must be distinct")
    buckets = get_bucket_indices(hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            pending_hashes = hashes_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = get_slot_indices(pending_hashes, np.array([pilot]), num_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            accepted = candidates[
                (slot_counts[inverse].reshape(-1, size) == 1).all(axis=1)
            ]
            pilots[pending[accepted]], occupied[slots[accepted]] = pilot, True
            pending = np.delete(pending, accepted)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
