"""NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

KeyCounts = tuple[np.ndarray, np.ndarray]


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def hash_longs(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each 64-bit integer as uint64. This is collision-free."""
    state = _rotate_left(values.view(np.uint64) * _PRIME_2, 31) * _PRIME_1
    state = (
        _rotate_left(state ^ (_PRIME_5 + np.uint64(seed + 8)), 27) * _PRIME_1 + _PRIME_4
    )
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return state ^ (state >> 32)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(values)) - np.repeat(*find_runs(values))


def merge_key_counts(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    """Sum counts by key across ``(keys, counts)`` pairs, each with sorted, distinct keys."""
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
