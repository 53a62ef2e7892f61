"""Binary vector codes and a per-task multi-index for Hamming distance search.

Codes are learned with iterative quantization (Gong and Lazebnik 2011) and indexed with multi-index
hashing (Norouzi, Punjani and Fleet 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tablecast.llm.arrays import expand_spans

SUBSTRING_BITS = 16


def learn_rotation(
    sample: np.ndarray, bits: int, seed: int, steps: int = 30
) -> np.ndarray:
    """Learn a ``(dimensions, bits)`` rotation that minimizes the sample's quantization error.

    If ``bits`` exceeds the vector dimension, independently initialized rotations are concatenated.
    The sample is not centered, so normalized Hamming distance estimates the angle between vectors.
    """
    rng = np.random.default_rng(seed)
    principal_axes = np.linalg.eigh(sample.T @ sample).eigenvectors[:, ::-1]
    blocks = []
    for bit_offset in range(0, bits, sample.shape[1]):
        basis = principal_axes[:, : bits - bit_offset]
        projected = sample @ basis
        rotation = np.linalg.qr(rng.normal(size=(basis.shape[1],) * 2)).Q
        for _ in range(steps):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        blocks.append(basis @ rotation)
    return np.hstack(blocks)


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of each rotated vector into a row of 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64)


def build_radius_table(bits: int, confidence: float, steps: int = 1000) -> np.ndarray:
    """Tabulate the ``confidence`` quantile of the Hamming distance for angles from 0 to pi."""
    p_flip = np.linspace(0, 1, steps + 1)[:, None]
    distances = np.arange(bits + 1)
    binom_coeffs = np.array(
        [math.comb(bits, distance) for distance in distances], float
    )
    cdf = np.cumsum(
        binom_coeffs * p_flip**distances * (1 - p_flip) ** (bits - distances), axis=1
    )
    return (cdf < confidence).sum(axis=1).clip(max=bits)


class MultiIndex:
    """Hamming search index with one hash table per 16-bit substring of the codes."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.T)
        self._tables = []
        for substrings in codes.view(np.uint16).T:
            sizes = np.bincount(substrings, minlength=2**SUBSTRING_BITS)
            starts = np.cumsum(sizes) - sizes
            self._tables.append((np.argsort(substrings), starts, sizes, sizes > 0))
        masks = np.arange(2**SUBSTRING_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == n] for n in range(SUBSTRING_BITS + 1)
        ]

    def by_distance(self, code: np.ndarray) -> Iterator[np.ndarray]:
        """Lazily yield the row indices at Hamming distance exactly 0, 1, 2, ... from ``code``.

        With m tables, a code within m * s + a bits is within s bits in one of the first a + 1
        substrings, or within s - 1 in another. Each step therefore increases the search radius of
        one table by one bit.
        """
        substrings = code.view(np.uint16)
        distances = np.full(self._words.shape[1], -1, np.int16)
        for radius in range(len(substrings) * SUBSTRING_BITS + 1):
            num_flips, table_idx = divmod(radius, len(substrings))
            order, starts, sizes, occupied = self._tables[table_idx]
            probes = self._flips[num_flips] ^ int(substrings[table_idx])
            probes = probes.compress(occupied.take(probes))
            rows = order.take(expand_spans(starts.take(probes), sizes.take(probes)))
            rows = rows.compress(distances.take(rows) < 0)
            diff_bits = self._words.take(rows, axis=1) ^ code[:, None]
            distances[rows] = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int16)
            yield np.flatnonzero(distances == radius)
