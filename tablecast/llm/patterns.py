"""Plan sequence packing from a histogram of chunk lengths (Krell et al. 2021).

A pattern is up to three lengths that fill a sequence exactly. Non-negative least squares finds the
repeat count for each pattern that best matches the histogram. The counts are rounded, and the
remaining chunks are packed with best-fit decreasing. Time and memory scale with the sequence length
rather than the corpus size.
"""

from __future__ import annotations

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 25
STEPS_PER_PASS = 150


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with ``pieces[length]`` chunks per length."""

    pieces: Counter
    repeats: int


def _select_best_patterns(residual: np.ndarray, is_present: np.ndarray) -> np.ndarray:
    """Scan all patterns and select, for each length, the one that covers the most residual."""
    capacity = len(residual) - 1
    gain = np.where(is_present, residual, -np.inf)
    gain[0] = 0.0
    best_gain = np.full(capacity + 1, 1e-3)
    best_patterns = np.zeros((capacity + 1, 3), np.int64)
    for longest in np.flatnonzero(is_present):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        if not len(middle):
            continue
        patterns = np.column_stack(
            [np.full(len(middle), longest), middle, remaining - middle]
        )
        gains = gain[longest] + gain[middle] + gain[remaining - middle]
        for lengths in (middle, remaining - middle):
            improved = np.flatnonzero(gains > best_gain[lengths])
            best_gain[lengths[improved]], best_patterns[lengths[improved]] = (
                gains[improved],
                patterns[improved],
            )
        if gains.max() > best_gain[longest]:
            best_gain[longest], best_patterns[longest] = (
                gains.max(),
                patterns[gains.argmax()],
            )
    return best_patterns[best_patterns[:, 0] > 0]


def compute_coverage(
    patterns: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    """Count the chunks of each length covered by the repeated patterns."""
    counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)
    counts[0] = 0
    return counts


def _run_projected_gradient(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size for each pattern."""
    capacity, (first, second, third) = len(histogram) - 1, patterns.T.copy()
    inverse_step_sizes = compute_coverage(patterns, np.ones(len(patterns)), capacity)[
        patterns
    ].sum(axis=1)
    lookahead = repeats
    for step in range(STEPS_PER_PASS):
        residual = histogram - compute_coverage(patterns, lookahead, capacity)
        neg_gradient = residual[first] + residual[second] + residual[third]
        updated = np.maximum(lookahead + neg_gradient / inverse_step_sizes, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, as zero-padded rows of three lengths, and their least-squares repeat counts.

    ``histogram[n]`` is the number of chunks of length n, up to the sequence length. The solution is
    sparse, so the solver maintains a working set: each pass adds the patterns with the steepest
    gradient, refits, and drops those whose repeat count is zero.
    """
    patterns = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(PRICING_PASSES):
        residual = histogram - compute_coverage(patterns, repeats, len(histogram) - 1)
        candidates = _select_best_patterns(residual, histogram > 0)
        if not len(candidates):
            break
        patterns, inverse = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_inverse=True
        )
        warm_start = np.zeros(len(patterns))
        warm_start[inverse.ravel()[: len(repeats)]] = repeats
        repeats = _run_projected_gradient(patterns, warm_start, histogram)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def best_fit(histogram: np.ndarray) -> list[Layout]:
    """Run best-fit decreasing bin packing, filling sequences with the same layout in one step."""
    capacity = len(histogram) - 1
    layouts = [Layout(Counter(), int(histogram.sum()))]
    by_free_space = [(capacity, 0)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            position = bisect.bisect_left(by_free_space, (length, 0))
            free_space, layout_index = by_free_space[position]
            chunk_counts, repeats = layouts[layout_index]
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            layouts[layout_index] = Layout(chunk_counts, repeats - num_filled)
            if num_filled == repeats:
                del by_free_space[position]
            bisect.insort(
                by_free_space, (free_space - per_sequence * length, len(layouts))
            )
            layouts.append(
                Layout(chunk_counts + Counter({length: per_sequence}), num_filled)
            )
    return [layout for layout in layouts if layout.pieces and layout.repeats]


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts with exactly one position for each chunk in the histogram."""
    patterns, repeats = fit_patterns(histogram)
    remaining, layouts = histogram.copy(), []
    for pattern_index in np.argsort(-repeats, kind="stable"):
        chunk_counts = Counter(
            length for length in patterns[pattern_index].tolist() if length
        )
        max_repeats = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        if num_repeats := int(min(round(repeats[pattern_index]), max_repeats)):
            layouts.append(Layout(chunk_counts, num_repeats))
            for length, count in chunk_counts.items():
                remaining[length] -= num_repeats * count
    return layouts + best_fit(remaining)
