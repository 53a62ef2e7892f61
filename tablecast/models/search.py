"""Hyperparameter search spaces, candidate cross-validation and ranking."""

from __future__ import annotations

import itertools
import random
import statistics
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from tablecast.session import map_concurrently
from tablecast.sources.schemas import InputError
from tablecast.sources.workspace import Workspace

Candidate = dict[str, Any]

CONCURRENT_CANDIDATES = 3

# Round scores so that floating-point noise from nondeterministic task order cannot break ties.
_SIGNIFICANT_DIGITS = 12


class Trial(NamedTuple):
    """A candidate with the unweighted mean and population standard deviation of its fold scores."""

    candidate: Candidate
    mean_score: float
    std_score: float
    rank: int


def grid_candidates(**param_grid: Sequence) -> list[Candidate]:
    """Return every combination of parameter values, with the last parameter varying fastest."""
    if not param_grid or not all(map(len, param_grid.values())):
        raise ValueError("A grid needs at least one axis, and a value on each")
    return [
        dict(zip(param_grid, values))
        for values in itertools.product(*param_grid.values())
    ]


def random_candidates(
    num_samples: int, seed: int, **param_grid: Sequence
) -> list[Candidate]:
    """Sample candidates uniformly from the parameter grid, with replacement."""
    rng = random.Random(seed)
    return [
        {name: rng.choice(param_grid[name]) for name in param_grid}
        for _ in range(num_samples)
    ]


def log_spaced(min_exponent: float, max_exponent: float, count: int) -> list[float]:
    """Return ``count`` powers of ten with evenly spaced exponents, including both endpoints."""
    span = max_exponent - min_exponent
    return [10.0 ** (min_exponent + span * step / (count - 1)) for step in range(count)]


def rank_trials(
    candidates: Sequence[Candidate], fold_scores: Sequence[Sequence[float]]
) -> list[Trial]:
    """Return trials in input order, ranked from 1 by descending mean score, then by position."""
    if not all(fold_scores):
        raise InputError("There are too few rows to cross-validate on")
    means = [
        float(f"{statistics.fmean(s):.{_SIGNIFICANT_DIGITS}g}") for s in fold_scores
    ]
    order = sorted(range(len(means)), key=lambda index: -means[index])
    return [
        Trial(
            candidate, means[index], statistics.pstdev(scores), order.index(index) + 1
        )
        for index, (candidate, scores) in enumerate(
            zip(candidates, fold_scores, strict=True)
        )
    ]


def best_candidate(trials: Sequence[Trial]) -> Candidate:
    """Return the top-ranked candidate."""
    return min(trials, key=lambda trial: trial.rank).candidate


def evaluate_candidates(
    workspace: Workspace,
    candidates: Sequence[Candidate],
    evaluate: Callable[[Candidate], Any],
) -> list[Any]:
    """Return ``evaluate(candidate)`` for each candidate. Results must be small JSON values.

    Candidates are deduplicated and evaluated with bounded concurrency. Each result is saved to the
    workspace, so a restarted search skips completed candidates.
    """
    names = ["-".join(f"{key}_{value}" for key, value in c.items()) for c in candidates]
    unique_candidates = dict(zip(names, candidates))

    def run_trial(name: str) -> Any:
        return workspace.compute_once(
            f"trials/{name}", lambda: evaluate(unique_candidates[name])
        )

    results = map_concurrently(
        workspace.spark, run_trial, unique_candidates, CONCURRENT_CANDIDATES
    )
    return [results[list(unique_candidates).index(name)] for name in names]
