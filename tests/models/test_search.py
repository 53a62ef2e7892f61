from __future__ import annotations

import pytest

from tablecast.models import search
from tablecast.sources.workspace import Workspace
from tests.support import SimulatedCrash


def test_search_spaces():
    assert search.grid_candidates(a=[1, 2], b=[3]) == [
        {"a": 1, "b": 3},
        {"a": 2, "b": 3},
    ]
    assert search.log_spaced(-2, 2, 5) == pytest.approx([0.01, 0.1, 1, 10, 100])
    candidates = search.random_candidates(200, 565, depth=range(3, 10))
    assert candidates == search.random_candidates(200, 565, depth=range(3, 10))
    assert {candidate["depth"] for candidate in candidates} == set(range(3, 10))


def test_ties_break_by_candidate_order_despite_floating_point_error():
    trials = search.rank_trials(
        search.grid_candidates(m=[1, 2, 3]), [[0.0, 0.2], [0.3], [0.1 + 0.2]]
    )
    assert [trial.rank for trial in trials] == [3, 1, 2]
    assert (trials[0].mean_score, trials[0].std_score) == (0.1, 0.1)
    assert search.best_candidate(trials) == {"m": 2}


def test_completed_candidates_are_not_reevaluated(spark, tmp_path):
    evaluated = []

    def run_search(crash_at):
        def evaluate(candidate):
            if candidate["m"] == crash_at:
                raise SimulatedCrash
            evaluated.append(candidate["m"])
            return candidate["m"] + 0.5

        workspace = Workspace(spark, tmp_path, "same inputs")
        return search.evaluate_candidates(
            workspace, search.grid_candidates(m=[1, 2, 1]), evaluate
        )

    with pytest.raises(SimulatedCrash):
        run_search(crash_at=2)
    assert run_search(crash_at=None) == [1.5, 2.5, 1.5]
    assert sorted(evaluated) == [1, 2]
