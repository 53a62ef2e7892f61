from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from tablecast.models import boosting, trees
from tablecast.models.boosting import (
    Boosters,
    BoostingData,
    BoostingSettings,
    RoundErrors,
)
from tablecast.preprocessing.assembly import FeatureAssembler
from tablecast.session import map_concurrently
from tablecast.sources.literals import literal_table
from tablecast.sources.schemas import InputError
from tablecast.sources.workspace import Workspace
from tests.support import SimulatedCrash, to_pandas, record_calls, rms

FEATURES = ["x1", "x2", "constant"]


@pytest.fixture(scope="module")
def coarse(steps):
    """Round the features so that many rows have identical features but different labels."""
    rounded_columns = {
        "x1": F.round("x1", 1),
        "x2": F.round("x2", 1),
        "constant": lit(1),
    }
    return steps.withColumns(rounded_columns).coalesce(1)


@pytest.fixture(scope="module")
def data(coarse):
    return BoostingData(coarse, FEATURES, "y", folds=3)


@pytest.fixture(scope="module")
def corners(spark):
    """A 2x2 grid where splitting on ``a`` reduces SSE by 100, then each split on ``b`` by 2."""
    rows = [(a, b, 10 * a + 2 * b) for a in (0, 1) for b in (0, 1)]
    return literal_table(spark, rows, "a double, b double, y double")


def corner_predictions(df, rounds, **settings):
    model = BoostingData(df, ["a", "b"], "y").fit(BoostingSettings(**settings), rounds)
    return sorted(to_pandas(model.transform(df)).prediction)


def test_pooled_training_matches_unpooled_baseline(coarse, data):
    train_df = coarse.where("fold > 0")
    mean = train_df.agg(avg("y")).first()[0]
    baseline_df = (
        FeatureAssembler(FEATURES).transform(coarse).withColumn("plain", lit(mean))
    )
    learner = DecisionTreeRegressor(maxDepth=3, minInstancesPerNode=90, maxBins=64)
    for _ in range(3):
        tree = learner.fit(
            baseline_df.where("fold > 0").withColumn("label", expr("y - plain"))
        )
        baseline_df = tree.transform(baseline_df).withColumn(
            "plain", expr("plain + 0.05 * prediction")
        )
        baseline_df = baseline_df.drop("prediction")

    settings = BoostingSettings(max_depth=3, min_child_weight=90)
    model = BoostingData(train_df, FEATURES, "y").fit(settings, rounds=3)
    scored_pdf = to_pandas(
        model.transform(baseline_df.where("fold = 0").drop("features"))
    )
    assert scored_pdf.prediction.tolist() == pytest.approx(scored_pdf.plain.tolist())
    mse, num_leaves = data.fold_results(settings, rounds=3)[0]
    assert mse == pytest.approx(rms(scored_pdf.plain - scored_pdf.y) ** 2)
    assert num_leaves == trees.leaf_count(model.trees)


@pytest.mark.parametrize(("rate", "rounds"), [(0.05, 1), (0.5, 1), (0.05, 6)])
def test_learning_rate_scales_every_tree(corners, monkeypatch, rate, rounds):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    fitted_residuals = (1 - (1 - rate) ** rounds) * np.array([-6, -4, 4, 6])
    assert corner_predictions(corners, rounds, learning_rate=rate) == pytest.approx(
        6 + fitted_residuals
    )


@pytest.mark.parametrize(
    ("gain", "expected"),
    [(1.9, [3, 4, 8, 9]), (2.1, [3.5, 3.5, 8.5, 8.5]), (101, [6] * 4)],
)
def test_splits_below_min_split_gain_are_pruned(corners, gain, expected):
    actual = corner_predictions(corners, 1, learning_rate=0.5, min_split_gain=gain)
    assert actual == pytest.approx(expected)


def test_features_and_rows_are_subsampled_per_tree(data):
    model = data.fit(BoostingSettings(max_depth=2, feature_share=0.34), rounds=6)
    features_per_tree = [frozenset(trees.split_features(tree)) for tree in model.trees]
    assert max(map(len, features_per_tree)) == 1 < len(set(features_per_tree))
    stump_settings = BoostingSettings(max_depth=1, learning_rate=1e-9, row_share=0.5)
    first_tree, second_tree = data.fit(stump_settings, rounds=2).trees
    assert first_tree[2] != pytest.approx(second_tree[2], rel=1e-4, abs=0)


@pytest.mark.parametrize(
    ("errors", "stop", "best"),
    [([3, 2, 2, 2, 1], 4, 2), ([3, 4, 2, 4, 5], 5, 3), ([3, 2, 3], None, 2)],
)
def test_early_stopping_triggers_when_patience_is_exhausted(errors, stop, best):
    curve = [
        RoundErrors(round_no, 0, error, 0)
        for round_no, error in enumerate(errors, start=1)
    ]
    stop_rounds = [
        end
        for end in range(len(curve) + 1)
        if boosting.should_stop_early(curve[:end], patience=2)
    ]
    assert min(stop_rounds, default=None) == stop
    assert boosting.best_round(curve[:stop]) == best


def test_no_fold_grows_trees_after_early_stopping(spark, steps, monkeypatch):
    grow_calls = record_calls(monkeypatch, Boosters, "grow_tree")
    data = BoostingData(steps.limit(150), ["noise"], "y", folds=3)
    settings = BoostingSettings(max_depth=4, learning_rate=0.3)
    curve = boosting.cross_validate_rounds(data, settings, Workspace(spark), patience=2)
    assert len(curve) == boosting.best_round(curve) + 2 < 10
    assert len(grow_calls) == data.folds * len(curve)


def test_interrupted_run_resumes_from_last_completed_round(
    spark, data, tmp_path, monkeypatch
):
    def run_cross_validation(workspace_dir):
        stump_settings = BoostingSettings(max_rounds=4, max_depth=1)
        return boosting.cross_validate_rounds(
            data, stump_settings, Workspace(spark, workspace_dir, "same inputs")
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        record_calls(
            patch,
            Boosters,
            "grow_tree",
            lambda boosters, *_: len(boosters.trees[0]) == 3,
        )
        run_cross_validation(tmp_path)
    grow_calls = record_calls(monkeypatch, Boosters, "grow_tree")
    curve = run_cross_validation(tmp_path)
    assert len(grow_calls) == data.folds
    assert np.array(curve) == pytest.approx(np.array(run_cross_validation(None)))
    assert all(
        curr.train_rmse < prev.train_rmse for prev, curr in zip(curve, curve[1:])
    )


def test_split_counts_cover_all_internal_nodes(data):
    model = data.fit(BoostingSettings(max_depth=2), rounds=2)
    counts = model.split_counts()
    assert {name for name, _ in counts} == {"x1", "x2"}
    assert counts[0][1] >= counts[1][1]
    assert sum(count for _, count in counts) == trees.leaf_count(model.trees) - 2 == 6


def test_rejects_empty_fold(coarse):
    with pytest.raises(InputError, match="Too few"):
        BoostingData(coarse, FEATURES, "y", folds=4)


def test_pool_partition_count_is_bounded(steps):
    pools_df = BoostingData(steps, ["x1", "x2"], "y", rows_per_shard=20).pools
    assert pools_df.rdd.getNumPartitions() == 24
    assert pools_df.count() == steps.count()


def test_predictor_traverses_unbalanced_tree_with_one_lookup_per_level():
    lookups = []

    class SpyArray(np.ndarray):
        def __getitem__(self, index):
            lookups.append(index)
            return np.asarray(self)[index]

    unbalanced_tree = [0, 0.0, 1.0, [1, 5.0, [0, 2.0, 2.0, 3.0], [0, 2.0, 4.0, 5.0]]]
    rows = np.array([[0, 9], [-np.inf, 0], [2, 5], [3, 5], [1, 6], [np.inf, 6]])
    assert trees.build_ensemble_predictor([unbalanced_tree, 10.0])(
        rows.view(SpyArray)
    ).tolist() == [11, 11, 12, 13, 14, 15]
    assert len(lookups) == 3


def test_training_data_is_cached_without_stale_copies(spark, steps, monkeypatch):
    def get_cached_partition_counts():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd_info.id(): rdd_info.numCachedPartitions() for rdd_info in storage_info
        }

    def record_cache_snapshot(*_):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        snapshots.append(
            [
                count
                for rdd_id, count in get_cached_partition_counts().items()
                if rdd_id not in existing_rdds
            ]
        )

    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 1)
    data = BoostingData(steps, ["x1", "x2"], "y", rows_per_shard=700)
    snapshots = []
    existing_rdds = get_cached_partition_counts()
    record_calls(monkeypatch, Boosters, "grow_tree", record_cache_snapshot)
    data.fit(BoostingSettings(max_depth=1), rounds=5)
    assert snapshots[1:] == [[3, 3]] * 4


def test_cache_interval_does_not_affect_trees(data, monkeypatch):
    settings = BoostingSettings(max_depth=2)
    udf_calls = record_calls(monkeypatch, F, "arrow_udf")
    default_interval_model = data.fit(settings, rounds=13)
    assert len(udf_calls) == 2
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 1)
    assert default_interval_model.trees == data.fit(settings, rounds=13).trees


def test_sampled_rows_are_counted_only_when_min_child_weight_is_set(data, monkeypatch):
    count_queries = record_calls(monkeypatch, type(data.pools), "first")
    unconstrained_model = data.fit(
        BoostingSettings(max_depth=1, row_share=0.5), rounds=1
    )
    assert not count_queries
    constrained_model = data.fit(
        BoostingSettings(max_depth=1, row_share=0.5, min_child_weight=2), rounds=1
    )
    assert len(count_queries) == 1
    assert unconstrained_model.trees == constrained_model.trees
    assert data.fit(BoostingSettings(row_share=1e-12), rounds=2).trees == [0, 0]


def test_prepared_pools_are_materialized_only_once(spark, coarse):
    def list_materialized_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))

    tables_before = list_materialized_tables()
    data = BoostingData(coarse, FEATURES, "y")
    assert list_materialized_tables() == tables_before
    assert data.pools.agg(F.sum("_rows_0")).first()[0] == coarse.count()


def assert_shared_fits(df, monkeypatch, candidates, expected_fits):
    data = BoostingData(df, ["a", "b"], "y")
    expected_trees = [data.fit(settings, rounds=2).trees for settings in candidates]
    fit_calls = record_calls(monkeypatch, DecisionTreeRegressor, "fit")
    with data:
        concurrent_models = map_concurrently(
            df.sparkSession, lambda s: data.fit(s, 2), candidates
        )
    assert [model.trees for model in concurrent_models] == expected_trees
    assert len(fit_calls) == expected_fits


def test_candidates_share_trees_until_one_is_pruned(corners, monkeypatch):
    candidates = [BoostingSettings(min_split_gain=gain) for gain in (0, 0.1, 2.1)]
    assert_shared_fits(corners, monkeypatch, candidates, expected_fits=3)


def test_candidates_share_trees_until_min_child_weight_is_violated(
    corners, monkeypatch
):
    candidates = [BoostingSettings(min_child_weight=min_rows) for min_rows in (1, 2, 3)]
    assert_shared_fits(corners.union(corners), monkeypatch, candidates, expected_fits=4)
