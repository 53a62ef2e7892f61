"""Gradient-boosted regression trees with squared loss and cross-validated early stopping.

Predictions are initialized to the label mean. Each round fits a Spark regression tree to the
residuals and adds it, scaled by the learning rate. On large datasets, scanning and binning dominate
the fit time, so multiple rounds are batched into a single GBT fit: see :mod:`tree_runs`.
"""

from __future__ import annotations

import hashlib
import math
import random
import statistics
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
)

from tablecast.models import tree_runs, trees
from tablecast.models.settings import require_between, require_positive, require_whole
from tablecast.models.shards import (
    predict_array,
    predict_scalar,
    spread_rows,
    task_count,
)
from tablecast.models.trees import Tree, build_ensemble_predictor
from tablecast.operators.columns import require_columns
from tablecast.preprocessing.assembly import FeatureAssembler, feature_values
from tablecast.preprocessing.stage import Stage
from tablecast.session import Result, map_concurrently
from tablecast.sources.schemas import InputError
from tablecast.sources.scratch import checkpoint, unpersist_and_delete, materialize
from tablecast.sources.workspace import Workspace

MAX_ROUNDS = 500
EARLY_STOPPING_ROUNDS = 10
ROUNDS_PER_CHECKPOINT = 10
ROUNDS_PER_CACHE = 4
# Trees in one GBT fit share sampled split thresholds; individually fitted trees resample them.
MIN_GROUPS_FOR_GBT = 50_000
ROUNDS_PER_GBT_FIT = 50
# Queue enough tasks to keep each core busy while GBT fits are between passes.
_TASKS_PER_CORE = 4
# Size of the LRU cache of fitted trees and leaf sizes shared across search candidates.
MAX_SHARED_RESULTS = 400
# At this relative size, a difference of sums of squares has lost four digits to cancellation.
_MIN_SUM_SQUARES_FRACTION = 1e-4


@dataclass(frozen=True)
class BoostingSettings:
    """Tree hyperparameters and the maximum number of boosting rounds for cross-validation.

    ``min_child_weight`` is the minimum number of rows per leaf, and ``min_split_gain`` the minimum
    reduction in the residual sum of squares required to split. Each tree samples ``row_share`` of
    the rows and ``feature_share`` of the features; rows with identical features are sampled
    together. Each task processes ``rows_per_shard`` distinct rows per fold, or more on large
    datasets: see :func:`task_count`.
    """

    max_rounds: int = MAX_ROUNDS
    max_depth: int = 8
    learning_rate: float = 0.05
    min_child_weight: int = 1
    min_split_gain: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 64
    rows_per_shard: int = 50_000
    seed: int = 23

    def __post_init__(self) -> None:
        require_whole(1, MAX_ROUNDS, max_rounds=self.max_rounds)
        require_whole(1, 30, max_depth=self.max_depth)
        require_whole(
            1,
            min_child_weight=self.min_child_weight,
            rows_per_shard=self.rows_per_shard,
        )
        require_whole(2, max_bins=self.max_bins)
        require_between(0, min_split_gain=self.min_split_gain)
        sampling_rates = {
            "row_share": self.row_share,
            "feature_share": self.feature_share,
        }
        require_positive(1, learning_rate=self.learning_rate, **sampling_rates)


@dataclass(eq=False)
class BoostedTrees(Stage):
    """Fitted ensemble that adds a ``prediction`` column: ``start`` plus the sum of tree outputs.

    Leaf values are already scaled by the learning rate.
    """

    features: Sequence[str]
    start: float
    trees: list[Tree]
    settings: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        predict = build_ensemble_predictor(self.trees)
        tree_sum = predict_scalar(lambda rows: predict(rows[:, 0]), self.features)
        return dataset.withColumn("prediction", tree_sum + self.start)

    def split_counts(self) -> list[tuple[str, int]]:
        """Return the number of splits per feature, sorted by descending count and then by name."""
        feature_indices = (
            index for tree in self.trees for index in trees.split_features(tree)
        )
        counts = Counter(self.features[index] for index in feature_indices)
        return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def _fold_sum_expr(folds: Sequence[int], stat: str) -> str:
    return "(" + " + ".join(f"_{stat}_{fold}" for fold in folds) + ")"


def _squared_error_delta_expr(pred_col: str, folds: Sequence[int]) -> str:
    """Build SQL for the SSE of ``pred_col`` minus the sum of squared labels over ``folds``."""
    return f"sum({pred_col} * ({pred_col} * {_fold_sum_expr(folds, 'rows')} - 2 * {_fold_sum_expr(folds, 'sum')}))"


class BoostingData:
    """Training data prepared once for multiple fits, and cached when used as a context manager.

    Rows with identical features are grouped into one weighted row of ``pools`` with their mean
    label. Under squared loss this preserves the optimal splits and leaf values while reducing the
    data scanned on each pass. If ``folds > 1``, the ``fold`` column assigns each row to a fold.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        folds: int = 1,
        rows_per_shard: int = BoostingSettings.rows_per_shard,
    ):
        self.features, self.folds = list(features), folds
        aggs = {}
        for fold in range(folds):
            fold_label = (
                when(col("fold") == fold, col(label)) if folds > 1 else col(label)
            )
            fold_label = fold_label.cast("double")
            aggs[f"_rows_{fold}"] = F.count(fold_label)
            aggs[f"_sum_{fold}"] = zeroifnull(F.sum(fold_label))
            aggs[f"_squares_{fold}"] = zeroifnull(F.sum(fold_label * fold_label))
        grouped = df.where(isnotnull(label)).groupBy(*feature_values(features))
        agg_df = materialize(
            grouped.agg(*[expr.alias(name) for name, expr in aggs.items()])
        )
        self._totals = agg_df.agg(
            F.count("*"), *[F.sum(name).alias(name) for name in aggs]
        ).first()
        if not all(self._totals[f"_rows_{fold}"] for fold in range(folds)):
            raise InputError(f"Too few labelled rows to fill {folds} fold(s)")
        projected_df = agg_df.drop(
            *[name for name in aggs if name.startswith("_squares")]
        )
        self.pool_count = self._totals[0]
        # The fold models train concurrently, so each needs only a fraction of the tasks.
        self.tasks = task_count(self.pool_count, rows_per_shard * folds)
        sharded_df = spread_rows(projected_df, self.tasks, features)
        sharded_df = sharded_df.withColumns(
            {"_pool": xxhash64(*features), "_decoy": lit(0)}
        )
        input_cols = [*features, "_decoy"]
        self.pools = checkpoint(
            FeatureAssembler(input_cols).transform(sharded_df).drop(*input_cols)
        )
        unpersist_and_delete(agg_df)
        self._slots = lru_cache(MAX_SHARED_RESULTS)(lambda key: (threading.Lock(), []))
        self._slots_lock = threading.Lock()
        # Run only enough GBT fits to saturate the cluster, since each caches its own binned rows.
        target_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        self.run_turns = threading.Semaphore(math.ceil(target_tasks / self.tasks))

    def __enter__(self) -> BoostingData:
        self.pools.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.pools.unpersist()
        self._slots.cache_clear()

    def shared(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return ``compute()``, memoized by ``key`` across fits while the context is active."""
        if not self.pools.is_cached:
            return compute()
        with self._slots_lock:
            lock, results = self._slots(key)
        with lock:
            if not results:
                results.append(compute())
            return results[0]

    def close(self) -> None:
        """Unpersist and delete the grouped data. No further fits are possible."""
        unpersist_and_delete(self.pools)

    def total(self, folds: Sequence[int], stat: str) -> float:
        """Return the label count ("rows"), "sum" or sum of "squares" over the given folds."""
        return sum(self._totals[f"_{stat}_{fold}"] for fold in folds)

    def without_each_fold(self) -> list[list[int]]:
        """Return the training folds for each cross-validation split."""
        return [
            [i for i in range(self.folds) if i != held_out]
            for held_out in range(self.folds)
        ]

    def fit(
        self,
        settings: BoostingSettings,
        rounds: int,
        workspace: Workspace | None = None,
    ) -> BoostedTrees:
        """Fit on all rows. With a ``workspace``, an interrupted fit resumes from saved trees."""
        require_whole(1, MAX_ROUNDS, rounds=rounds)
        with Boosters(
            self, settings, [range(self.folds)], workspace, "final_trees"
        ) as boosters:
            for completed_rounds in range(rounds):
                boosters.advance(rounds - completed_rounds)
        return BoostedTrees(
            self.features, boosters.starts[0], boosters.trees[0], asdict(settings)
        )

    def score(self, model: BoostedTrees) -> tuple[int, float, float] | None:
        """Return the training row count, MSE and R-squared for a model from :meth:`fit`.

        Return None if the label variance or the error is too small to compute from the grouped
        sums without excessive loss of precision.
        """
        folds = range(self.folds)
        predict = build_ensemble_predictor(model.trees)
        tree_sums = predict_array(
            lambda rows: predict(rows)[:, None], unwrap_udt("features")["values"]
        )
        predictions_df = self.pools.withColumn("_fit", tree_sums[0] + model.start)
        count, label_sum, sum_sq = (
            self.total(folds, stat) for stat in ("rows", "sum", "squares")
        )
        ss_residual = (
            sum_sq
            + predictions_df.selectExpr(
                _squared_error_delta_expr("_fit", folds)
            ).first()[0]
        )
        ss_total = sum_sq - label_sum * label_sum / count
        if min(ss_residual, ss_total) <= _MIN_SUM_SQUARES_FRACTION * sum_sq:
            return None
        return count, ss_residual / count, 1 - ss_residual / ss_total

    def fold_results(
        self, settings: BoostingSettings, rounds: int
    ) -> list[tuple[float, int]]:
        """Return the validation MSE and leaf count of each cross-validation model."""
        with Boosters(self, settings, self.without_each_fold()) as boosters:
            for completed_rounds in range(rounds):
                boosters.advance(rounds - completed_rounds)
            _, validation_mse = zip(*boosters.errors())
        return list(zip(validation_mse, map(trees.leaf_count, boosters.trees)))


def _build_tree_regressor(
    settings: BoostingSettings, row_count: float, seed: int
) -> DecisionTreeRegressor:
    min_leaf_fraction = (settings.min_child_weight - 0.5) / row_count
    can_split = min_leaf_fraction < 0.5
    return DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=settings.max_depth if can_split else 0,
        minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
        maxBins=settings.max_bins,
        seed=seed,
    )


def _build_gbt_regressor(
    settings: BoostingSettings, rounds: int, seed: int
) -> GBTRegressor:
    return GBTRegressor(
        weightCol="weight",
        maxIter=rounds + 1,
        # Spark fits the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_child_weight,
        maxBins=settings.max_bins,
        # Each task receives all trees since the last checkpoint, which only matters for long fits.
        checkpointInterval=(
            ROUNDS_PER_CHECKPOINT if rounds >= 2 * ROUNDS_PER_CHECKPOINT else -1
        ),
        seed=seed,
    )


def _can_use_gbt(
    data: BoostingData,
    settings: BoostingSettings,
    training_folds: Sequence[Sequence[int]],
) -> bool:
    """Return whether boosting rounds can be batched into GBT fits.

    Batched fits support neither subsampling nor pruning. Their dummy (``_decoy``) rows need one
    bin each, and a group that meets the minimum leaf size on its own.
    """
    supported = (
        settings.row_share == settings.feature_share == 1
        and not settings.min_split_gain
    )
    has_enough_bins = settings.max_bins > settings.max_depth
    if not (supported and has_enough_bins and data.pool_count >= MIN_GROUPS_FOR_GBT):
        return False
    if settings.min_child_weight == 1:
        return True
    max_weights = data.pools.selectExpr(
        *[f"max{_fold_sum_expr(folds, 'rows')}" for folds in training_folds]
    ).first()
    return min(max_weights) >= settings.min_child_weight


def _count_leaf_rows(
    model: DecisionTreeRegressionModel, rows: DataFrame
) -> list[float]:
    leaf_sizes_df = (
        model.transform(rows, {model.leafCol: "leaf"}).groupBy("leaf").sum("weight")
    )
    return [count for _, count in sorted(leaf_sizes_df.collect())]


class Boosters:
    """Context manager that trains one model per list of training folds, in lockstep.

    The grouped data is checkpointed with each model's predictions every few rounds, so recovering
    from executor loss only requires reapplying the trees added since. The prediction deltas from
    those trees (the ``_gain_*`` columns) are cached more often. Spark applies the most recent trees
    lazily as it scans the rows.

    Search candidates with identical trees so far have identical residuals. If they differ only in
    the minimum split gain, or in a minimum leaf size that the tree already satisfies, their next
    tree or batch of trees is fitted once and shared.
    """

    def __init__(
        self,
        data: BoostingData,
        settings: BoostingSettings,
        training_folds: Sequence[Sequence[int]],
        workspace: Workspace | None = None,
        key_prefix: str = "fold_trees",
    ):
        self._data = data
        self._settings = settings
        self._folds = training_folds
        self._workspace = workspace
        self._record = key_prefix
        self.starts = [
            data.total(folds, "sum") / data.total(folds, "rows")
            for folds in training_folds
        ]
        self.trees: list[list[Tree]] = [[] for _ in training_folds]
        self._digests = ["" for _ in training_folds]
        # Track the models whose trees have met the minimum leaf size without it being enforced.
        can_share = data.pools.is_cached and settings.min_child_weight > 1
        self._unconstrained = set(range(len(training_folds))) if can_share else set()
        initial_preds = {f"_fit_{i}": lit(mean) for i, mean in enumerate(self.starts)}
        self._gains = [f"_gain_{i}" for i in range(len(training_folds))]
        self._newest: dict[int, DecisionTreeRegressionModel] = {}
        self._longest_run = (
            ROUNDS_PER_GBT_FIT if _can_use_gbt(data, settings, training_folds) else 1
        )
        # Pending rounds from the latest batch, each holding one tree per model.
        self._ahead: list[Sequence[Tree]] = []
        self._errors: dict[int, list[tuple[float, float]]] = {}
        self._rounds = 0
        self._go_on_from(data.pools.withColumns(initial_preds), rounds=0)

    def __enter__(self) -> Boosters:
        # Unlike a cache shared across fits, this one can be released at the first checkpoint.
        if not self._data.pools.is_cached:
            self._cache_saved()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()

    def _cache_saved(self) -> None:
        # A GBT fit caches its own binned copy, so persisting only pays off with multiple models.
        if self._longest_run == 1 or len(self.trees) > 1:
            self._saved.persist()

    def _release(self) -> None:
        self._cached.unpersist()
        unpersist_and_delete(self._saved)

    def _go_on_from(self, checkpoint_df: DataFrame, rounds: int) -> None:
        self._saved = self._cached = self._latest = checkpoint_df
        self._gained = checkpoint_df.withColumns(dict.fromkeys(self._gains, lit(0.0)))
        self._saved_rounds = self._cached_rounds = self._latest_rounds = rounds

    def _current(self) -> DataFrame:
        if self._latest_rounds == self._rounds:
            return self._latest
        if self._latest_rounds - self._saved_rounds >= ROUNDS_PER_CHECKPOINT:
            checkpoint_df = checkpoint(self._latest)
            self._release()
            self._go_on_from(checkpoint_df, self._latest_rounds)
            self._cache_saved()

        tree_models, self._newest = self._newest, {}
        can_reuse = (
            len(tree_models) == len(self.trees)
            and self._latest_rounds == self._rounds - 1
        )
        if can_reuse and self._rounds - self._cached_rounds < ROUNDS_PER_CACHE:
            for model_idx, name in enumerate(self._gains):
                delta = col(name) + self._settings.learning_rate * col("prediction")
                predictions_df = tree_models[model_idx].transform(self._gained)
                self._gained = predictions_df.withColumn(name, delta).drop("prediction")
        else:
            self._cache_gains()
        preds = {
            f"_fit_{i}": F.expr(f"_fit_{i} + {delta}")
            for i, delta in enumerate(self._gains)
        }
        self._latest = self._gained.withColumns(preds).drop(*self._gains)
        self._latest_rounds = self._rounds
        return self._latest

    def _cache_gains(self) -> None:
        if self._cached is not self._saved:
            self._cached.unpersist()
        predictors = [
            build_ensemble_predictor(ensemble[self._saved_rounds :])
            for ensemble in self.trees
        ]
        deltas = predict_array(
            lambda rows: np.column_stack([predict(rows) for predict in predictors]),
            unwrap_udt("features")["values"],
        )
        delta_cols = {name: col("_gains")[i] for i, name in enumerate(self._gains)}
        deltas_df = (
            self._saved.withColumn("_gains", deltas)
            .withColumns(delta_cols)
            .drop("_gains")
        )
        self._cached = self._gained = deltas_df.persist()
        self._cached_rounds = self._rounds
        if self._data.tasks > 1:
            # Populate the cache in parallel. An estimator starts by reading one row, which would
            # otherwise block on a single task caching its partition.
            self._cached.count()

    def _residuals(self, groups_df: DataFrame, model_idx: int) -> DataFrame:
        weight, label_sum = (
            _fold_sum_expr(self._folds[model_idx], stat) for stat in ("rows", "sum")
        )
        residual = f"{label_sum} / {weight} - _fit_{model_idx}"
        return groups_df.selectExpr(
            "_pool", "features", f"{weight} AS weight", f"{residual} AS label"
        )

    def grow_tree(self, groups_df: DataFrame, model_idx: int) -> Tree:
        """Fit the next tree for one model and return it scaled by the learning rate."""
        settings = self._settings
        folds = self._folds[model_idx]
        features = self._data.features
        rng = random.Random(f"{settings.seed}/{self._rounds}")
        subset_size = max(round(settings.feature_share * len(features)), 1)
        feature_indices = sorted(rng.sample(range(len(features)), subset_size))

        weight, row_count = _fold_sum_expr(folds, "rows"), self._data.total(
            folds, "rows"
        )
        groups_df = groups_df.where(f"{weight} > 0")
        if settings.row_share < 1:
            uniform_hash = xxhash64(lit(rng.getrandbits(31)), "_pool") / 2.0**64 + 0.5
            groups_df = groups_df.where(uniform_hash < settings.row_share)
            # The sampled row count is only needed to enforce a minimum leaf size.
            if settings.min_child_weight > 1:
                row_count = groups_df.selectExpr(f"sum{weight}").first()[0]
            elif groups_df.isEmpty():
                row_count = 0
            if not row_count:
                return 0.0
        train_df = self._residuals(groups_df, model_idx)
        if subset_size < len(features):
            slicer = VectorSlicer(
                inputCol="all", outputCol="features", indices=feature_indices
            )
            train_df = slicer.transform(train_df.withColumnRenamed("features", "all"))

        seed = rng.getrandbits(31)

        def get_or_fit_tree(min_leaf_size: int) -> DecisionTreeRegressionModel:
            fit_settings = replace(
                settings, min_child_weight=min_leaf_size, min_split_gain=0.0
            )
            key = fit_settings, tuple(folds), self._digests[model_idx]
            shared_model = self._data.shared(
                key,
                lambda: _build_tree_regressor(fit_settings, row_count, seed).fit(
                    train_df
                ),
            )
            # transform() sets the model's params, so each thread needs its own copy.
            return shared_model.copy()

        def get_leaf_sizes(tree_model: DecisionTreeRegressionModel) -> list[float]:
            return self._data.shared(
                tree_model.uid, lambda: _count_leaf_rows(tree_model, train_df)
            )

        if model_idx in self._unconstrained:
            tree_model = get_or_fit_tree(1)
            if min(get_leaf_sizes(tree_model)) < settings.min_child_weight:
                self._unconstrained.remove(model_idx)
        if model_idx not in self._unconstrained:
            tree_model = get_or_fit_tree(settings.min_child_weight)
        tree = unpruned_tree = trees.from_spark(
            tree_model, feature_indices, settings.learning_rate
        )
        if settings.min_split_gain:
            # Spark's minInfoGain is a per-row gain, so it cannot express a total gain threshold.
            min_gain = settings.min_split_gain * settings.learning_rate**2
            tree = trees.prune_tree(unpruned_tree, get_leaf_sizes(tree_model), min_gain)
        if tree == unpruned_tree and subset_size == len(features):
            self._newest[model_idx] = tree_model
        return tree

    def grow_run(self, groups_df: DataFrame, model_idx: int, rounds: int) -> list[Tree]:
        """Fit a batch of ``rounds`` trees for one model, scaled by the learning rate."""
        data = self._data
        settings = self._settings
        folds = self._folds[model_idx]
        train_df = self._residuals(
            groups_df.where(f"{_fold_sum_expr(folds, 'rows')} > 0"), model_idx
        )
        seed = random.Random(f"{settings.seed}/{self._rounds}").getrandbits(31)

        def get_or_fit_gbt(min_leaf_size: int) -> GBTRegressionModel:
            fit_settings = replace(settings, min_child_weight=min_leaf_size)
            estimator = _build_gbt_regressor(fit_settings, rounds, seed)
            sum_sq = data.total(folds, "squares")

            def fit() -> GBTRegressionModel:
                with data.run_turns:
                    return tree_runs.fit(
                        estimator, train_df, len(data.features), sum_sq
                    )

            return data.shared(
                (fit_settings, tuple(folds), self._digests[model_idx], rounds), fit
            )

        if model_idx in self._unconstrained:
            model = get_or_fit_gbt(1)
            min_weight = data.shared(
                model.uid, lambda: tree_runs.min_leaf_weight(model, train_df)
            )
            if min_weight >= settings.min_child_weight:
                return tree_runs.extract_scaled_trees(model)
            self._unconstrained.remove(model_idx)
        return tree_runs.extract_scaled_trees(get_or_fit_gbt(settings.min_child_weight))

    def _next_rounds(self, count: int) -> list[Sequence[Tree]]:
        def load_or_fit(
            name: str, fit_fn: Callable[[DataFrame, int], Result]
        ) -> list[Result]:
            def fit_all() -> list[Result]:
                df = self._current()
                model_indices = range(len(self.trees))
                return map_concurrently(
                    df.sparkSession, lambda i: fit_fn(df, i), model_indices
                )

            key = f"{self._record}/{name}"
            return (
                self._workspace.compute_once(key, fit_all)
                if self._workspace
                else fit_all()
            )

        first = self._rounds + 1
        last = self._rounds + count
        if count == 1:
            return [load_or_fit(str(first), self.grow_tree)]
        return list(
            zip(*load_or_fit(f"{first}-{last}", partial(self.grow_run, rounds=count)))
        )

    def advance(self, min_remaining_rounds: int = 1) -> None:
        """Add one tree to each model, reusing any trees saved by an interrupted job.

        ``min_remaining_rounds`` is the number of rounds guaranteed to run, including this one.
        They may be fitted as a single batch.
        """
        if not self._ahead:
            self._ahead = self._next_rounds(
                min(min_remaining_rounds, self._longest_run)
            )
        new_trees = self._ahead.pop(0)
        for ensemble, tree in zip(self.trees, new_trees, strict=True):
            ensemble.append(tree)
        hash_inputs = zip(self._digests, new_trees)
        self._digests = [
            hashlib.sha256(repr(pair).encode()).hexdigest() for pair in hash_inputs
        ]
        self._rounds += 1

    def _rest_of_run(self) -> DataFrame:
        """Return group predictions for the current round (``_step`` 0) and each pending round."""
        predictors = [
            build_ensemble_predictor(ensemble[self._latest_rounds :])
            for ensemble in self.trees
        ]
        steps = [
            predictors,
            *(
                [build_ensemble_predictor([tree]) for tree in round_trees]
                for round_trees in self._ahead
            ),
        ]

        def predict_deltas(rows: np.ndarray) -> np.ndarray:
            step_deltas = [[predict(rows) for predict in step] for step in steps]
            return np.cumsum(step_deltas, axis=0).reshape(-1, len(rows)).T

        preds = {
            f"_fit_{i}": F.expr(f"_fit_{i} + _gains[_step * {len(predictors)} + {i}]")
            for i in range(len(predictors))
        }
        deltas = predict_array(predict_deltas, unwrap_udt("features")["values"])
        deltas_df = self._latest.withColumn("_gains", deltas)
        exploded_df = deltas_df.withColumn(
            "_step", explode(lit(list(range(len(steps)))))
        )
        return exploded_df.withColumns(preds)

    def _measure_errors(self) -> None:
        data, eval_sets = self._data, []
        for model_idx, train_folds in enumerate(self._folds):
            val_folds = [fold for fold in range(data.folds) if fold not in train_folds]
            eval_sets += [
                (f"_fit_{model_idx}", train_folds),
                (f"_fit_{model_idx}", val_folds),
            ]
        agg_exprs = [
            _squared_error_delta_expr(pred_col, folds) for pred_col, folds in eval_sets
        ]
        if self._ahead:
            step_errors_df = (
                self._rest_of_run().groupBy("_step").agg(*map(F.expr, agg_exprs))
            )
        else:
            step_errors_df = self._current().selectExpr("0", *agg_exprs)
        for step, *sse_deltas in step_errors_df.collect():
            errors = [
                max(data.total(folds, "squares") + sse_delta, 0.0)
                / data.total(folds, "rows")
                for (_, folds), sse_delta in zip(eval_sets, sse_deltas)
            ]
            self._errors[self._rounds + step] = list(zip(errors[::2], errors[1::2]))

    def errors(self) -> list[tuple[float, float]]:
        """Return each model's training and validation MSE over the original, ungrouped rows."""
        if self._rounds not in self._errors:
            self._measure_errors()
        return self._errors[self._rounds]


class RoundErrors(NamedTuple):
    """Mean RMSE across folds for one round, and the standard deviation of the validation RMSE."""

    round_no: int
    train_rmse: float
    test_rmse: float
    test_rmse_std: float


def best_round(history: Sequence[RoundErrors]) -> int:
    """Return the round with the lowest validation RMSE, choosing the earliest on ties."""
    return min(history, key=lambda metrics: metrics.test_rmse).round_no


def should_stop_early(history: Sequence[RoundErrors], patience: int) -> bool:
    """Return whether the validation RMSE has not improved for at least ``patience`` rounds."""
    return bool(history) and len(history) - best_round(history) >= patience


def cross_validate_rounds(
    data: BoostingData,
    settings: BoostingSettings,
    workspace: Workspace,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> list[RoundErrors]:
    """Cross-validate with early stopping and return the errors for each round.

    Training stops at ``max_rounds`` or after ``patience`` rounds without improvement, and no fold
    fits trees beyond that point. Trees and errors are saved to the workspace incrementally, so an
    interrupted job resumes where it left off.
    """
    history = []
    with Boosters(data, settings, data.without_each_fold(), workspace) as boosters:
        while len(history) < settings.max_rounds and not should_stop_early(
            history, patience
        ):
            earliest_stop_round = (best_round(history) if history else 1) + patience
            boosters.advance(
                min(earliest_stop_round, settings.max_rounds) - len(history)
            )
            errors = workspace.compute_once(
                f"fold_errors/{len(history) + 1}", boosters.errors
            )
            train_rmse, test_rmse = np.sqrt(errors).T.tolist()
            means = statistics.fmean(train_rmse), statistics.fmean(test_rmse)
            history.append(
                RoundErrors(len(history) + 1, *means, statistics.pstdev(test_rmse))
            )
    return history
