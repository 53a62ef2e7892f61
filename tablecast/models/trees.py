"""Fitted Spark regression trees as plain Python values that are cheap to store and evaluate.

A leaf is represented by its prediction. An internal node is ``[feature, threshold, left, right]``,
and rows at or below the threshold go left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel

Tree = float | list

_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) <= (\S+)\)|If \(feature \d+ in \{(\S+)\}|Predict: (\S+)"
)


def from_spark(
    model: DecisionTreeRegressionModel, features: Sequence[int], scale: float
) -> Tree:
    """Convert a Spark tree, multiplying leaves by ``scale`` and remapping indices via ``features``.

    For a categorical split, only the branch containing category 0 is kept.
    """
    matches = _NODE_PATTERN.finditer(model.toDebugString)

    def parse_node() -> Tree:
        feature, threshold, categories, value = next(matches).groups()
        if value:
            return scale * float(value)
        if categories:
            left, right = parse_node(), parse_node()
            return left if "0.0" in categories.split(",") else right
        return [features[int(feature)], float(threshold), parse_node(), parse_node()]

    return parse_node()


def prune_tree(tree: Tree, leaf_sizes: Sequence[float], min_gain: float) -> Tree:
    """Prune every split that reduces the sum of squared errors by less than ``min_gain``.

    ``leaf_sizes`` holds the training row count of each leaf, from left to right.
    """
    counts = iter(leaf_sizes)

    def prune_node(node: Tree) -> tuple[Tree, float, float]:
        if not isinstance(node, list):
            return node, next(counts), node
        (left, left_count, left_mean), (right, right_count, right_mean) = map(
            prune_node, node[2:]
        )
        count = left_count + right_count
        mean = (left_count * left_mean + right_count * right_mean) / count
        gain = left_count * right_count / count * (left_mean - right_mean) ** 2
        return [*node[:2], left, right] if gain >= min_gain else mean, count, mean

    return prune_node(tree)[0]


def split_features(tree: Tree) -> Iterator[int]:
    """Yield the index of the split feature at each internal node."""
    if isinstance(tree, list):
        yield tree[0]
        for child in tree[2:]:
            yield from split_features(child)


def leaf_count(trees: Sequence[Tree]) -> int:
    """Count the leaves across all trees. A binary tree has one more leaf than internal nodes."""
    return len(trees) + sum(1 for tree in trees for _ in split_features(tree))


class _FlatTree(NamedTuple):
    """Node arrays in breadth-first order. The left child is at ``right + 1``; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: np.ndarray


def _flatten_tree(tree: Tree) -> _FlatTree:
    queue, nodes = [(tree, 0)], []
    for node_id, (node, depth) in enumerate(queue):
        if isinstance(node, list):
            feature, threshold, left, right = node
            nodes.append((feature, threshold, len(queue), 0.0, depth))
            queue += [(right, depth + 1), (left, depth + 1)]
        else:
            nodes.append((0, np.nan, node_id, node, depth))
    return _FlatTree(*map(np.array, zip(*nodes)))


def build_ensemble_predictor(
    trees: Sequence[Tree],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums the trees' predictions for each row of a feature matrix.

    Traversal is vectorised one level at a time, so cost scales with tree depth, not node count.
    """
    flat_trees = [_flatten_tree(tree) for tree in trees]

    def predict(matrix: np.ndarray) -> np.ndarray:
        values = matrix.ravel()
        row_offsets = matrix.shape[1] * np.arange(len(matrix))
        predictions = np.zeros(len(matrix))
        for tree in flat_trees:
            node_ids = 0
            for _ in range(tree.depth[-1]):
                goes_left = (
                    values[row_offsets + tree.feature[node_ids]]
                    <= tree.threshold[node_ids]
                )
                node_ids = tree.right[node_ids] + goes_left
            predictions += tree.value[node_ids]
        return predictions

    return predict
