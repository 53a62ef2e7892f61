"""Distributed connected components using iterative graph contraction.

In each iteration, every task runs union-find on its local edges and labels each cluster with its
lowest-hash member. Each node takes the lowest-hash label proposed by any task, and the edges are
rewritten to connect labels. Reseeding the hash each iteration shrinks every component by a constant
fraction in expectation. Edges are never grouped by node, so high-degree nodes cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tablecast.llm.arrays import hash_longs
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.scratch import materialize

EDGE_BATCH_SIZE = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    def label_clusters(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in batches]
        )
        _, first_idx, inverse = np.unique(
            hash_longs(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(first_idx))
        union_sets(roots, *np.split(inverse, 2))
        priority = (hash_longs(nodes[roots], seed) >> 1).view(np.int64)
        return pa.record_batch(
            {"node": nodes, "name": nodes[roots], "priority": priority}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), edges_at_once):
                buffer.append(batch.slice(start, edges_at_once))
                if sum(map(len, buffer)) >= edges_at_once:
                    yield label_clusters(buffer)
                    buffer = []
        if buffer:
            yield label_clusters(buffer)

    candidates = edges.mapInArrow(
        label_partition, "node long, name long, priority long"
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("name", "priority").alias("name"))
    )


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node`` and ``component`` for an edge list with long columns ``a`` and ``b``.

    Each component ID is one of its node IDs. Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(edges.select("a", "b").where("a <> b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(_contract(edges, len(mappings), edges_at_once))
        lookups = [
            Lookup(mappings[-1].toDF(side, f"{side}_name"), [side]) for side in "ab"
        ]
        contracted = join_lookups(edges, *lookups).where("a_name <> b_name")
        ordered = contracted.selectExpr(
            "least(a_name, b_name) AS a", "greatest(a_name, b_name) AS b"
        )
        edges = materialize(ordered.distinct())

    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        joined = join_lookups(mapping, Lookup(labels.toDF("name", "later"), ["name"]))
        labels = materialize(
            joined.select("node", coalesce("later", "name").alias("name"))
        )
    return labels.toDF("node", "component")
