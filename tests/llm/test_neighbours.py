from __future__ import annotations

import math

import numpy as np
import pytest

from tablecast.llm.hamming_index import MultiIndex, learn_rotation
from tablecast.llm.neighbours import NeighbourSearch, SearchSettings
from tablecast.sources.literals import literal_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, to_pandas

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_multi_index_finds_all_codes_at_each_hamming_distance():
    rng = np.random.default_rng(0)
    bits = rng.random((600, 128)) < np.linspace(0, 1, 600)[:, None]
    codes = np.packbits(bits, axis=1).view(np.uint64)
    distances = (bits != bits[7]).sum(axis=1)
    for radius, row_indices in enumerate(MultiIndex(codes).by_distance(codes[7])):
        assert sorted(row_indices) == np.flatnonzero(distances == radius).tolist()
    assert radius == 128


def test_learned_rotation_is_orthonormal_and_improves_quantization():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(3, 0.1, 80)
    initial, learned = (
        learn_rotation(sample, 64, seed=0, steps=steps) for steps in (0, 30)
    )
    assert learned.T @ learned == pytest.approx(np.eye(64))
    assert np.abs(sample @ learned).sum() > 1.03 * np.abs(sample @ initial).sum()


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_across_multiple_shards_and_blocks(spark, clustered):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    vectors += clustered * 2 * rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    vectors_df = literal_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    search = NeighbourSearch(
        vectors_df,
        SearchSettings(shard_rows=1500, block_rows=25, max_training_rows=500),
    )
    queries = vectors_df.where("vec_id % 50 = 0")
    result = to_pandas(search.nearest(queries, 5))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 50)
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    recall = len(ground_truth & set(zip(result.query_id, result.vec_id))) / len(
        ground_truth
    )
    assert len(result) == len(ground_truth)
    assert recall >= 0.95
    assert search.recall(queries, 5) == pytest.approx(recall)
    assert result.score.to_numpy() == pytest.approx(
        similarities[result.query_id, result.vec_id], abs=1e-14
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [3.0, 4.0]),
        (4, [3.0, 4.0]),
        (4, [3.0, 4.0]),
        (5, [-1e300, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)]
    vectors_df = with_conflicting_columns(
        literal_table(spark, rows, VECTOR_SCHEMA), "id", "score", "shard"
    )
    result = NeighbourSearch(vectors_df).nearest(
        vectors_df.union(vectors_df).where("vec_id = 0 OR vec_id >= 50"), 5
    )
    assert_rows_equal(
        result, [(0, 1, 4, 0.6), (0, 2, 4, 0.6), (0, 3, 9, 0.6), (0, 4, 5, -1.0)]
    )


def test_heavily_duplicated_vector_returns_duplicates_with_lowest_ids(spark):
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 else [float(n), -1.0, 0.5]) for n in range(900)
    ]
    vectors_df = literal_table(spark, rows, VECTOR_SCHEMA)
    result = NeighbourSearch(vectors_df, SearchSettings(shard_rows=200)).nearest(
        vectors_df.where("vec_id = 2"), 3
    )
    assert_rows_equal(result, [(2, 1, 1, 1.0), (2, 2, 4, 1.0), (2, 3, 5, 1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = literal_table(spark, rows, VECTOR_SCHEMA)
    assert NeighbourSearch(vectors_df).nearest(vectors_df, 5).isEmpty()
