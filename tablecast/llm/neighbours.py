"""Approximate cosine nearest-neighbour search using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards and queries into blocks, and every block is searched against
every shard. Each query increases its Hamming radius one bit at a time and reranks candidates using
the original float vectors. It stops once the radius would include a vector as close as its k-th best
match with the configured confidence. Queries with close neighbours therefore terminate early,
without reducing recall for the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tablecast.llm.hamming_index import (
    MultiIndex,
    encode,
    learn_rotation,
    build_radius_table,
)
from tablecast.sources.literals import literal_table

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Takes the ids and unit vectors of a shard, followed by those of a query block, and yields the
# candidate row indices and cosine similarities for each query.
ShardSearch = Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest-neighbour search.

    ``bits`` is the binary code length. The rotation is trained on up to ``max_training_rows`` rows.
    ``confidence`` is the probability of finding the k-th neighbour, assuming random hyperplanes.
    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    bits: int = 128
    confidence: float = 0.98
    max_training_rows: int = 10_000
    shard_rows: int = 32_768
    block_rows: int = 8_192
    seed: int = 0

    def __post_init__(self):
        if self.bits % 64 or not 0 < self.bits <= 960:
            raise ValueError("bits must be a multiple of 64, up to 960")


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    projected = vectors.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return projected.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    vectors = (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(column), -1)
    )
    # Scale by a power of two, which is exact, to avoid overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this gives bitwise-identical scores for identical vectors.
    return (vectors * query).sum(axis=1).clip(-1, 1)


def _probing_search(rotation: np.ndarray, k: int, confidence: float) -> ShardSearch:
    radii = build_radius_table(rotation.shape[1], confidence)

    def search(ids, vectors, query_ids, queries):
        index = MultiIndex(encode(vectors, rotation))
        for query_id, query, code in zip(query_ids, queries, encode(queries, rotation)):
            top_rows = np.empty(0, int)
            scores = np.empty(0)
            max_radius = math.inf
            for radius, rows in enumerate(index.by_distance(code)):
                if len(rows := rows[ids[rows] != query_id]):
                    top_rows = np.concatenate([top_rows, rows])
                    scores = np.concatenate(
                        [scores, _cosine_similarities(vectors[rows], query)]
                    )
                    if len(top_rows) >= k:
                        kth_score = np.partition(scores, -k)[-k]
                        top_rows = top_rows[scores >= kth_score]
                        scores = scores[scores >= kth_score]
                        max_radius = radii[
                            math.ceil(math.acos(kth_score) / math.pi * (len(radii) - 1))
                        ]
                if radius >= max_radius:
                    break
            yield top_rows, scores

    return search


def _exhaustive_search(ids, vectors, query_ids, queries):
    for query_id, query in zip(query_ids, queries):
        rows = np.flatnonzero(ids != query_id)
        yield rows, _cosine_similarities(vectors, query)[rows]


class NeighbourSearch:
    """Nearest-neighbour search that indexes every valid row of ``vectors``.

    A candidate or query is excluded if its key is null, or its vector is null, all zeros, or
    contains a null or non-finite value. Vectors whose dimension differs from the most common one
    are also excluded. Duplicate candidates are all returned, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: SearchSettings = SearchSettings(),
        *,
        key: str = "vec_id",
        vector: str = "embedding",
    ):
        self._settings = settings
        self._columns = (key, vector)
        valid_vectors = _filter_valid_vectors(vectors, key, vector)
        length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        self._length, self._count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        self._vectors = valid_vectors.where(size("vector") == self._length)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, as :data:`RESULT_SCHEMA`.

        Rows with the query's own key are excluded. ``score`` is the double-precision cosine
        similarity of the original vectors, with ties broken by the smaller key. Queries are
        deduplicated by key. The result is empty if there are no queries or no candidates.
        """
        settings = self._settings
        if not self._count:
            return literal_table(queries.sparkSession, [], RESULT_SCHEMA)
        hash_ordered = self._vectors.orderBy(
            xxhash64(lit(settings.seed), "id", "vector")
        )
        sample = _unit_vectors(
            hash_ordered.limit(settings.max_training_rows).toArrow()["vector"]
        )
        rotation = learn_rotation(sample, settings.bits, settings.seed)
        return self._search(
            queries, k, _probing_search(rotation, k, settings.confidence)
        )

    def recall(self, queries: DataFrame, k: int) -> float:
        """Compute recall@k of :meth:`nearest` against an exact brute-force search."""
        approximate = self.nearest(queries, k).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        exact = self._search(queries, k, _exhaustive_search)
        joined = exact.join(approximate.distinct(), ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _search(self, queries: DataFrame, k: int, search_fn: ShardSearch) -> DataFrame:
        queries = _filter_valid_vectors(queries, *self._columns).where(
            size("vector") == self._length
        )
        queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
        num_shards = max(math.ceil(self._count / self._settings.shard_rows), 1)
        num_blocks = max(math.ceil(queries.count() / self._settings.block_rows), 1)

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            partitioned = df.withColumn(
                partition_col, pmod(F.hash("id", "vector"), lit(num_partitions))
            )
            replicated = partitioned.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated.groupBy("shard", "block")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(shard) and len(block):
                ids = shard["id"].to_numpy()
                query_ids = block["id"].to_numpy()
                vectors = _unit_vectors(shard["vector"])
                query_vectors = _unit_vectors(block["vector"])
                for query_id, (rows, scores) in zip(
                    query_ids, search_fn(ids, vectors, query_ids, query_vectors)
                ):
                    top_k = np.lexsort((ids[rows], -scores))[:k]
                    results.append(
                        (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                    )
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

        cogrouped = partition_and_replicate(
            self._vectors, "shard", num_shards, "block", num_blocks
        ).cogroup(
            partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        shard_results = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(col("rank") <= k)
