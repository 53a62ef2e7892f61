"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao 2018).

A fingerprint is treated as a ring of m segments. If two fingerprints differ in at most t bits,
there is a start segment from which every chain of l consecutive segments differs in at most
l * t / m bits. For short chains, this bound forces most segments to match exactly, so those
segments serve as the shuffle key. Within a bucket, the longer chains prune candidate pairs before
the full Hamming distance check.

Identical fingerprints are deduplicated first. Buckets that are still large are split into tiles of
bounded size, and each tile emits only a spanning forest of its edges. This avoids processing a
large near-duplicate group in a single task or materializing all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tablecast.llm.arrays import find_runs
from tablecast.llm.components import connected_components, union_sets
from tablecast.llm.texts import unique_column_name, with_text_metrics
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
BLOCK_SIZE = 1024

_SHINGLE_BATCH_SIZE = 2**15
_TILE_KEYS = ["lane", "bucket", "low", "high"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, words are split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text shorter than a shingle is treated as one shingle. A text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, total = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total).tobytes(), "big", signed=True
    )


@dataclass(frozen=True)
class Pigeonring:
    """Candidate filter for fingerprint pairs within a Hamming distance of ``max_distance``.

    The other fields affect only performance. ``key_chain`` is the length of the chain used to
    derive shuffle keys. The defaults produce 24 keys of 32 bits per fingerprint.
    """

    max_distance: int = 3
    segments: int = 8
    key_chain: int = 5

    def __post_init__(self):
        if BITS % self.segments or not 0 <= self.max_distance < self.segments:
            raise ValueError(f"segments must divide {BITS} and exceed max_distance")
        if not 1 <= self.key_chain <= self.segments:
            raise ValueError("key_chain must lie between 1 and segments")

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def _mask(self, start: int, offsets: set[int] | range) -> int:
        width = BITS // self.segments
        return sum(
            (2**width - 1) << (start + offset) % self.segments * width
            for offset in offsets
        )

    def lanes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start segment and shuffle key bitmask of each lane.

        A lane is one combination of exactly matching segments allowed by the chain thresholds.
        """
        offsets = range(self.key_chain)
        match_sets = [
            set(offsets) - set(mismatches)
            for mismatches in combinations(offsets, self.budget(self.key_chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(mismatches, 1)
            )
        ]
        masks = [
            self._mask(start, matches)
            for start in range(self.segments)
            for matches in match_sets
        ]
        return np.repeat(np.arange(self.segments), len(match_sets)), np.array(
            masks, np.uint64
        )

    def chain_masks(self) -> np.ndarray:
        """Return bitmasks of chains shorter than the ring, indexed by ``[length - 1, start]``."""
        starts = range(self.segments)
        return np.array(
            [[self._mask(s, range(n)) for s in starts] for n in starts[1:]], np.uint64
        )

    def survivors(
        self, diff_bits: np.ndarray, starts: np.ndarray, chain_masks: np.ndarray
    ):
        """Return the indices of pairs that meet every chain threshold from their start segment."""
        candidates = np.arange(len(diff_bits))
        for length in range(len(chain_masks), 0, -1):
            distances = np.bitwise_count(
                diff_bits[candidates] & chain_masks[length - 1][starts[candidates]]
            )
            candidates = candidates[distances <= self.budget(length)]
            if not len(candidates):
                break
        return candidates


def _link_tiles(tiles: pa.RecordBatch, ring: Pigeonring) -> pa.RecordBatch:
    """Compute a spanning forest of near-duplicate edges, vectorized across complete tiles."""
    lanes, buckets, low, high = (tiles[name].to_numpy() for name in _TILE_KEYS)
    fingerprints = tiles["fingerprint"].to_numpy()
    blocks = tiles["block"].to_numpy()
    tile_starts, tile_sizes = find_runs(lanes, buckets, low, high)
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    chain_starts = ring.lanes()[0][lanes]
    chain_masks = ring.chain_masks()

    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        rows = rows[rows + offset < tile_ends[rows]]
        belongs_to_tile = (blocks[rows] != blocks[rows + offset]) | (
            low[rows] == high[rows]
        )
        left = rows[belongs_to_tile & (roots[rows] != roots[rows + offset])]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        candidates = ring.survivors(diff_bits, chain_starts[left], chain_masks)
        matched = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        union_sets(roots, matched, matched + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )


def link_fingerprints(
    fingerprints: DataFrame,
    ring: Pigeonring = Pigeonring(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build a near-duplicate edge list (``a``, ``b``) from distinct ``fingerprint`` values.

    The result has the same connected components as the full set of near-duplicate pairs. Each
    bucket is hash-partitioned into blocks of about ``block_size`` rows, and each pair of blocks is
    compared in one tile.
    """
    masks = lit(ring.lanes()[1].view(np.int64).tolist()).cast("array<long>")
    bucketed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("lane", "mask")
    )
    bucketed = bucketed.selectExpr(
        "fingerprint", "lane", "fingerprint & mask AS bucket"
    )
    block_count = ceil(F.count("*") / block_size).cast("int").alias("blocks")
    large_buckets = materialize(
        bucketed.groupBy("lane", "bucket").agg(block_count).where("blocks > 1")
    )

    tiled = (
        join_lookups(bucketed, Lookup(large_buckets, ["lane", "bucket"]))
        .fillna({"blocks": 1})
        .withColumn("block", pmod(F.hash("fingerprint"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "fingerprint")
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_tile = []
        for batch in batches:
            rows = pa.concat_batches([*pending_tile, batch])
            last_tile_start = find_runs(
                *(rows[name].to_numpy() for name in _TILE_KEYS)
            )[0][-1]
            if last_tile_start:
                yield _link_tiles(rows[:last_tile_start], ring)
            pending_tile = [rows[last_tile_start:]]
        for rows in pending_tile:
            yield _link_tiles(rows, ring)

    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "fingerprint"
    )
    return sorted_tiles.mapInArrow(link_partition, "a long, b long").distinct()


def group_near_duplicates(
    docs: DataFrame,
    ring: Pigeonring = Pigeonring(),
    *,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest key in the row's connected component, including its own key.
    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved, and null keys are ignored when choosing the component id. Other columns are ignored,
    and empty input produces an empty DataFrame.
    """

    def compute_fingerprints(texts: list[bytes]) -> list:
        return [[fingerprint(text, shingle_words) for text in texts]]

    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    doc_fingerprints = materialize(
        with_text_metrics(texts, "text", compute_fingerprints, "fingerprint long").drop(
            "text"
        )
    )
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(link_fingerprints(vertices, ring))

    labelled = vertices.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_keys = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    component_ids = join_lookups(labelled, Lookup(min_keys, ["component"])).select(
        "fingerprint", "component_id"
    )
    grouped = join_lookups(
        doc_fingerprints, Lookup(materialize(component_ids), ["fingerprint"])
    )
    return grouped.withColumnRenamed("key", key)


def drop_near_duplicates(
    docs: DataFrame,
    ring: Pigeonring = Pigeonring(),
    *,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``key`` per near-duplicate group.

    All columns are preserved. If several rows share that key, the text hash breaks the tie. Rows
    with a null key are dropped.
    """
    groups = group_near_duplicates(
        docs, ring, shingle_words=shingle_words, key=key, text=text
    )
    canonical_col = unique_column_name(docs, "_leads")
    key_stats = groups.groupBy(key).agg(
        bool_or(col(key) == col("component_id")).alias(canonical_col),
        F.count("*").alias("_rows"),
    )
    duplicate_keys = materialize(
        key_stats.where(~col(canonical_col) | (col("_rows") > 1))[[key, canonical_col]]
    )
    flagged = join_lookups(docs.where(isnotnull(key)), Lookup(duplicate_keys, [key]))
    unique_rows = flagged.where(isnull(canonical_col)).drop(canonical_col)
    if duplicate_keys.where(canonical_col).isEmpty():
        return unique_rows
    tied_rows = flagged.where(canonical_col).drop(canonical_col)
    canonical_row = min_by(struct("*"), xxhash64(text)).alias(canonical_col)
    return unique_rows.union(
        tied_rows.groupBy(key).agg(canonical_row).select(f"{canonical_col}.*")
    )
