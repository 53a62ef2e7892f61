"""Build a global index of web archive captures by URL key and time with an external merge sort.

Each input partition is sorted into a run, and the runs are materialized. The key space is then
split into range partitions of bounded size. Each partition receives its slice of every run and
merges the slices with a loser tree. Partitioning uses the full sort key to avoid skew: the history
of a frequently captured URL is spread across many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablecast.llm.arrays import positions_in_runs, find_runs
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize

CAPTURES_PER_RANGE = 100_000

_SORT_COLUMNS = ["url_key", "time", "page", "archive", "offset"]
_EXHAUSTED = object()


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style key, so equivalent URLs match and sort by site.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. Null is
    treated as an empty URL.
    """
    stripped = regexp_replace(
        lower(coalesce(url, lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*", ""
    )
    authority, path, query = (
        regexp_extract(stripped, r"(?s)^([^/?]*)([^?]*)\??(.*)", group)
        for group in (1, 2, 3)
    )
    host = regexp_replace(authority, r"^(.*@)?(www\d*\.)?|:(80|443)$", "")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def merge_runs(sorted_runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with a loser tree, breaking ties in favor of the earlier run.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the path from its leaf to the root is recomputed: about log2(k) comparisons per item.
    """
    iterators = [iter(run) for run in sorted_runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    k = len(iterators)
    if not k:
        return

    def precedes(left: int, right: int) -> bool:
        if heads[left] is _EXHAUSTED or heads[right] is _EXHAUSTED:
            return heads[right] is _EXHAUSTED
        return (
            heads[left] < heads[right]
            if right < left
            else not heads[right] < heads[left]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        pair = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = pair if precedes(*pair) else reversed(pair)

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    keys = list(
        zip(*(rows[name].to_pylist() for name in _SORT_COLUMNS), range(len(rows)))
    )
    slices = [
        keys[start : start + count]
        for start, count in zip(*find_runs(rows["run"].to_numpy()))
    ]
    merged = rows.select(["capture", "url_key"]).take(
        [key[-1] for key in merge_runs(slices)]
    )
    index_cols = {
        "range": np.full(len(rows), TaskContext.get().partitionId()),
        "in_range": np.arange(len(rows)),
        "in_url": positions_in_runs(merged["url_key"].to_numpy()),
    }
    for name, values in index_cols.items():
        merged = merged.append_column(name, pa.array(values))
    yield from merged.to_batches()


def _range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures preceding each range partition, in total and for its first URL."""
    summaries = merged.groupBy("range").agg(
        F.count("*"),
        F.min("url_key"),
        F.max("url_key"),
        max_by("in_url", "in_range") + 1,
    )
    offsets = []
    row_offset = 0
    prev_url = None
    prev_url_count = 0
    for range_id, count, first_url, last_url, last_url_count in sorted(
        summaries.collect()
    ):
        offsets.append(
            (range_id, row_offset, prev_url_count if first_url == prev_url else 0)
        )
        prev_url_count = last_url_count + (
            prev_url_count if last_url == prev_url else 0
        )
        row_offset = row_offset + count
        prev_url = last_url
    return literal_table(
        merged.sparkSession, offsets, "range long, before long, url_before long"
    )


def build_capture_histories(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add or replace ``url_key``, ``capture_no`` and ``history_no`` in archived records.

    ``capture_no`` is a zero-based global row number ordered by URL key and time, and ``history_no``
    is the row number within each key. Ties are broken by ``page_id`` (nulls first), then by archive
    and offset. The payload is dropped. Empty input produces an empty DataFrame.
    """
    captures = captures.drop("payload", "url_key", "capture_no", "history_no")
    keyed = captures.select(
        struct("*").alias("capture"),
        url_key(col("url")).alias("url_key"),
        coalesce("captured_at", lit("")).alias("time"),
        coalesce("page_id", lit(-(2**63))).alias("page"),
        "archive",
        "offset",
    )
    run_cols = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    sorted_runs = materialize(
        keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_cols)
    )

    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(math.ceil(sorted_runs.count() / captures_per_range), parallelism)
    # The shuffle loses row order. Sorting by "place" restores each slice without merging them.
    slices = sorted_runs.repartitionByRange(
        num_ranges, *_SORT_COLUMNS
    ).sortWithinPartitions("place")
    index_fields = StructType.fromDDL("range long, in_range long, in_url long")
    schema = StructType(
        [slices.schema["capture"], slices.schema["url_key"], *index_fields]
    )
    merged = materialize(slices.mapInArrow(_merge_range, schema))

    is_first_url = col("in_url") == col("in_range")
    url_offset = when(is_first_url, col("url_before")).otherwise(0)
    return join_lookups(merged, Lookup(_range_offsets(merged), ["range"])).select(
        "url_key",
        (col("before") + col("in_range")).alias("capture_no"),
        (col("in_url") + url_offset).alias("history_no"),
        "capture.*",
    )
