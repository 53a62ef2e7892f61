"""Hold-out splits, cross-validation folds and mini-batches.

Sampling hashes a seed with each row's key instead of using a random number generator. The same
rows and seed give the same result regardless of storage layout or task retries.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tablecast.operators.joins import dense_grid
from tablecast.operators.ordering import (
    sort_into_ranges,
    with_row_number,
    with_running_totals,
)
from tablecast.session import get_shuffle_partitions
from tablecast.sources.scratch import materialize

TRAIN = "train"
COPIES_PER_TASK = 100_000

_DUPLICATE_INDEX = "_copy"
_BUCKETS_PER_TASK = 4


def _draw(seed: Column, key: Sequence[str]) -> Column:
    """Hash the seed and key to 64 bits. Null flags are included because xxhash64 skips nulls."""
    return xxhash64(seed, *key, *[isnull(name) for name in key])


def uniform_draw(seed: int, key: Sequence[str]) -> Column:
    """Return a pseudo-random number in [0, 1) determined by the seed and the ``key`` columns."""
    return shiftrightunsigned(_draw(lit(seed), key), 11) / float(2**53)


def with_duplicate_index(df: DataFrame, name: str = _DUPLICATE_INDEX) -> DataFrame:
    """Make rows unique by adding a zero-based index to the duplicates of each distinct row.

    Duplicates are counted before the shuffle, and heavily duplicated rows are expanded across
    multiple tasks to avoid skew.
    """
    columns = df.columns
    copy_count = col("_copies")
    offset = col("_first")
    counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    small_groups = counts.where(copy_count <= COPIES_PER_TASK).withColumn(
        "_first", lit(0).cast("bigint")
    )
    large_groups = (
        counts.where(copy_count > COPIES_PER_TASK)
        .withColumn(
            "_first", explode(sequence(lit(0), copy_count - 1, lit(COPIES_PER_TASK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns, "_first"
        )
    )
    indices = sequence(offset, least(offset + COPIES_PER_TASK, copy_count) - 1)
    return small_groups.unionByName(large_groups).select(
        *columns, explode(indices).alias(name)
    )


def _assign_random_splits(
    df: DataFrame,
    key: Sequence[str] | None,
    seed: int,
    name: str,
    get_boundaries: Callable[[int], list[int]],
) -> DataFrame:
    """Split the rows in pseudo-random order, adding the zero-based split index as ``name``.

    ``get_boundaries`` maps the row count to the positions at which a new split starts. To avoid a
    global sort, rows are bucketed by the leading bits of their hash and counted. Only the few small
    buckets that contain a boundary are ranked.
    """
    if key is None:
        keyed_df = materialize(with_duplicate_index(df))
        return _assign_random_splits(
            keyed_df, keyed_df.columns, seed, name, get_boundaries
        ).drop(_DUPLICATE_INDEX)

    row_hash = _draw(lit(seed), key)
    # A second, independent hash breaks ties when the first one collides.
    sort_key = struct(row_hash.alias("draw"), _draw(lit(~seed), key).alias("redraw"))
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sort_keys_df = df.select(
        shiftright(row_hash, 64 - bucket_bits).alias("bucket"), sort_key.alias("lot")
    )

    bucket_counts = sorted(sort_keys_df.groupBy("bucket").count().collect())
    offsets = list(accumulate((row["count"] for row in bucket_counts), initial=0))
    boundaries = []
    for position in get_boundaries(offsets[-1]):
        if position < offsets[-1]:
            index = bisect_right(offsets, position) - 1
            boundaries.append(
                (bucket_counts[index]["bucket"], position - offsets[index])
            )

    boundary_flags = [
        (
            sort_key >= struct(*[lit(value).cast("bigint") for value in boundary_key])
        ).cast("int")
        for boundary_key in _get_sort_keys_at(sort_keys_df, boundaries)
    ]
    return df.withColumn(name, sum(boundary_flags, lit(0)))


def _get_sort_keys_at(
    sort_keys_df: DataFrame, locations: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the sort key at each (bucket, position within the bucket)."""
    if not locations:
        return []
    buckets, positions = zip(*locations)
    position = row_number().over(Window.partitionBy("bucket").orderBy("lot")) - 1
    ranked = sort_keys_df.where(col("bucket").isin(*buckets)).withColumn(
        "position", position
    )
    rows = ranked.where(col("position").isin(*positions)).collect()
    keys_by_location = {(row["bucket"], row["position"]): row["lot"] for row in rows}
    return [keys_by_location[location] for location in locations]


def fold_starts(row_count: int, folds: int) -> list[int]:
    """Return the start positions of folds 1 and up. Remainder rows go to the first folds."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    fold_size, remainder = divmod(row_count, folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, folds)]


def _exact_fraction(fraction: float) -> Fraction:
    """Validate ``fraction`` and convert it without float error, so 0.07 of 100 is exactly 7."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The held-out fraction must lie between 0 and 1, not {fraction}"
        )
    return Fraction(str(fraction))


def holdout_split(
    df: DataFrame,
    fraction: float,
    seed: int,
    key: Sequence[str] | None = None,
    held_out: str = "test",
) -> DataFrame:
    """Add ``split``: ``held_out`` for exactly ``ceil(fraction * n)`` random rows, else 'train'.

    ``key`` lists the columns that identify a row; the assignment then depends only on them and the
    table is not shuffled. Without a key, duplicate rows are sampled independently.
    """
    ratio = _exact_fraction(fraction)
    split_df = _assign_random_splits(
        df, key, seed, "split", lambda row_count: [math.ceil(ratio * row_count)]
    )
    return split_df.withColumn(
        "split", when(col("split") == 0, held_out).otherwise(TRAIN)
    )


def stable_holdout_split(
    df: DataFrame,
    fraction: float,
    seed: int,
    key: Sequence[str] | None = None,
    held_out: str = "test",
) -> DataFrame:
    """Add ``split``, holding out about ``fraction`` of the rows in a single pass.

    A row's split depends only on the seed and its ``key`` (all columns by default), so the
    assignment stays stable as the table grows.
    """
    is_held_out = uniform_draw(seed, key or df.columns) < float(
        _exact_fraction(fraction)
    )
    return df.withColumn("split", when(is_held_out, held_out).otherwise(TRAIN))


def shuffled_folds(
    df: DataFrame, folds: int, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fold``: random folds whose sizes differ by at most one row."""
    return _assign_random_splits(
        df, key, seed, "fold", lambda row_count: fold_starts(row_count, folds)
    )


def assign_contiguous_folds(
    df: DataFrame, folds: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_no`` and ``fold``: contiguous folds whose sizes differ by at most one row."""
    numbered = with_row_number(df, order_by)
    starts = fold_starts(numbered.count(), folds)
    return numbered.withColumn(
        "fold", sum((col("row_no") >= start).cast("int") for start in starts)
    )


def assign_period_folds(
    df: DataFrame, folds: int, period_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``fold`` like :func:`assign_contiguous_folds`, by ``period_col`` then ``order_by``.

    ``period_col`` must be a non-null column, such as a date. Row counts per period identify the few
    periods that contain a fold boundary. Only their rows are sorted; the rest are not shuffled.
    """
    period = col(period_col)
    row_count = col("_rows")
    running_count = col("_through")
    period_counts = sort_into_ranges(
        df.groupBy(period_col).agg(count("*").alias("_rows")), [period_col]
    )
    starts = fold_starts(period_counts.agg(F.sum(row_count)).first()[0] or 0, folds)
    offsets = transform(
        lit(starts).cast("array<long>"),
        lambda start: start - (running_count - row_count),
    )
    offsets_df = with_running_totals(period_counts, {"_through": row_count}).withColumn(
        "_at", explode(offsets)
    )
    boundaries = (
        offsets_df.where(col("_at").between(0, row_count - 1))
        .select(period_col, "_at")
        .collect()
    )

    has_boundary = period.isin([value for value, _ in boundaries])
    ranked = with_row_number(df.where(has_boundary), order_by, "_at", within=period_col)
    unsorted = df.where(~has_boundary).withColumn("_at", lit(0))
    boundary_flags = [
        (period > value) | ((period == value) & (col("_at") >= offset))
        for value, offset in boundaries
    ]
    fold = sum((flag.cast("int") for flag in boundary_flags), lit(0))
    return unsorted.unionByName(ranked).withColumn("fold", fold).drop("_at")


def minibatches(df: DataFrame, batch_size: int, epochs: int, seed: int) -> DataFrame:
    """Return every row once per ``epoch``, with its ``row_no`` and ``batch_id`` in that epoch.

    Epoch ``e`` is shuffled with ``seed + e``. Only the last batch of an epoch may be incomplete.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, not {batch_size}")
    hashed = dense_grid(with_duplicate_index(df), "epoch", range(epochs)).withColumn(
        "_draw", _draw(col("epoch") + seed, [*df.columns, _DUPLICATE_INDEX])
    )
    numbered = with_row_number(
        hashed.drop(_DUPLICATE_INDEX), ["_draw", *df.columns], within="epoch"
    )
    batch_id = call_function("div", col("row_no"), lit(batch_size))
    return numbered.select("epoch", "row_no", batch_id.alias("batch_id"), *df.columns)
