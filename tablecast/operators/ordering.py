"""Distributed row numbers, running totals and lead values over a global sort order.

An unpartitioned window would move the whole table into a single task. Instead, the table is
range-partitioned and each range is aggregated to one summary row. Results within a range are then
adjusted using the summaries of the preceding or following ranges.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    get,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tablecast.sources.scratch import materialize

SORT_POSITION = "_place"

_ORIGIN = "_origin"
_RANGE = "_range"
# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def sort_into_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize ``df`` with a monotonically increasing :data:`SORT_POSITION` column.

    Ties are ordered arbitrarily, and large groups of tied rows are split across range partitions.
    """
    sorted_df = (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*order_by, _ORIGIN)
        .drop(_ORIGIN)
        .sortWithinPartitions(*order_by)
    )
    return materialize(
        sorted_df.withColumn(SORT_POSITION, monotonically_increasing_id())
    )


def _range_id() -> Column:
    return shiftright(SORT_POSITION, _ROW_BITS).cast("int")


def _lookup_by_range(values: Mapping[int, int]) -> Column:
    """Look up the integer for each row's range ID, returning null if there is none."""
    dense_values = [values.get(index) for index in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(dense_values)), "array<bigint>"), _range_id())


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_no",
    within: str | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers.

    ``within`` names a low-cardinality, non-null column; numbering restarts for each of its values.
    """
    group_cols = [within] if within else []
    sorted_df = sort_into_ranges(df, [*group_cols, *order_by])
    counts_df = sorted_df.groupBy(_range_id().alias(_RANGE), *group_cols).agg(
        F.min(SORT_POSITION).alias(SORT_POSITION), F.count("*").alias("_rows")
    )
    range_offsets, group_offsets, offset = {}, {}, 0
    for row in sorted(counts_df.collect(), key=lambda row: row[SORT_POSITION]):
        range_offsets.setdefault(row[_RANGE], offset)
        if within:
            group_offsets.setdefault(row[within], offset)
        offset += row["_rows"]
    row_number = _lookup_by_range(range_offsets) + col(SORT_POSITION) % 2**_ROW_BITS
    if group_offsets:
        offset_map = create_map(
            *[lit(item) for pair in group_offsets.items() for item in pair]
        )
        row_number -= offset_map[col(within)]
    return sorted_df.withColumn(name, row_number).drop(SORT_POSITION)


def with_running_totals(sorted_df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add the cumulative sum of each integer expression, up to and including the current row.

    ``sorted_df`` must come from :func:`sort_into_ranges`, but may have been filtered since.
    """
    ranged_df = sorted_df.withColumn(_RANGE, _range_id())
    sums_df = ranged_df.groupBy(_RANGE).agg(
        *[F.sum(exprs[name]).alias(name) for name in exprs]
    )
    range_sums = sorted(sums_df.collect())
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(SORT_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, expr in exprs.items():
        range_offsets, offset = {}, 0
        for row in range_sums:
            range_offsets[row[_RANGE]] = offset
            offset += row[name]
        totals[name] = _lookup_by_range(range_offsets) + F.sum(expr).over(window)
    return ranged_df.withColumns(totals).drop(_RANGE)


def with_next_values(sorted_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add lead (next-row) values, where ``columns`` maps output names to integer source columns.

    ``sorted_df`` must come from :func:`sort_into_ranges` and have no nulls in the source columns.
    The last row gets nulls.
    """
    ranged_df = sorted_df.withColumn(_RANGE, _range_id())
    first_rows_df = ranged_df.groupBy(_RANGE).agg(
        *[min_by(c, SORT_POSITION).alias(c) for c in columns.values()]
    )
    first_rows = sorted(first_rows_df.collect())
    window = Window.partitionBy(_RANGE).orderBy(SORT_POSITION)
    lead_cols = {}
    for name, column in columns.items():
        boundary_values = {
            row[_RANGE]: next_row[column]
            for row, next_row in zip(first_rows, first_rows[1:])
        }
        lead_cols[name] = coalesce(
            lead(column).over(window), _lookup_by_range(boundary_values)
        )
    return ranged_df.withColumns(lead_cols).drop(_RANGE)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int, name: str = "row_no"
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 0. Each task keeps only its local top ``count``."""
    # orderBy + limit produces a single sorted partition, so this ID equals the row position.
    position = monotonically_increasing_id()
    return df.orderBy(*order_by).limit(count).select(position.alias(name), "*")
