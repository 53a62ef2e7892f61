"""Broadcast and salted joins for lookup tables of any size, and dense grid expansion."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tablecast.session import get_shuffle_partitions
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize

HOT_KEY_SAMPLE = 0.01
# Approximate ratio of in-memory size to Parquet size.
DECOMPRESSION_FACTOR = 10

_SALT = "_salt"
_SALT_COUNT = "_spread"


@dataclass
class Lookup:
    """A lookup table whose non-key columns are added to rows by joining on ``keys``.

    Unmatched rows get nulls with ``how="left"`` and are dropped with ``how="inner"``. Null keys never
    match. ``suffix`` is appended to the added column names to avoid collisions between lookups.
    Reuse an instance across batches so that its size is estimated only once.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    suffix: str = ""
    _is_small: bool | None = field(default=None, repr=False)

    @property
    def is_small(self) -> bool:
        """Whether the table passes :func:`fits_broadcast`."""
        if self._is_small is None:
            self._is_small = fits_broadcast(self.table)
        return self._is_small

    def where(self, condition: Column) -> Lookup:
        """Return a filtered lookup that reuses the unfiltered table's broadcast decision."""
        return replace(self, table=self.table.where(condition), _is_small=self.is_small)


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_plan_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_clearly_small(df: DataFrame) -> bool:
    return _estimate_plan_bytes(df) * DECOMPRESSION_FACTOR <= _broadcast_threshold(df)


def _is_clearly_large(df: DataFrame) -> bool:
    """Return whether ``df`` is a full scan of files too large to broadcast even when compressed."""
    is_full_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    return is_full_scan and _estimate_plan_bytes(
        df
    ) > DECOMPRESSION_FACTOR * _broadcast_threshold(df)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, including any nested values."""
    data_bytes = lit(0)
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind), data_bytes
        )
    elif isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_value_bytes(item, kind.elementType)
        )
        data_bytes = aggregate(
            sizes, data_bytes.cast("long"), lambda total, size: total + size
        )
    elif isinstance(kind, MapType):
        data_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        data_bytes += _estimate_value_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    return 8 + zeroifnull(data_bytes).cast("long")


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a computed lookup table unless plan statistics show that it is clearly small."""
    return df if _is_clearly_small(df) else materialize(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is small enough to broadcast, by ``spark.sql.autoBroadcastJoinThreshold``.

    Spark applies that threshold to file sizes, which ignore compression and filters. Here they are
    trusted only far from it. Any other table is measured, and its rows may take up to
    :data:`UNPACKING_FACTOR` times the threshold in memory.
    """
    if _broadcast_threshold(df) < 0 or _is_clearly_large(df):
        return False
    if _is_clearly_small(df):
        return True
    row_bytes = _estimate_value_bytes(struct("*"), df.schema)
    return (
        df.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= DECOMPRESSION_FACTOR * _broadcast_threshold(df)


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join each lookup to ``rows``, which must already contain all the join keys.

    Lookups that pass :func:`fits_broadcast` are broadcast to avoid shuffling ``rows``. Larger ones
    use a shuffle join with hot keys salted across tasks, and consecutive lookups on the same keys
    share that shuffle. If ``rows`` is the small side, the lookup is first filtered with a semi join
    on its keys, so the shuffle scales with ``rows`` rather than with the lookup table.
    """

    @cache
    def can_broadcast_keys(*keys: str) -> bool:
        return fits_broadcast(rows.select(*keys))

    joined_df = rows
    output_cols = rows.columns
    salting = None
    for lookup in lookups:
        keys = list(lookup.keys)
        renames = {
            name: name + lookup.suffix
            for name in lookup.table.columns
            if name not in keys
        }
        lookup_df = lookup.table.withColumnsRenamed(renames)
        output_cols = [*output_cols, *renames.values()]
        if lookup.is_small:
            joined_df = joined_df.join(broadcast(lookup_df), keys, lookup.how)
            continue
        if _estimate_plan_bytes(rows[keys]) < _estimate_plan_bytes(
            lookup_df[keys]
        ) and can_broadcast_keys(*keys):
            lookup_df = lookup_df.join(broadcast(rows[keys]), keys, "left_semi")
        if salting is None or salting.keys != keys:
            salting = _Salting(rows, keys)
            joined_df = salting.with_one_salt(joined_df)
        joined_df = joined_df.join(
            salting.with_every_salt(lookup_df), [*keys, _SALT], lookup.how
        )
    return joined_df.select(*output_cols)


class _Salting:
    """Detects hot join keys and computes how many salt values each needs.

    A key is hot if it would fill more than half a shuffle partition, so there are fewer than two per
    partition. Hot keys are estimated from a sample, which affects partitioning but never the result.
    """

    def __init__(self, rows: DataFrame, keys: list[str]):
        self.keys = keys
        num_buckets = 2 * get_shuffle_partitions(rows.sparkSession)
        counts_df = (
            rows.select(*keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*keys).count()
        )
        key_fraction = col("count") / counts_df.agg(F.sum("count")).scalar()
        hot_keys_df = counts_df.select(
            *[col(key).alias(f"_hot_{key}") for key in keys],
            ceil(key_fraction * num_buckets).cast("int").alias(_SALT_COUNT),
        ).where(col(_SALT_COUNT) > 1)
        # Collect the hot keys once so that both sides of the join see the same set.
        self._hot = literal_table(
            rows.sparkSession, hot_keys_df.collect(), hot_keys_df.schema
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        joined_df = df.join(broadcast(self._hot), join_condition, "left")
        salt_count = coalesce(col(_SALT_COUNT), lit(1))
        return joined_df.withColumn(_SALT, salt_fn(salt_count)).drop(*self._hot.columns)

    def with_one_salt(self, rows: DataFrame) -> DataFrame:
        """Salt by input partition ID, which distributes even duplicate rows and is retry-safe."""
        return self._with_salt(
            rows, lambda salt_count: spark_partition_id() % salt_count
        )

    def with_every_salt(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        return self._with_salt(
            table, lambda salt_count: explode(sequence(lit(0), salt_count - 1))
        )


def dense_grid(rows: DataFrame, name: str, values: Iterable) -> DataFrame:
    """Replicate each row for a small, fixed set of ``values``, such as the days of the week."""
    return rows.withColumn(name, explode(array(*[lit(value) for value in values])))
