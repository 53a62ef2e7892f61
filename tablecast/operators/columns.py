"""Multi-column projections and DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit

from tablecast.functions.numbers import nan_to_null
from tablecast.sources.schemas import InputError

# Sentinel for missing values in all model inputs.
MISSING = -1


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`InputError` listing any columns in ``names`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise InputError(f"The input lacks the columns {missing_cols}")


def column_names_at(df: DataFrame, positions: Iterable[int]) -> list[str]:
    """Return the column names at zero-based ``positions``; negative values count from the end."""
    names = df.columns
    return [names[position] for position in positions]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(col(name)) for name in float_cols})


def to_single_precision(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Cast double columns to float to halve their size, restricted to ``names`` if given."""
    selected_cols = set(df.columns if names is None else names)
    double_cols = [
        name for name, dtype in df.dtypes if dtype == "double" and name in selected_cols
    ]
    return df.withColumns({name: col(name).cast("float") for name in double_cols})


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per struct in ``agg_structs``."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but prepend ``label_col`` with the name of each row's source table."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
