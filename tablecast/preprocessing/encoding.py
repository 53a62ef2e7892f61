"""Ordinal encoding of categorical columns as consecutive integers starting at 0.

Code mappings stay in DataFrames throughout, so high-cardinality columns are supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    zeroifnull,
)

from tablecast.operators.columns import MISSING, require_columns
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.operators.ordering import with_row_number
from tablecast.preprocessing.stage import Learner, Stage

CATEGORY_KEY = ["column_name", "category"]
CODE_COLUMNS = [*CATEGORY_KEY, "code"]


def get_distinct_categories(
    df: DataFrame, columns: Sequence[str], seen_at: str | None = None
) -> DataFrame:
    """Return the distinct non-null values of ``columns`` with their ``row_count``.

    The columns must share a type. If an ordering column ``seen_at`` is given, ``first_seen``
    holds its minimum for each category.
    """
    unpivoted = df.unpivot([seen_at] if seen_at else [], list(columns), *CATEGORY_KEY)
    agg_exprs = [F.min(seen_at).alias("first_seen")] if seen_at else []
    agg_exprs.append(count("*").alias("row_count"))
    return unpivoted.where(isnotnull("category")).groupBy(*CATEGORY_KEY).agg(*agg_exprs)


def assign_codes(categories: DataFrame) -> DataFrame:
    """Assign codes to each column's categories, by ``first_seen`` if present, else by value."""
    order_by = (
        ["first_seen", "category"]
        if "first_seen" in categories.columns
        else ["category"]
    )
    numbered = with_row_number(categories, order_by, "code", within="column_name")
    return numbered.select(*CODE_COLUMNS, *categories.drop(*CATEGORY_KEY).columns)


def assign_new_category_codes(codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Assign codes to categories missing from ``codes``, starting after each column's maximum."""
    unseen = assign_codes(categories.join(codes, CATEGORY_KEY, "left_anti"))
    offsets = codes.groupBy("column_name").agg((F.max("code") + 1).alias("taken"))
    # Safe to broadcast: ``offsets`` has one row per encoded column.
    with_offsets = unseen.join(broadcast(offsets), "column_name", "left")
    return with_offsets.select(
        *CATEGORY_KEY, (col("code") + zeroifnull("taken")).alias("code")
    )


@dataclass(eq=False)
class CategoryEncoder(Learner):
    """Fits codes for ``columns``, ordered by first occurrence given ``seen_at``, else by value."""

    columns: Sequence[str]
    seen_at: str | None = None
    unknown: int | None = MISSING

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        codes = assign_codes(
            get_distinct_categories(dataset, self.columns, self.seen_at)
        )
        return CategoryEncoderModel(
            self.columns, codes.select(*CODE_COLUMNS), self.unknown
        )


@dataclass(eq=False)
class CategoryEncoderModel(Stage):
    """Replaces each column with ``<column>_code``. Null and unseen values map to ``unknown``.

    Codes carry no categorical metadata, so tree models treat them as continuous features.
    """

    columns: Sequence[str]
    codes: DataFrame
    unknown: int | None = MISSING

    def table_for(self, name: str) -> DataFrame:
        """Return the category-to-code mapping for one column."""
        column_codes = self.codes.where(col("column_name") == name)
        return column_codes.select("category", "code").toDF(name, f"{name}_code")

    @cached_property
    def _lookups(self) -> list[Lookup]:
        return [Lookup(self.table_for(name), [name]) for name in self.columns]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        encoded = join_lookups(dataset, *self._lookups)
        replacements = {
            name: coalesce(f"{name}_code", lit(self.unknown)).alias(f"{name}_code")
            for name in self.columns
        }
        return encoded.select(
            *[replacements.get(name, name) for name in dataset.columns]
        )
