"""Upsert changes into a keyed table, using a merge rule that produces one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from tablecast.operators.joins import fits_broadcast


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows with the same non-null ``keys`` into a single row.

    ``combine`` takes the non-key column names and returns an aggregate expression for each. Its
    result must not depend on how the rows are batched.
    """

    keys: Sequence[str]
    combine: Callable[[list[str]], dict[str, Column]]

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        agg_exprs = self.combine([name for name in df.columns if name not in self.keys])
        aggregates = [column.alias(name) for name, column in agg_exprs.items()]
        return df.groupBy(*self.keys).agg(*aggregates).select(*df.columns)

    def upsert(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` into ``target_df``, which must have one row per key.

        If the changed keys can be broadcast, unmatched target rows are not shuffled.
        """
        keys = list(self.keys)
        changed_keys_df = changes_df.select(*keys)
        if not fits_broadcast(changed_keys_df):
            return self.reduce(target_df.unionByName(changes_df))
        unmatched_df = target_df.join(broadcast(changed_keys_df), keys, "left_anti")
        matched_df = target_df.join(broadcast(changed_keys_df), keys, "left_semi")
        return self.reduce(changes_df.unionByName(matched_df)).unionByName(unmatched_df)


def add_up(names: list[str]) -> dict[str, Column]:
    """Combine rows by summing every column."""
    return {name: F.sum(name) for name in names}


def keep_latest(names: list[str], order_by: Sequence[str]) -> dict[str, Column]:
    """Deduplicate rows by keeping the latest according to ``order_by``, with nulls sorted first."""
    latest = F.max(struct(*order_by, *[name for name in names if name not in order_by]))
    return {name: latest[name] for name in names}
