"""Z-score and min-max scaling of numeric columns, each fitted in one pass.

Unlike Spark ML's scalers, these work on scalar columns, use the population standard deviation, and
map a constant column to 0. Missing values are ignored during fitting and stay null; output is not
clipped. Each scaled column replaces the original, with ``suffix`` appended to its name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from tablecast.functions.numbers import nan_to_null
from tablecast.operators.columns import nans_to_null, require_columns
from tablecast.preprocessing.stage import Learner, Stage


class ColumnStatistics(NamedTuple):
    """The count, mean, population standard deviation, minimum and maximum of a column."""

    value_count: int
    mean: float | None
    deviation: float | None
    lowest: float | None
    highest: float | None


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute summary statistics for each of ``columns``."""
    agg_funcs = (F.count, avg, stddev_pop, F.min, F.max)
    numeric_df = df.select(
        *[nan_to_null(col(name).cast("double")).alias(name) for name in columns]
    )
    stats_df = numeric_df.agg(
        *[struct(*[func(name) for func in agg_funcs]) for name in columns]
    )
    statistics = {}
    for name, (count, mean, stddev, min_value, max_value) in zip(
        columns, stats_df.first()
    ):
        if count and min_value == max_value:
            # Use exact values for a constant column: dividing by stddev would amplify rounding error.
            mean, stddev = min_value, 0.0
        statistics[name] = ColumnStatistics(count, mean, stddev, min_value, max_value)
    return statistics


@dataclass(eq=False)
class ScalerModel(Stage):
    """Maps each column ``x`` to ``(x - offset) / divisor``, or to null if its offset is None."""

    offsets: dict[str, float | None]
    divisors: dict[str, float]
    suffix: str = ""

    @classmethod
    def z_score(
        cls, statistics: Mapping[str, ColumnStatistics], suffix: str = ""
    ) -> ScalerModel:
        """Create a scaler that standardizes to zero mean and unit variance."""
        offsets = {name: stats.mean for name, stats in statistics.items()}
        divisors = {name: stats.deviation or 1.0 for name, stats in statistics.items()}
        return cls(offsets, divisors, suffix)

    @classmethod
    def min_max(
        cls, statistics: Mapping[str, ColumnStatistics], suffix: str = ""
    ) -> ScalerModel:
        """Create a scaler that maps the fitted range to [0, 1]."""
        offsets = {name: stats.lowest for name, stats in statistics.items()}
        divisors = {
            name: stats.highest - stats.lowest if stats.highest != stats.lowest else 1.0
            for name, stats in statistics.items()
        }
        return cls(offsets, divisors, suffix)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.offsets)
        scaled = {
            name: (col(name).cast("double") - lit(offset)) / self.divisors[name]
            for name, offset in self.offsets.items()
        }
        new_names = {name: name + self.suffix for name in scaled}
        return nans_to_null(dataset).withColumns(scaled).withColumnsRenamed(new_names)


@dataclass(eq=False)
class ZScoreScaler(Learner):
    """Fits a z-score scaler from the mean and population standard deviation of ``columns``."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        return ScalerModel.z_score(
            compute_column_statistics(dataset, self.columns), self.suffix
        )


@dataclass(eq=False)
class RangeScaler(Learner):
    """Fits a min-max scaler from the minimum and maximum of ``columns``."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        return ScalerModel.min_max(
            compute_column_statistics(dataset, self.columns), self.suffix
        )
