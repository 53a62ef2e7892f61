"""Assemble feature columns into a model's input vector in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, nanvl

from tablecast.operators.columns import MISSING, require_columns
from tablecast.preprocessing.stage import Stage


def feature_values(columns: Sequence[str]) -> list[Column]:
    """Cast ``columns`` to double, replacing null and NaN with the missing-value sentinel."""
    sentinel = lit(float(MISSING))
    return [
        coalesce(nanvl(col(name).cast("double"), sentinel), sentinel).alias(name)
        for name in columns
    ]


@dataclass(eq=False)
class FeatureAssembler(Stage):
    """Assembles ``columns`` into the dense vector column ``features``.

    Saved as the stage before a model, it fixes the feature order and raises on missing columns.
    """

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        vector = array_to_vector(array(*feature_values(self.columns)))
        return dataset.withColumn("features", vector)
