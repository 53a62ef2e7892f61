"""Mode imputation for numeric and string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecast.operators.columns import nans_to_null, require_columns
from tablecast.operators.profiling import column_profile
from tablecast.preprocessing.stage import Learner, Stage


@dataclass(eq=False)
class ModeImputer(Learner):
    """Computes the mode of each of ``columns``, breaking ties by the smallest value."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        modes = column_profile(dataset.select(*self.columns)).select(
            "column_name", "mode"
        )
        return ImputerModel(
            {name: mode[name] if mode else None for name, mode in modes.collect()}
        )


@dataclass(eq=False)
class ImputerModel(Stage):
    """Fills null and NaN with ``values``. A fill value of None leaves missing values as null."""

    values: dict[str, float | str | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.values)
        fill_values = {
            name: value for name, value in self.values.items() if value is not None
        }
        return nans_to_null(dataset).fillna(fill_values)
