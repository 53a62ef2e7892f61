"""The hold-out split and cross-validation folds shared by all survival models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators.sampling import assign_contiguous_folds, holdout_split
from tablecast.sources.inputs import InputTables

PASSENGER_KEY = ["passenger_id"]
TEST_SPLIT = "test"
TEST_FRACTION = 0.3
SEED = 0
NUM_FOLDS = 5


def with_split(
    passengers: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), which is deterministic for a given seed and set of ids."""
    return holdout_split(passengers, fraction, seed, PASSENGER_KEY, held_out=TEST_SPLIT)


def with_folds(passengers: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``row_no`` and ``fold``, assigned in ``passenger_id`` order."""
    return assign_contiguous_folds(passengers, folds, PASSENGER_KEY)


def passenger_holdout_split(
    spark: SparkSession,
    input_dir: str,
    *,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the passengers, with exact split sizes."""
    passengers = InputTables(spark, input_dir)["passengers"]
    return with_split(passengers.select(*PASSENGER_KEY, "survived"), fraction, seed)


def passenger_contiguous_folds(
    spark: SparkSession, input_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Split the passengers, in id order, into cross-validation folds of nearly equal size."""
    return with_folds(
        InputTables(spark, input_dir)["passengers"].select(*PASSENGER_KEY), folds
    )
