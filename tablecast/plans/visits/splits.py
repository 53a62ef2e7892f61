"""Reproducible random splits of the visit history, which has no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators.columns import union_all
from tablecast.operators.sampling import (
    TRAIN,
    holdout_split,
    minibatches,
    shuffled_folds,
)
from tablecast.session import map_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace

SEED = 23
NUM_FOLDS = 5
VALIDATION_SPLIT = "validation"
VALIDATION_FRACTION = 0.2


def visit_holdout_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split visit rows into training and validation sets of exact sizes.

    Writes the splits to the ``train_visits`` and ``validation_visits`` tables.
    """
    visits = InputTables(spark, input_dir)["air_visit_data"]
    workspace = Workspace(spark, output_dir)
    split_df = holdout_split(visits, fraction, seed, held_out=VALIDATION_SPLIT)

    def write_split(split_name: str) -> DataFrame:
        return workspace.write(
            f"{split_name}_visits", split_df.where(split_df["split"] == split_name)
        )

    return union_all(map_concurrently(spark, write_split, [TRAIN, VALIDATION_SPLIT]))


def visit_shuffled_folds(
    spark: SparkSession, input_dir: str, *, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign visit rows to cross-validation folds of exact sizes."""
    return shuffled_folds(InputTables(spark, input_dir)["air_visit_data"], folds, seed)


def visit_minibatches(
    spark: SparkSession,
    input_dir: str,
    *,
    batch_size: int = 128,
    epochs: int = 2,
    seed: int = SEED + 1,
) -> DataFrame:
    """Assign visit rows to fixed-size mini-batches, reshuffling for each epoch."""
    return minibatches(
        InputTables(spark, input_dir)["air_visit_data"], batch_size, epochs, seed
    )
