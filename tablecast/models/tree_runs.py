"""Train a sequence of boosted trees in one Spark GBT fit, which reads and bins the data only once.

Spark gives the first tree full weight regardless of the learning rate. As a workaround, that tree
is made to fit dummy rows: one per tree level, flagged by an extra feature, with a label so large
that isolating it has a higher gain than any real split. The real rows all fall into one leaf, so
only the later trees, which have shrinkage applied, learn from them. The dummy weights are too small
to affect any sum in those trees.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    posexplode,
    sequence,
    unwrap_udt,
    when,
)

from tablecast.models import trees
from tablecast.models.trees import Tree

# Dummy weights and labels are powers of two, so their residuals are exactly 0 after the first tree.
_DUMMY_WEIGHT = 2.0**-100
# At this label ratio, splitting off the largest dummy has a higher gain than splitting off several.
_DUMMY_RATIO = 4.0


def _with_dummy_rows(
    df: DataFrame, num_features: int, depth: int, min_leaf_size: int, sum_squares: float
) -> DataFrame:
    # Copy a pooled row that already meets the minimum leaf size, so dummies enable no new real split.
    meets_min_size = col("weight") >= min_leaf_size
    is_template = meets_min_size & (
        col("_pool") == df.where(meets_min_size).select("_pool").first()[0]
    )
    dummy_ids = when(is_template, lit(list(range(depth + 1)))).otherwise(lit([0]))

    dummy_id = col("decoy")
    real_features = F.slice(unwrap_udt("features")["values"], 1, num_features)
    dummy_features = array_to_vector(
        concat(real_features, array(dummy_id.cast("double")))
    )
    features = when(dummy_id == 0, col("features")).otherwise(dummy_features)
    ml_attrs = {
        "num_attrs": num_features + 1,
        "attrs": {"nominal": [{"idx": num_features, "num_vals": depth + 1}]},
    }
    label_scale = 2.0 ** math.ceil(math.log2((sum_squares + 1) / _DUMMY_WEIGHT) / 2)
    return df.withColumn("decoy", explode(dummy_ids)).select(
        features.alias("features", metadata={"ml_attr": ml_attrs}),
        when(dummy_id == 0, col("weight")).otherwise(_DUMMY_WEIGHT).alias("weight"),
        when(dummy_id == 0, col("label"))
        .otherwise(-label_scale * _DUMMY_RATIO**dummy_id)
        .alias("label"),
        "decoy",
    )


def _expand_weighted_rows(df: DataFrame, min_leaf_size: int) -> DataFrame:
    """Replicate weighted rows just enough for Spark to count ``min_leaf_size`` rows in a leaf."""
    is_dummy = col("decoy") > 0
    weight = col("weight")
    num_copies = when(is_dummy | (weight > min_leaf_size), min_leaf_size).otherwise(
        weight.cast("int")
    )
    copy_weight = (
        when(is_dummy, weight)
        .when(col("copy") == 1, weight - num_copies + 1)
        .otherwise(1.0)
    )
    expanded_df = df.withColumn("copy", explode(sequence(lit(1), num_copies)))
    return expanded_df.withColumn("weight", copy_weight)


def fit(
    estimator: GBTRegressor, rows: DataFrame, num_features: int, sum_squares: float
) -> GBTRegressionModel:
    """Fit a GBT model whose first tree fits only the dummy rows.

    ``rows`` is keyed by ``_pool``. Its dense ``features`` vector holds ``num_features`` real values
    followed by a 0, the slot reserved for the dummy ID. ``label`` must have a weighted mean of 0 and
    a weighted sum of squares of at most ``sum_squares``. Every ``weight`` must be integer-valued,
    and at least one must reach the minimum leaf size.
    """
    min_leaf_size = estimator.getMinInstancesPerNode()
    rows = _with_dummy_rows(
        rows, num_features, estimator.getMaxDepth(), min_leaf_size, sum_squares
    )
    return estimator.fit(
        _expand_weighted_rows(rows, min_leaf_size) if min_leaf_size > 1 else rows
    )


def extract_scaled_trees(model: GBTRegressionModel) -> list[Tree]:
    """Return all trees after the first, scaled by their weights and with dummy splits removed."""
    features = range(model.numFeatures - 1)
    weighted_trees = zip(model.trees, model.treeWeights)
    return [
        trees.from_spark(tree, features, weight) for tree, weight in weighted_trees
    ][1:]


def min_leaf_weight(model: GBTRegressionModel, rows: DataFrame) -> float:
    """Return the minimum total weight of the real ``rows`` in any leaf they reach, across all trees."""
    scored_df = model.transform(rows, {model.leafCol: "leaves"})
    leaves_df = scored_df.select(
        "weight", posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    leaf_weights_df = leaves_df.groupBy("tree", "leaf").agg(
        F.sum("weight").alias("weight")
    )
    return leaf_weights_df.agg(F.min("weight")).first()[0]
