"""Mix data sources to target weights with hierarchical token budgets, using only DataFrame APIs.

Documents are grouped into the leaves of a hierarchy, typically domain, language and source.
Capacities are aggregated bottom-up and the token budget is allocated top-down. Budget that a node
cannot use is redistributed to its siblings, and a shortfall only propagates upward when the parent
as a whole lacks capacity. Each leaf then samples its documents in seeded epochs up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from tablecast.llm.texts import unique_column_name
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.scratch import materialize


@dataclass(frozen=True)
class Level:
    """A hierarchy level: the column that names its nodes, and their weights relative to siblings.

    ``weights`` is keyed by node name, which applies under every parent, or by full path as a tuple,
    which takes precedence. All other nodes, including the null node, use ``default``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        path_cases, name_cases = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                path_cases.append(when(path == lit(list(key)), weight))
            else:
                name_cases.append(when(element_at(path, -1) == key, weight))
        return coalesce(*path_cases, *name_cases, lit(self.default)).cast("double")


@dataclass(frozen=True)
class Recipe:
    """Configuration for a mixture of ``total_tokens`` tokens, which defaults to the corpus size.

    No document is used more than ``max_epochs`` times, even if the mixture ends up under budget.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def path(self) -> Column:
        """Return a document's leaf path as an array of node names."""
        return array(*[col(level.column).cast("string") for level in self.levels])

    def draw(self, key_hash: Column, epoch: Column) -> Column:
        """Return a seeded sampling hash that orders a leaf's documents differently each epoch."""
        return xxhash64(lit(self.seed), epoch, key_hash)


def word_count(text_col: str) -> Column:
    """Count words split on ASCII whitespace, as a tokenizer-free token count. Null counts as 0."""
    return zeroifnull(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split ``parent_budget`` by weight into a ``budget`` per node, capped at its ``capacity``.

    With siblings sorted by capacity / weight, the saturated nodes form a prefix. The others split
    the remaining budget, using cumulative rounding to preserve the total.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "path")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        running_window
    )
    saturation_budget = (
        F.sum(capacity).over(running_window) + capacity / weight * remaining_weight
    )
    nodes = nodes.withColumn("dry", saturation_budget <= col("parent_budget"))
    is_saturated = col("dry")

    remaining_budget = col("parent_budget") - F.sum(
        when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)
    nodes = nodes.withColumn(
        "claim", F.sum(when(is_saturated, 0.0).otherwise(weight)).over(running_window)
    )
    cumulative_share = zeroifnull(
        try_divide("claim", F.max("claim").over(sibling_window))
    )
    nodes = nodes.withColumn(
        "granted", F.round(remaining_budget * cumulative_share).cast("long")
    )
    allocation = col("granted") - lag("granted", 1, 0).over(ordered_window)
    return nodes.withColumn(
        "budget", when(is_saturated, capacity).otherwise(least(allocation, capacity))
    )


def compute_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Return ``path`` and ``budget`` for each leaf, given its ``path`` and ``tokens``.

    Leaves under a zero-weight node are excluded.
    """
    level_dfs = []
    nodes = leaves.select("path", (col("tokens") * recipe.max_epochs).alias("capacity"))
    for depth, level in reversed(list(enumerate(recipe.levels))):
        columns = {
            "weight": level.weight(col("path")),
            "parent": F.slice("path", 1, depth),
        }
        level_dfs.append(nodes.withColumns(columns).where("weight > 0"))
        by_parent = level_dfs[-1].groupBy(col("parent").alias("path"))
        nodes = by_parent.agg(F.sum("capacity").alias("capacity"))

    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = _allocate_sibling_budgets(
        level_dfs.pop().withColumn("parent_budget", lit(total_tokens))
    )
    for level_df in reversed(level_dfs):
        parent_budgets = budgets.selectExpr("path AS parent", "budget AS parent_budget")
        budgets = _allocate_sibling_budgets(level_df.join(parent_budgets, "parent"))
    return budgets.select("path", "budget")


def _tokens_before(order: str) -> Column:
    running_window = (
        Window.partitionBy("path")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(running_window) - col("tokens")


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, epoch_plan: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return each leaf's inclusive sampling hash cutoff for its final, partial epoch.

    The hashes of a leaf with n documents are split into about sqrt(n) buckets. Per-bucket token
    totals identify the bucket that contains the cutoff, so only that bucket needs sorting.
    """
    sampling_hash = recipe.draw(col("identity"), col("epochs"))
    bucketed_docs = join_lookups(
        doc_sizes, Lookup(epoch_plan, ["path"], "inner")
    ).withColumns(
        {
            "draw": sampling_hash,
            "bucket": floor(sampling_hash / 2.0**64 * sqrt("documents")),
        }
    )
    bucket_totals = bucketed_docs.groupBy("path", "rest", "bucket").agg(
        F.sum("tokens").alias("tokens")
    )
    bucket_budgets = bucket_totals.withColumn(
        "room", col("rest") - _tokens_before("bucket")
    )
    cutoff_buckets = materialize(
        bucket_budgets.where("0 <= room AND room < tokens")[["path", "bucket", "room"]]
    )

    candidates = join_lookups(
        bucketed_docs, Lookup(cutoff_buckets, ["path", "bucket"], "inner")
    )
    hash_totals = candidates.groupBy("path", "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    midpoint = _tokens_before("draw") + col("tokens") / 2
    flagged = hash_totals.withColumn(
        "taken", when(midpoint <= col("room"), col("draw"))
    )
    cutoff = coalesce(F.max("taken"), try_subtract(F.min("draw"), lit(1)))
    return flagged.groupBy("path").agg(cutoff.alias("last_draw"))


def mix(
    docs: DataFrame, recipe: Recipe, *, tokens: str = "n_tokens", key: str = "doc_id"
) -> DataFrame:
    """Sample ``docs``, returning each row once per zero-based ``epoch`` in which it is selected.

    Each leaf takes whole documents in epoch order until it is closest to its budget, so the error
    is at most half a document. The documents themselves are only filtered and repeated, never
    sorted, and the selection is independent of their physical layout.

    A null level value forms its own node. Rows with null or zero ``tokens`` are never selected.
    Rows with the same ``key``, including null, all count toward the budget and are selected
    together. An existing ``epoch`` column is replaced, and empty input produces empty output.
    """
    has_tokens = col(tokens) > 0
    key_hash = xxhash64(key)
    projected = docs.select(recipe.path(), key_hash, col(tokens).cast("long"))
    doc_sizes = materialize(projected.toDF("path", "identity", "tokens")).where(
        "tokens > 0"
    )
    agg_exprs = F.sum("tokens").alias("tokens"), count("*").alias("documents")
    leaves = materialize(doc_sizes.groupBy("path").agg(*agg_exprs))
    leaf_budgets = leaves.join(compute_leaf_budgets(leaves, recipe), "path")
    epoch_exprs = "budget DIV tokens AS epochs", "budget % tokens AS rest"
    epoch_plan = materialize(leaf_budgets.selectExpr("path", "documents", *epoch_exprs))

    path_col, epochs_col, cutoff_col = (
        unique_column_name(docs, name) for name in ("_path", "_epochs", "_last_draw")
    )
    cutoffs = epoch_plan.join(
        _compute_sampling_cutoffs(doc_sizes, epoch_plan, recipe), "path", "left"
    )
    cutoffs = materialize(
        cutoffs.select("path", "epochs", "last_draw").toDF(
            path_col, epochs_col, cutoff_col
        )
    )
    docs_with_cutoffs = join_lookups(
        docs.withColumn(path_col, recipe.path()), Lookup(cutoffs, [path_col], "inner")
    )
    in_last_epoch = recipe.draw(key_hash, col(epochs_col)) <= col(cutoff_col)
    num_epochs = col(epochs_col) + when(in_last_epoch, 1).otherwise(0)
    epoch_ids = when(
        (num_epochs > 0) & has_tokens, sequence(lit(0), (num_epochs - 1).cast("int"))
    )
    return docs_with_cutoffs.withColumn("epoch", explode(epoch_ids)).drop(
        path_col, epochs_col, cutoff_col
    )
