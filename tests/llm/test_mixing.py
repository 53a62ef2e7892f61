from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from tablecast.llm.mixing import Level, Recipe, compute_leaf_budgets, mix, word_count
from tablecast.sources.literals import literal_table
from tests.llm.corpora import edge_case_rows, with_conflicting_columns
from tests.support import physical_plan, sorted_rows

LEVELS = (Level("domain", {"web": 3, "spam": 0}), Level("source", {("web", "b"): 2}))


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (101, {"a": 25, "b": 51, "c": 25}),
        (400, {"a": 50, "b": 250, "c": 100}),
        (1000, {"a": 50, "b": 500, "c": 450}),
        (9999, {"a": 50, "b": 500, "c": 2000}),
    ],
    ids=["by weight", "to the sibling", "to the ancestor", "all run dry"],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, total, expected
):
    token_counts = [
        (["web", "a"], 25),
        (["web", "b"], 250),
        ([None, "c"], 1000),
        (["spam", "d"], 99),
    ]
    leaves = literal_table(spark, token_counts, "path array<string>, tokens long")
    budgets = compute_leaf_budgets(leaves, Recipe(LEVELS, total, max_epochs=2))
    assert {path[-1]: budget for path, budget in budgets.collect()} == expected


def test_each_leaf_selects_shuffled_prefix_closest_to_token_budget(spark, as_if_large):
    source = when(col("id") % 10 == 0, "rare").otherwise("hot").alias("source")
    docs = spark.range(2000).select(col("id").alias("doc_id"), source)
    docs = docs.withColumn("n_tokens", col("doc_id") % 37 + 1)
    recipe = Recipe([Level("source")], total_tokens=20_000, seed=5)
    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    shuffled_rows = epochs_df.orderBy(
        "epoch", recipe.draw(xxhash64("doc_id"), col("epoch"))
    ).collect()
    expected, cumulative_tokens = [], Counter()
    for row in shuffled_rows:
        if cumulative_tokens[row.source] + row.n_tokens / 2 <= 10_000:
            expected.append(tuple(row))
        cumulative_tokens[row.source] += row.n_tokens

    mixed_df = mix(docs.repartition(5), recipe)
    assert sorted_rows(mixed_df) == sorted(expected)
    assert {(source, epoch) for _, source, _, epoch in expected} == {
        ("hot", 0),
        *[("rare", epoch) for epoch in range(3)],
    }
    assert not any(
        node in physical_plan(mixed_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert sorted_rows(mix(docs, replace(recipe, seed=6))) != sorted(expected)


def test_includes_edge_case_rows_unless_they_have_no_tokens(odd_docs):
    docs = with_conflicting_columns(odd_docs, "path", "_path", "draw", "epoch")
    recipe = Recipe([Level("lang"), Level("source")], total_tokens=10**9, max_epochs=2)
    mixed_rows = mix(docs.withColumn("n_tokens", word_count("text")), recipe).collect()
    nonblank_doc_ids = [
        doc_id for doc_id, text, *_ in edge_case_rows() if text and text.strip()
    ]
    expected = Counter(
        (doc_id, epoch) for doc_id in nonblank_doc_ids for epoch in (0, 1)
    )
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == expected
    assert {(row.path, row["_path"], row.draw) for row in mixed_rows} == {("mine",) * 3}


def test_empty_input_returns_empty_mixture(no_docs):
    assert mix(
        no_docs.withColumn("n_tokens", lit(1)), Recipe([Level("source")])
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Level("source", {"a": -1})
