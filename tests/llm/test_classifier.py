from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tablecast.llm.classifier import (
    FtrlSettings,
    TextClassifier,
    classify,
    fit_classifier,
)
from tablecast.llm.language import LanguageProfiles
from tablecast.sources.literals import literal_table
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_pandas

SETTINGS = FtrlSettings(feature_bits=14, examples_per_shard=100)
LABEL_SCHEMA = "doc_id long, good int"


def made_up_text(number):
    """Generate synthetic text. Every third is low quality: corrupted, or one unseen word repeated."""
    if number % 3:
        return generate_text(number)
    return (
        generate_text(number).replace(" ", "$$$ ")
        if number % 2
        else f"word{number} " * 60
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, map(made_up_text, range(400)))


@pytest.fixture(scope="module")
def labels(spark):
    return literal_table(spark, [(n, int(n % 3 > 0)) for n in range(300)], LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_classifier(docs, labels, "good", SETTINGS)


def test_ftrl_update_matches_published_algorithm():
    texts = [made_up_text(n).encode() for n in range(30)]
    labels = [int(n % 3 > 0) for n in range(30)]
    state = np.zeros((2, SETTINGS.width))
    SETTINGS.learn(state, texts, np.array(labels))

    z = defaultdict(float)
    n = defaultdict(float)
    cfg = SETTINGS
    for text, label in zip(texts, labels):
        x = dict(zip(*cfg.features([text])[1:])) | {cfg.width - 1: 1.0}
        inv_rates = {i: (cfg.beta + math.sqrt(n[i])) / cfg.alpha + cfg.l2 for i in x}
        w = {
            i: (abs(z[i]) > cfg.l1)
            * (math.copysign(cfg.l1, z[i]) - z[i])
            / inv_rates[i]
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / cfg.alpha * w[i]
            )
            n[i] += gradient**2
    assert state[0].tolist() == pytest.approx([z[i] for i in range(cfg.width)])


def test_classifies_held_out_documents_by_quality(docs, model):
    scored = to_pandas(classify(docs.where("doc_id >= 300"), model))
    assert ((scored.score >= 0.7) == (scored.doc_id % 3 > 0)).all()


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels = literal_table(
        spark, [(300, None), (301, 7), (None, 1), (9999, 0)], LABEL_SCHEMA
    )
    input_df = with_conflicting_columns(
        docs.union(docs), "label", "key", "good"
    ).repartition(5)
    refit_model = fit_classifier(
        input_df, labels.union(invalid_labels).union(labels), "good", SETTINGS
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_save_and_load_preserve_settings_and_weights(spark, model, tmp_path):
    model.save(spark, tmp_path)
    loaded = TextClassifier.load(spark, tmp_path)
    assert loaded.settings == SETTINGS
    assert np.array_equal(loaded.weights, model.weights)
    with pytest.raises(TypeError, match="holds a TextClassifier"):
        LanguageProfiles.load(spark, tmp_path)


def test_max_examples_limits_training_sample(docs, labels):
    single_example_model = fit_classifier(
        docs, labels, "good", replace(SETTINGS, max_examples=1, epochs=1)
    )
    assert 0 < np.count_nonzero(single_example_model.weights) <= 2 * 80 + 1


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    scored = classify(with_conflicting_columns(odd_docs, "score"), model).select(
        "doc_id", "score"
    )
    expected = [
        (n, float(model.probabilities([(text or "").encode()])[0]))
        for n, text, *_ in edge_case_rows()
    ]
    assert_rows_equal(scored, expected)
    assert dict(expected)[20] == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))


def test_all_scores_are_one_half_without_training_data(docs, no_docs, labels):
    untrained_model = fit_classifier(no_docs, labels, "good", SETTINGS)
    assert_rows_equal(
        classify(docs, untrained_model).select("score").distinct(), [(0.5,)]
    )
    assert classify(no_docs, untrained_model).isEmpty()
