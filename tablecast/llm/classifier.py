"""Text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). In every epoch, each task trains on its own shard of
the examples, and the resulting optimizer states are averaged.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tablecast.llm.model_files import read_model, write_model
from tablecast.llm.texts import (
    blocks,
    hash_word_ngrams,
    hash_words,
    utf8,
    with_text_metrics,
)
from tablecast.sources.scratch import materialize

# Sentinel hash for any word that repeats the previous word.
_REPEAT_MARKER = 1
_ONLY_PUNCTUATION = bytes(
    byte if chr(byte) in punctuation else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction and training hyperparameters.

    ``max_examples`` caps the training set; larger inputs are sampled using ``seed``. ``alpha`` and
    ``beta`` control the learning rates, and ``l1`` and ``l2`` control regularization.
    """

    longest_gram: int = 2
    feature_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    max_examples: int = 50_000
    examples_per_shard: int = 4096
    seed: int = 0

    @property
    def width(self) -> int:
        """The number of weights. The last one is the intercept."""
        return 2**self.feature_bits + 1

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized n-gram counts in sparse COO format: rows, columns and values.

        Each run of punctuation is also hashed as a separate token, so it is recognized even when
        attached to words not seen in training.
        """
        row_ids, words = hash_words(texts)
        words[1:][
            (words[1:] == words[:-1]) & (row_ids[1:] == row_ids[:-1])
        ] = _REPEAT_MARKER
        feature_groups = [
            hash_words([text.translate(_ONLY_PUNCTUATION) for text in texts])
        ]
        for length in range(1, self.longest_gram + 1):
            starts, ngrams = hash_word_ngrams(row_ids, words, length)
            feature_groups.append((row_ids[starts], ngrams))
        row_ids, hashes = map(np.concatenate, zip(*feature_groups))
        column_mask = 2**self.feature_bits - 1
        flat_idx = row_ids << self.feature_bits | hashes.view(np.int64) & column_mask
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        rows = flat_idx >> self.feature_bits
        return (
            rows,
            flat_idx & column_mask,
            counts / np.sqrt(np.bincount(rows, counts**2.0))[rows],
        )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators ``z`` (linear) and ``n`` (squared gradient)."""
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, texts: list[bytes], labels: np.ndarray) -> None:
        """Update ``state`` (the ``z`` and ``n`` accumulators) in place, one example at a time."""
        z, n = state
        rows, columns, values = self.features(texts)
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        for label, start, stop in zip(labels, row_offsets, row_offsets[1:]):
            active = np.append(columns[start:stop], self.width - 1)
            inputs = np.append(values[start:stop], 1.0)
            n_old = n[active]
            weights = self.weights(z[active], n_old)
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            n[active] = n_new = n_old + gradient**2
            z[active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class TextClassifier:
    """Fitted model. The number of weights depends on the settings, not on the corpus size."""

    settings: FtrlSettings
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the settings and nonzero weights to a new directory."""
        nonzero_idx = np.flatnonzero(self.weights)
        rows = pa.table({"feature": nonzero_idx, "weight": self.weights[nonzero_idx]})
        write_model(spark, path, type(self), asdict(self.settings), rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a classifier written by :meth:`save`."""
        params, rows = read_model(spark, path, cls)
        settings = FtrlSettings(**params)
        weights = np.zeros(settings.width)
        weights[rows["feature"].to_numpy()] = rows["weight"].to_numpy()
        return cls(settings, weights)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows, columns, values = self.settings.features(texts)
        dot_products = np.bincount(rows, values * self.weights[columns], len(texts))
        return _sigmoid(dot_products + self.weights[-1])


def _run_epoch(
    examples: DataFrame,
    num_shards: int,
    state: np.ndarray,
    settings: FtrlSettings,
    epoch: int,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_state = broadcast_state.value.copy()
        labels = shard["label"].to_numpy()
        for texts in blocks(shard["text"]):
            settings.learn(local_state, texts, labels)
            labels = labels[len(texts) :]
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "state": [local_state.astype("<f4").tobytes()],
            }
        )

    shuffle_key = xxhash64(lit(settings.seed), lit(epoch), "key", "label", "text")
    sharded = examples.withColumn("turn", shuffle_key).withColumn(
        "shard", pmod("turn", lit(num_shards))
    )
    shard_states = sharded.groupBy("shard").applyInArrow(
        train_shard, "shard long, state binary"
    )
    # Safe to collect: there is one state per shard, and ``max_examples`` caps the shard count.
    results = sorted(shard_states.collect())
    broadcast_state.destroy()
    total = sum(
        (np.frombuffer(row.state, "<f4") for row in results), np.zeros(state.size)
    )
    return total.reshape(state.shape) / len(results)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    settings: FtrlSettings = FtrlSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> TextClassifier:
    """Fit a classifier that predicts the ``label`` column of ``labels`` from matching ``docs``.

    Labels other than 0 and 1, null keys and unmatched labels are ignored. Examples are deduplicated
    by key and label, keeping the first text in byte order. With no examples, all weights are 0.
    The model is independent of input row order and cluster size.
    """
    texts = docs.select(col(key).alias("key"), utf8(text).alias("text"))
    binary_labels = labels.where(col(label).isin(0, 1)).select(
        key, col(label).cast("int")
    )
    matched = (
        binary_labels.toDF("key", "label")
        .join(texts.select("key"), "key", "left_semi")
        .distinct()
    )
    shuffled = matched.orderBy(xxhash64(lit(settings.seed), "key"), "label")
    sample = broadcast(shuffled.limit(settings.max_examples))
    grouped = texts.join(sample, "key").groupBy("key", "label")
    examples = materialize(grouped.agg(F.min("text").alias("text")))

    num_shards = math.ceil(examples.count() / settings.examples_per_shard)
    state = np.zeros((2, settings.width))
    for epoch in range(settings.epochs if num_shards else 0):
        state = _run_epoch(examples, num_shards, state, settings, epoch)
    return TextClassifier(settings, settings.weights(*state))


def classify(
    docs: DataFrame, model: TextClassifier, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, without a shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty
    text is scored using only the intercept. Empty input produces an empty DataFrame.
    """
    return with_text_metrics(
        docs, text, lambda texts: [model.probabilities(texts)], "score double"
    )
