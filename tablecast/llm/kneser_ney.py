"""Interpolated modified Kneser-Ney models (Chen and Goodman 1998), one per language.

The models operate on UTF-8 bytes, so they need no vocabulary and work for every script. Each n-gram
is packed into one integer, and its context and suffix are extracted with bitwise operations. There
are no hot keys, because a context has at most 255 continuations. All n-grams of all texts are
counted, without pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    md5,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tablecast.llm.arrays import hash_longs
from tablecast.llm.texts import (
    blocks,
    group_by_label,
    count_ngrams,
    unique_column_name,
    utf8,
    iter_windows,
)
from tablecast.operators.columns import union_all
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.scratch import materialize

MAX_ORDER = 7
# 12 bytes per entry, so 96 MB in total.
MAX_BROADCAST_ENTRIES = 8_000_000

# Start and end markers, using bytes that never occur in UTF-8. The start marker is never predicted.
_START, _END = b"\xff", b"\xfe"
_UNIFORM_PROBABILITY = 1 / 255
# Distinguishes the labels of a language's two cross-scoring folds. It is above all slot bits.
_HALF_BIT = 2**62


def in_upper_half(text: str = "text") -> Column:
    """Assign a cross-scoring fold by the sign of the text's hash, so duplicates share a fold."""
    return xxhash64(utf8(text)) > 0


def _mask(length: int) -> int:
    return 256**length - 1


def _extract_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and the n-grams ending at each byte, including the end marker."""
    padded = [_START * (order - 1) + text + _END for text in texts]
    buffer = b"".join([bytes(7), *padded])
    for start, stop, text_ids in iter_windows(list(map(len, padded))):
        byte_windows = np.ndarray(stop - start, ">i8", buffer, start, strides=(1,))
        is_target = np.frombuffer(buffer, np.uint8, stop - start, start + 7) != ord(
            _START
        )
        yield text_ids[is_target], (byte_windows & _mask(order))[is_target]


def _compute_ngram_counts(
    docs: DataFrame, label: Column, text: str, order: int
) -> DataFrame:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    return materialize(
        count_ngrams(docs, label, text, partial(_extract_ngrams, order=order))
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _entry_key(slot: Column, gram: Column) -> Column:
    """Hash the label, slot and n-gram into a lookup key.

    For n-grams of length n, slot 2n stores discounted probabilities and slot 2n + 1 stores backoff
    weights. Slot 0 stores fully interpolated probabilities.
    """
    tagged = shiftleft(slot.cast("long"), 56).bitwiseOR(gram)
    return xxhash64(tagged.bitwiseXOR(col("label")))


@dataclass(frozen=True)
class HashArrays:
    """In-memory model stored as sorted 64-bit hash keys and their weights."""

    keys: np.ndarray
    weights: np.ndarray

    def find(
        self, label: int, slot: int, grams: np.ndarray, default: float
    ) -> np.ndarray:
        """Look up one language's n-gram weights in ``slot``, using ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(len(grams), default)
        queries = hash_longs((grams | slot << 56) ^ label).view(np.int64)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(queries)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(self.keys, queries[order]).clip(
            max=len(self.keys) - 1
        )
        return np.where(self.keys[indices] == queries, self.weights[indices], default)

    def probabilities(self, label: int, grams: np.ndarray, length: int) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context."""
        if length == 0:
            return np.full(len(grams), _UNIFORM_PROBABILITY)
        distinct, inverse = _dictionary_encode(grams & _mask(length))
        discounted = self.find(label, 2 * length, distinct, 0.0)
        backoff = self.find(label, 2 * length + 1, distinct >> 8, 1.0)
        return (discounted + backoff * self.probabilities(label, distinct, length - 1))[
            inverse
        ]


def _collect_arrays(entries: DataFrame) -> HashArrays:
    keys, weights = (column.to_numpy() for column in entries.toArrow())
    order = np.argsort(keys)
    return HashArrays(keys[order], weights[order])


def _most_frequent_ngrams(grams: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, using a log-scale histogram."""
    bucket = floor(8 * log("count"))
    min_bucket, total_rows = None, 0
    for value, n_rows in sorted(
        grams.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (total_rows := total_rows + n_rows) <= limit:
            min_bucket = value
    return grams.where(bucket >= lit(min_bucket))


def _partial_sums(
    frequent: HashArrays,
    label: int,
    rows: pa.RecordBatch,
    text_ids: np.ndarray,
    grams: np.ndarray,
) -> pa.RecordBatch:
    """Append each text's n-gram count, frequent n-gram log-probability sum and rare n-grams."""
    distinct, inverse = _dictionary_encode(grams)
    log_probs = np.log(frequent.find(label, 0, distinct, np.nan), dtype=float)[inverse]
    is_rare = np.isnan(log_probs)
    offsets = np.searchsorted(text_ids[is_rare], np.arange(len(rows) + 1)).astype(
        np.int32
    )
    log_sums = np.bincount(text_ids, np.where(is_rare, 0, log_probs), len(rows)).astype(
        float
    )
    return (
        rows.append_column(
            "count", pa.array(np.bincount(text_ids, minlength=len(rows)))
        )
        .append_column("log_sum", pa.array(log_sums))
        .append_column("rare", pa.ListArray.from_arrays(offsets, grams[is_rare]))
    )


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return counts for all orders, with continuation counts for the lower orders.

    An n-gram's continuation count is the number of distinct bytes that precede it.
    """
    levels = [counts.withColumn("length", lit(order))]
    for length in range(order - 1, 0, -1):
        suffixes = levels[-1].withColumn("gram", col("gram").bitwiseAND(_mask(length)))
        is_text_start = shiftright("gram", 8 * (length - 1)) == ord(_START)
        count = F.sum(when(is_text_start, col("count")).otherwise(1)).alias("count")
        levels.append(
            suffixes.groupBy("label", "gram").agg(count, lit(length).alias("length"))
        )
    return union_all(levels)


def _estimate_discounts(grams: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 1, 2 and 3+, falling back to 0.5, 1 and 1.5 if invalid."""
    count_freqs = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    discounts = []
    for k in (1, 2, 3):
        estimate = k - (k + 1) * ratio * try_divide(count_freqs[k + 1], count_freqs[k])
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    return grams.groupBy("label", "length").agg(array(*discounts).alias("discounts"))


def _build_model_entries(grams: DataFrame) -> DataFrame:
    discounted = join_lookups(
        grams, Lookup(materialize(_estimate_discounts(grams)), ["label", "length"])
    )
    gram = col("gram")
    count = col("count")
    context = col("context")
    discount = element_at("discounts", least(count, lit(3)).cast("int"))
    context_window = Window.partitionBy("label", "length", context)
    total = F.sum(count).over(context_window)
    weighted = discounted.withColumn("context", shiftright(gram, 8)).withColumns(
        {
            "share": (count - discount) / total,
            "back_off": F.sum(discount).over(context_window) / total,
            "leads": gram == F.min(gram).over(context_window),
        }
    )

    def build_entry(slot: Column, value: Column, weight: str) -> Column:
        return struct(
            _entry_key(slot, value).alias("key"),
            col(weight).cast("float").alias("weight"),
        )

    gram_entry = build_entry(2 * col("length"), gram, "share")
    context_entry = build_entry(2 * col("length") + 1, context, "back_off")
    entries = when(col("leads"), array(gram_entry, context_entry)).otherwise(
        array(gram_entry)
    )
    return weighted.select(inline(entries))


@dataclass(frozen=True)
class KneserNeyModel:
    """Per-language Kneser-Ney model. To save it, write out ``entries`` (``key``, ``weight``)."""

    entries: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 5, *, text: str = "text", lang: str = "lang"
    ) -> KneserNeyModel:
        """Fit on all texts, including duplicates. Null is treated as a separate language."""
        return cls._from_counts(
            _compute_ngram_counts(docs, xxhash64(lang), text, order), order
        )

    @classmethod
    def _from_counts(cls, counts: DataFrame, order: int) -> KneserNeyModel:
        grams = materialize(_adjusted_counts(counts, order))
        return cls(
            materialize(_build_model_entries(grams).sortWithinPartitions("key")), order
        )

    @classmethod
    def cross_score(
        cls,
        docs: DataFrame,
        order: int = 5,
        *,
        text: str = "text",
        lang: str = "lang",
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Split each language into two folds and :meth:`score` each with the other fold's model.

        A model memorizes its training texts, especially noisy ones. Folds are assigned by the sign
        of the text's hash, so duplicates share a fold. The corpus is counted only once: the n-grams
        that train one fold's model are also the ones scored by the other model.

        Only compare perplexities within a fold (see :func:`in_upper_half`): a heavily duplicated
        text skews its fold's model, which raises all scores in the other fold.
        """
        fold_bit = when(in_upper_half(text), _HALF_BIT).otherwise(0)
        train_label = xxhash64(lang).bitwiseXOR(fold_bit)
        counts = _compute_ngram_counts(docs, train_label, text, order)
        model = cls._from_counts(counts, order)
        score_label = train_label.bitwiseXOR(_HALF_BIT)
        if model.entries.count() <= max_broadcast_entries:
            return model._score_in_tasks(docs, text, score_label)
        query_counts = counts.withColumn("label", col("label").bitwiseXOR(_HALF_BIT))
        return model._score_by_joins(
            docs, text, score_label, query_counts, max_broadcast_entries
        )

    def hash_arrays(self) -> HashArrays:
        """Collect the whole model to the driver. The caller must ensure it fits in memory."""
        return _collect_arrays(self.entries)

    def score(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        lang: str = "lang",
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Add or replace ``perplexity``, per byte of the full text, using the row's language model.

        A model with at most ``max_broadcast_entries`` entries is broadcast. For a larger model, the
        probabilities of the most frequent n-grams are broadcast, up to that limit, and only the
        remaining n-grams are joined; the result is the same. Null text is scored as an empty
        string, using the probability of an immediate end marker. An unknown language scores 255.
        """
        label = xxhash64(lang)
        if self.entries.count() <= max_broadcast_entries:
            return self._score_in_tasks(docs, text, label)
        query_counts = _compute_ngram_counts(docs, label, text, self.order)
        return self._score_by_joins(
            docs, text, label, query_counts, max_broadcast_entries
        )

    def _score_in_tasks(self, docs: DataFrame, text: str, label: Column) -> DataFrame:
        broadcast = docs.sparkSession.sparkContext.broadcast(vars(self.hash_arrays()))
        order = self.order

        def score_block(label: int, texts: list[bytes]) -> np.ndarray:
            arrays = HashArrays(**broadcast.value)
            log_sums = np.zeros(len(texts))
            for text_ids, grams in _extract_ngrams(texts, order):
                log_probs = np.log(arrays.probabilities(label, grams, order))
                log_sums += np.bincount(text_ids, log_probs, len(texts))
            return np.exp(-log_sums / [len(text) + 1 for text in texts])

        def score_batch(labels: pa.Array, texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for value, indices in group_by_label(labels):
                parts = [
                    score_block(value.as_py(), block)
                    for block in blocks(texts.take(indices))
                ]
                scores[indices] = np.concatenate(parts)
            return pa.array(scores)

        perplexity = arrow_udf(score_batch, "double")(label, utf8(text))
        return docs.withColumn("perplexity", perplexity)

    def _score_by_joins(
        self,
        docs: DataFrame,
        text: str,
        label: Column,
        query_counts: DataFrame,
        limit: int,
    ) -> DataFrame:
        """Score ``docs`` by broadcasting frequent n-grams and joining the rest.

        ``query_counts`` contains the n-gram counts of ``docs`` for each ``label``.
        """
        order = self.order
        gram_probs = materialize(self._probabilities(query_counts, order))
        entry_cols = _entry_key(lit(0), col("gram")), col("probability").cast("float")
        frequent = _most_frequent_ngrams(gram_probs, limit).select(*entry_cols)
        broadcast = docs.sparkSession.sparkContext.broadcast(
            vars(_collect_arrays(frequent))
        )

        def sum_log_probs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays = HashArrays(**broadcast.value)
            for batch in batches:
                for value, indices in group_by_label(batch["label"]):
                    rows = batch.take(indices)
                    for block in blocks(rows["text"]):
                        block_rows = rows[: len(block)].drop_columns("text")
                        rows = rows[len(block) :]
                        for text_ids, grams in _extract_ngrams(block, order):
                            yield _partial_sums(
                                arrays, value.as_py(), block_rows, text_ids, grams
                            )

        join_key = unique_column_name(docs, "_content")
        keyed = docs.withColumn(join_key, unhex(concat(F.hex(label), md5(utf8(text)))))
        texts = keyed.select(join_key, label.alias("label"), utf8(text).alias("text"))
        schema = f"{join_key} binary, label long, count long, log_sum double, rare array<long>"
        partial_sums = materialize(texts.mapInArrow(sum_log_probs, schema))
        rare_grams = partial_sums.select(
            join_key, "label", explode("rare").alias("gram")
        )
        joined = join_lookups(
            rare_grams, Lookup(gram_probs.drop("count"), ["label", "gram"])
        )
        terms = union_all(
            [partial_sums, joined.withColumn("log_sum", log("probability"))]
        )
        perplexity = exp(-F.sum("log_sum") / F.sum("count")).alias("perplexity")
        scores = materialize(terms.groupBy(join_key).agg(perplexity))
        return join_lookups(keyed.drop("perplexity"), Lookup(scores, [join_key])).drop(
            join_key
        )

    def _probabilities(self, grams: DataFrame, length: int) -> DataFrame:
        """Add ``probability`` to distinct n-grams, computing each shared suffix only once.

        At most 256 n-grams have the same suffix or context, so none of these joins has a hot key.
        """
        if length == 0:
            return grams.withColumn("probability", lit(_UNIFORM_PROBABILITY))
        gram = col("gram")
        joined = grams.withColumn("suffix", gram.bitwiseAND(_mask(length - 1)))
        suffixes = materialize(joined.selectExpr("label", "suffix AS gram").distinct())
        lower_order = self._probabilities(suffixes, length - 1).toDF(
            "label", "suffix", "shorter"
        )
        joined = joined.join(lower_order, ["label", "suffix"])
        keys = {
            "share": _entry_key(lit(2 * length), gram),
            "back_off": _entry_key(lit(2 * length + 1), shiftright(gram, 8)),
        }
        for name, key in keys.items():
            weights = self.entries.select("key", col("weight").alias(name))
            joined = joined.withColumn("key", key).join(weights, "key", "left")
        probability = zeroifnull("share") + coalesce("back_off", lit(1.0)) * col(
            "shorter"
        )
        return joined.select(*grams.columns, probability.alias("probability"))
