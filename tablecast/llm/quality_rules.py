"""Text quality rules: length and repetition heuristics, plus per-language perplexity bands.

Perplexity far above a language's typical range indicates noise, markup or another language, while
perplexity far below it indicates boilerplate. Perplexity is normalized per word rather than per
byte: a model learns the markup in its training corpus, so markup looks as likely as prose per byte,
but it still adds to the total loss without adding any words.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import punctuation

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from tablecast.llm.arrays import hash_longs
from tablecast.llm.kneser_ney import (
    MAX_BROADCAST_ENTRIES,
    KneserNeyModel,
    in_upper_half,
)
from tablecast.llm.texts import hash_word_ngrams, hash_words, with_text_metrics
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.scratch import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LENGTH_COLUMNS = ["n_bytes", "n_lexical_words"]
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# Histogram bins per unit of log perplexity. Quartiles are exact at this resolution.
GRID_RESOLUTION = 1000
# Prevents a zero-width band when a language's texts are nearly identical.
MIN_SPREAD = 0.02
# Prevents perplexity from overflowing for texts with a few very long words.
MAX_LOG_PERPLEXITY = 100.0

_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATIONS = bytes(range(0x80, 0xC0))
# Removing whitespace and UTF-8 continuation bytes leaves one byte per word character.
_NOT_WORD_CHARACTERS = _WHITE_SPACE + _CONTINUATIONS
_NOT_LEXICAL = punctuation.encode() + _CONTINUATIONS
# Maps whitespace to a space, the lead byte of a kana or ideograph to "i", and other bytes to "w".
_CHARACTER_KINDS = b"".join(
    b" " if byte in _WHITE_SPACE else b"i" if 0xE3 <= byte <= 0xE9 else b"w"
    for byte in range(256)
)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_lexical_words(text: bytes) -> int:
    char_classes = b" " + text.translate(_CHARACTER_KINDS, _NOT_LEXICAL)
    return char_classes.count(b" w") + char_classes.count(b"i")


def _count(texts: list[bytes]) -> list:
    doc_indices, word_hashes = hash_words(texts)
    starts, ngram_hashes = hash_word_ngrams(doc_indices, word_hashes, REPEAT_WINDOW)
    ngram_hashes ^= hash_longs(doc_indices[starts])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    in_repeated_ngram = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True
    return [
        np.bincount(doc_indices, minlength=len(texts)),
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        np.bincount(doc_indices[in_repeated_ngram], minlength=len(texts)),
        [len(text) for text in texts],
        [_count_lexical_words(text) for text in texts],
    ]


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace :data:`COUNT_COLUMNS` and :data:`LENGTH_COLUMNS` (0 for null or empty text).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts :data:`SYMBOLS`, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any trigram that occurs more than once in the text.
    ``n_lexical_words`` excludes words made only of ASCII punctuation, and counts each kana or
    ideograph as a word, since those are written without spaces.
    """
    return with_text_metrics(
        docs,
        text,
        _count,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS + LENGTH_COLUMNS),
    )


def _per_word_perplexity(byte_perplexity_col: str) -> Column:
    """Convert per-byte to per-word perplexity, counting end-of-text as one byte and one word."""
    bytes_per_word = (col("n_bytes") + 1) / (col("n_lexical_words") + 1)
    return exp(
        least(log(byte_perplexity_col) * bytes_per_word, lit(MAX_LOG_PERPLEXITY))
    )


def perplexity_bands(
    scored: DataFrame,
    lower_iqr_factor: float = 3.0,
    upper_iqr_factor: float = 3.0,
    *,
    by: Sequence[str] = ("lang",),
) -> DataFrame:
    """Compute ``min_perplexity`` and ``max_perplexity`` bounds per ``by`` group, using all rows.

    The bounds on log ``perplexity`` are Q1 - ``lower_iqr_factor`` * IQR and
    Q3 + ``upper_iqr_factor`` * IQR. Unlike fixed percentiles, these Tukey fences reject nothing
    from a clean corpus.
    """
    log_bin = F.round(log("perplexity") * GRID_RESOLUTION).alias("step")
    group_window = Window.partitionBy(*by)
    cdf = F.sum("count").over(group_window.orderBy("step")) / F.sum("count").over(
        group_window
    )
    histogram = scored.groupBy(*by, log_bin).count().withColumn("reached", cdf)
    q1, q3 = (
        F.min(when(col("reached") >= q, col("step"))) / GRID_RESOLUTION
        for q in (0.25, 0.75)
    )
    iqr = greatest(q3 - q1, lit(MIN_SPREAD))
    return histogram.groupBy(*by).agg(
        exp(q1 - lower_iqr_factor * iqr).alias("min_perplexity"),
        exp(q3 + upper_iqr_factor * iqr).alias("max_perplexity"),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: DataFrame | None = None,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Evaluate the rules on each row of ``docs``, which must have ``doc_id``, ``text`` and ``lang``.

    The result has ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed`` (too short or too repetitive),
    ``kept`` (passes the base rules and is within the band), ``lang``, ``perplexity`` (per lexical
    word) and the band's bounds. By default, models are trained on all of ``docs`` and score each
    text out-of-fold, and bands are computed from all distinct texts that pass the base rules. The
    two folds of a language are scored by different models, so each has its own band. Pass a model
    trained on a trusted corpus, or a table like the output of :func:`perplexity_bands`, to use
    those instead, with one band per language. Text is never shuffled, whether or not the model
    exceeds ``max_broadcast_entries``; see :meth:`KneserNeyModel.score`.

    Null and empty texts fail the base rules. A null language forms its own group, and a language
    without a band is checked against the base rules only. Band bounds are inclusive. Duplicate rows
    each get a result, other columns are ignored, and empty input produces empty output.
    """
    # Derive these up front so the text is unused after scoring and stays out of large-model joins.
    text_features = xxhash64("text").alias("digest"), in_upper_half().alias("half")
    docs = docs.select("doc_id", "text", "lang", *text_features)
    score_fn = model.score if model else KneserNeyModel.cross_score
    scored = score_fn(
        with_text_counts(docs), max_broadcast_entries=max_broadcast_entries
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    derived_cols = {
        "base_failed": base_failed,
        "perplexity": _per_word_perplexity("perplexity"),
    }
    metrics = materialize(
        scored.withColumns(derived_cols).drop("text", *LENGTH_COLUMNS)
    )
    # The two fold models can score very differently, so pooled quartiles would span the gap.
    by = ["lang", "half"] if model is None and bands is None else ["lang"]
    if bands is None:
        # Deduplicate first, or a heavily duplicated text would narrow the band around its score.
        by_digest = metrics.where("NOT base_failed").groupBy(*by, "digest")
        deduplicated = by_digest.agg(F.min("perplexity").alias("perplexity"))
        bands = materialize(perplexity_bands(deduplicated, by=by))

    bound_cols = ["min_perplexity", "max_perplexity"]
    join_key = xxhash64(*by).alias("label")
    with_bands = join_lookups(
        metrics.select("*", join_key),
        Lookup(bands.select(join_key, *bound_cols), ["label"]),
    )
    in_band = coalesce(col("perplexity").between(*map(col, bound_cols)), lit(True))
    passes_rules = (~col("base_failed") & in_band).alias("kept")
    return with_bands.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "lang",
        "perplexity",
        *bound_cols,
    )
