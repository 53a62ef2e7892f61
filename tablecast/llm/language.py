"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile lists the most frequent character n-grams of a text or language in descending frequency.
The out-of-place distance sums the differences between each n-gram's rank in the text profile and
in the language profile, with a fixed penalty for n-grams missing from the language profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnotnull, row_number

from tablecast.llm.arrays import merge_key_counts, positions_in_runs, expand_spans
from tablecast.llm.model_files import read_model, write_model
from tablecast.llm.texts import count_ngrams, iter_windows, with_text_metrics
from tablecast.sources.schemas import InputError
from tablecast.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Limits the profile entries (16 bytes each) collected to the driver and sent to the executors.
MAX_PROFILE_ENTRIES = 5_000_000

# An n-gram id encodes the length above the hash bits, so shorter n-grams rank first on ties.
_HASH_BITS = 48
_ID_BITS = _HASH_BITS + 3
# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_SALTS = 32


def letter_grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram ids for each lowercased word, space-padded on both sides."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    joined = "".join([*padded, " " * MAX_NGRAM_LENGTH])
    for start, stop, text_ids in iter_windows(list(map(len, padded))):
        count = stop - start
        codepoints = np.frombuffer(
            joined[start : stop + MAX_NGRAM_LENGTH].encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(codepoints.view("<U1"))
        codepoints = np.where(is_letter, codepoints, ord(" ")).astype(np.uint64)
        state = np.zeros(count, np.uint64)
        in_word = is_letter[:count]
        for offset in range(MAX_NGRAM_LENGTH):
            state = (
                (state >> 29) ^ state ^ codepoints[offset : offset + count]
            ) * _MULTIPLIER
            if offset == 1:
                in_word = in_word | is_letter[1 : 1 + count]
            elif offset > 1:
                in_word = in_word & is_letter[offset - 1 : offset - 1 + count]
            positions = np.flatnonzero(in_word)
            hashes = (state[positions] >> (64 - _HASH_BITS)).view(np.int64)
            yield text_ids[positions], hashes | offset << _HASH_BITS


def _text_profiles(
    texts: list[bytes], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, id and rank of each text's ``size`` most frequent n-grams."""
    partial_counts = []
    for text_ids, grams in letter_grams(texts):
        if len(partial_counts) > MAX_NGRAM_LENGTH:
            partial_counts = [merge_key_counts(partial_counts)]
        partial_counts.append(
            np.unique(text_ids << _ID_BITS | grams, return_counts=True)
        )
    keys, counts = merge_key_counts(partial_counts)
    text_ids = keys >> _ID_BITS
    order = np.argsort((text_ids << _ID_BITS) - counts, kind="stable")
    ranks = positions_in_runs(text_ids)
    in_profile = ranks < size
    return (
        text_ids[in_profile],
        keys[order[in_profile]] & (2**_ID_BITS - 1),
        ranks[in_profile],
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles as parallel arrays of n-gram, language and rank, sorted by n-gram."""

    names: list[str]
    size: int
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the profiles to a new directory."""
        table = pa.table(
            {"gram": self.grams, "language": self.languages, "rank": self.ranks}
        )
        write_model(
            spark, path, type(self), {"names": self.names, "size": self.size}, table
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load profiles written by :meth:`save`."""
        settings, table = read_model(spark, path, cls)
        columns = [column.to_numpy() for column in table.sort_by("gram").columns]
        return cls(settings["names"], settings["size"], *columns)

    def nearest(self, texts: list[bytes], text_profile_size: int) -> list:
        """Return each text's nearest language and score (1 - distance / max possible distance)."""
        text_ids, grams, ranks = _text_profiles(
            texts, min(text_profile_size, self.size)
        )
        starts = np.searchsorted(self.grams, grams)
        match_counts = np.searchsorted(self.grams, grams, "right") - starts
        entries = expand_spans(starts, match_counts)
        match_scores = self.size - np.abs(
            self.ranks[entries] - np.repeat(ranks, match_counts)
        )

        width = len(self.names) + 1
        flat_indices = (
            np.repeat(text_ids, match_counts) * width + self.languages[entries]
        )
        similarity = np.bincount(
            flat_indices, match_scores, len(texts) * width
        ).reshape(-1, width)
        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        predictions = np.where(
            max_distance > 0, similarity.argmax(axis=1), len(self.names)
        )
        scores = similarity.max(axis=1) / np.maximum(max_distance, 1)
        return [pa.array([*self.names, UNDETERMINED]).take(predictions), scores]


def _most_frequent(
    counts: DataFrame, size: int, *partition_cols: Column | str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("count"), "gram")
    )
    return counts.withColumn("rank", rank).where(col("rank") <= size)


def fit_profiles(
    docs: DataFrame, size: int = 3000, *, text: str = "text", lang: str = "lang"
) -> LanguageProfiles:
    """Fit a profile of each language's ``size`` most frequent n-grams, using every text in full.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.where(isnotnull(lang))
    counts = count_ngrams(labelled, col(lang).cast("string"), text, letter_grams)
    # Salt the first top-k pass so that no single task has to rank all of a language's n-grams.
    candidates = _most_frequent(counts, size, "label", col("gram") % _NUM_SALTS)
    ranked = materialize(_most_frequent(candidates, size, "label").drop("count"))
    if ranked.count() > MAX_PROFILE_ENTRIES:
        raise InputError(
            f"{lang} has too many values for profiles of {size} n-grams each"
        )

    entries = ranked.toArrow().sort_by("gram")
    names, languages = np.unique(entries["label"].to_numpy(), return_inverse=True)
    grams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(list(names), size, grams, languages.astype(np.int32), ranks)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    text_profile_size: int = 300,
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (1 at zero distance, 0 at maximum distance).

    Each row is classified independently from its full text, without a shuffle, so duplicates get
    the same prediction and empty input gives empty output. Ties are broken alphabetically by
    language. Text that is null or has no letters gets :data:`UNDETERMINED` and a score of 0, as
    does every text if ``profiles`` is empty.
    """
    predict = partial(profiles.nearest, text_profile_size=text_profile_size)
    return with_text_metrics(docs, text, predict, "lang_pred string, score double")
