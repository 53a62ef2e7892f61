"""License detection with a positional index of rare words, using only DataFrame operations.

The index maps each notice's highest-IDF words to their positions in the notice. Each occurrence of
an indexed word in a text votes for a start offset. Where two votes agree, the passage is compared
with the notice and checked for its key phrases. Enough words are indexed per notice that any
sufficiently similar passage contains two, so IDF statistics affect performance but never results.

Each text is scanned within its own row. Only the document frequency counts require a shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tablecast.llm.license_notices import MENTIONS, NOTICES, Notice

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Score for a text that mentions a license but contains no notice.
MENTION_SCORE = 0.5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, words: array<string>, key_phrases: array<string>>>"
)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, place: int>>>"


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _words(text: str) -> Column:
    lowercased = translate(coalesce(text, lit("")), _CAPITALS, _CAPITALS.lower())
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it into the lambdas that reference it."""
    return explode(array(value))


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _slice_words(words: Column, start: Column, stop: Column) -> Column:
    start = greatest(start, lit(0))
    return F.slice(words, start + 1, greatest(stop - start, lit(0)))


def document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str], text: str = "text"
) -> Counter:
    """Count the documents containing each ``vocabulary`` word. Lower counts mean higher IDF."""
    vocab_words = F.filter(_words(text), lambda word: word.isin(*vocabulary))
    doc_words = docs.select(explode(array_distinct(vocab_words)).alias("word"))
    return Counter(dict(doc_words.groupBy("word").count().collect()))


def _build_index(
    templates: Sequence[list[str]], anchor_counts: Sequence[int], frequencies: Counter
) -> dict[str, list[dict]]:
    frequencies = frequencies + Counter(
        word for words in templates for word in set(words)
    )
    index = defaultdict(list)
    for template_id, (words, count) in enumerate(zip(templates, anchor_counts)):
        for offset, word in sorted(
            enumerate(words), key=lambda item: frequencies[item[1]]
        )[:count]:
            index[word].append({"template": template_id, "place": offset})
    return index


def _alignment_votes(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return sorted (template, start) votes for all indexed words in the text."""
    postings = _typed_literal(index, _POSTINGS_SCHEMA)

    def get_votes(position: Column) -> Column:
        return transform(
            postings[words[position]],
            lambda p: struct(
                p.template.alias("template"), (position - p.place).alias("start")
            ),
        )

    hits = F.filter(
        _indices(size(words)), lambda position: words[position].isin(*index)
    )
    return sort_array(flatten(transform(hits, get_votes)))


def _find_candidate_matches(votes: Column, drift: int) -> Column:
    """Return distinct votes with another vote for the same template within ``drift`` words."""

    def has_nearby_vote(vote: Column, i: Column) -> Column:
        neighbours = array(get(votes, i - 1), get(votes, i + 1))
        return exists(
            neighbours,
            lambda other: (other.template == vote.template)
            & (F.abs(other.start - vote.start) <= drift),
        )

    return array_distinct(F.filter(votes, has_nearby_vote))


def _score_match(words: Column, template: Column, start: Column, drift: int) -> Column:
    """Return the label and coverage of a candidate match.

    Coverage is the fraction of template words found within ``drift`` words of their expected
    position, or 0 if any key phrase is missing.
    """

    def is_aligned(word: Column, offset: Column) -> Column:
        expected = start + offset
        return array_contains(
            _slice_words(words, expected - drift, expected + drift + 1), word
        )

    length = size(template.words)
    passage = array_join(
        _slice_words(words, start - drift, start + length + drift), " "
    )
    padded = concat(lit(" "), passage, lit(" "))
    has_phrases = forall(template.key_phrases, lambda phrase: padded.contains(phrase))
    coverage = size(F.filter(template.words, is_aligned)) / length
    return struct(
        template.label.alias("label"),
        when(has_phrases, coverage).otherwise(0.0).alias("coverage"),
    )


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    mentions: Mapping[str, str] = MENTIONS,
    *,
    min_coverage: float = 0.8,
    drift: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect license mentions and notices in the full text of each document.

    Only A-Z are lowercased. Words are runs of digits, letters and non-ASCII characters.

    Returns one row per input row, with ``key`` and these columns:

    - ``n_words``: total word count.
    - ``n_base``: number of exact phrase matches for ``mentions``.
    - ``first_word``, ``last_word``: zero-based start offsets of the first and last mention, or null
      if there are none.
    - ``base_labels``: distinct mention labels, sorted and comma-separated.
    - ``labels``: ``base_labels`` plus the labels of matched ``notices``. A notice matches when all
      its key phrases are present and at least ``min_coverage`` of its words are within ``drift``
      words of their expected position.
    - ``score``: highest coverage of a matched notice, :data:`MENTION_SCORE` if there are only
      mentions, otherwise 0.

    Null text is treated as empty and gets empty labels. Duplicate rows and null keys are scanned
    normally, extra columns are ignored, and empty input gives empty output.
    """
    patterns = [
        *(Notice(label, phrase, (phrase,)) for phrase, label in mentions.items()),
        *notices,
    ]
    pattern_words = [_split_words(pattern.text) for pattern in patterns]
    anchor_counts = [1] * len(mentions)
    for words in pattern_words[len(mentions) :]:
        min_matches = math.ceil(round(min_coverage * len(words), 9))
        if min_matches < 2:
            raise ValueError(f"A match of {words} would rest on fewer than two words")
        anchor_counts.append(len(words) - min_matches + 2)
    vocabulary = sorted({word for words in pattern_words for word in words})
    index = _build_index(
        pattern_words, anchor_counts, document_frequencies(docs, vocabulary, text)
    )

    def build_template(pattern: Notice) -> dict:
        phrases = [
            f" {' '.join(_split_words(phrase))} " for phrase in pattern.key_phrases
        ]
        return {
            "label": pattern.label,
            "words": _split_words(pattern.text),
            "key_phrases": phrases,
        }

    templates = _typed_literal(list(map(build_template, patterns)), _TEMPLATES_SCHEMA)
    words, votes = col("words"), col("votes")

    def is_mention(vote: Column) -> Column:
        phrase = templates[vote.template].words
        is_exact_match = (
            _slice_words(words, vote.start, vote.start + size(phrase)) == phrase
        )
        return (vote.template < len(mentions)) & is_exact_match

    candidates = F.filter(
        _find_candidate_matches(votes, drift),
        lambda vote: vote.template >= len(mentions),
    )
    scored = transform(
        candidates,
        lambda vote: _score_match(words, templates[vote.template], vote.start, drift),
    )
    matches = (
        docs.select(
            col(key).alias("key"), _prevent_inlining(_words(text)).alias("words")
        )
        .withColumn("votes", _prevent_inlining(_alignment_votes(words, index)))
        .withColumn("named", F.filter(votes, is_mention))
        .withColumn(
            "carried", F.filter(scored, lambda match: match.coverage >= min_coverage)
        )
    )
    mention_labels = transform("named", lambda vote: templates[vote.template].label)
    mention_score = when(size("named") > 0, MENTION_SCORE).otherwise(0.0)
    return matches.select(
        col("key").alias(key),
        size(words).cast("long").alias("n_words"),
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        _join_labels(mention_labels).alias("base_labels"),
        _join_labels(concat(mention_labels, "carried.label")).alias("labels"),
        coalesce(array_max("carried.coverage"), mention_score).alias("score"),
    )
