from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import regex

from tablecast.llm import language, texts
from tablecast.llm.language import (
    LanguageProfiles,
    fit_profiles,
    identify_language,
    letter_grams,
)
from tablecast.sources.schemas import InputError
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_pandas

SIZE = 200


def count_ngram_ids(*input_texts):
    blocks = letter_grams([(text or "").encode() for text in input_texts])
    return Counter(np.concatenate([ngram_ids for _, ngram_ids in blocks]).tolist())


def ranks(counts, size):
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], g))[:size]
        )
    }


@pytest.fixture(scope="module")
def profiles(odd_docs):
    return fit_profiles(with_conflicting_columns(odd_docs, "label", "gram"), SIZE)


def test_ngram_id_counts_match_padded_word_substrings(monkeypatch):
    text = f"Été, ÉTÉ; été42x 世界 {generate_text(0)}"
    padded_words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    expected_counts = Counter(
        w[i : i + n]
        for w in padded_words
        for n in range(1, 6)
        for i in range(len(w) - n + 1)
    )
    del expected_counts[" "]
    ngram_counts = count_ngram_ids(text)
    assert sorted(ngram_counts.values()) == sorted(expected_counts.values())
    monkeypatch.setattr(texts, "BLOCK_BYTES", 7)
    assert count_ngram_ids(text) == ngram_counts


def test_selects_nearest_profile_by_out_of_place_distance(odd_docs, profiles):
    reference_profiles = {
        lang: ranks(
            count_ngram_ids(
                *[text for _, text, doc_lang, _ in edge_case_rows() if doc_lang == lang]
            ),
            SIZE,
        )
        for lang in ("aa", "bb")
    }

    def predict_language(text):
        if not (text_ranks := ranks(count_ngram_ids(text), 50)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(lang_ranks[g] - rank) if g in lang_ranks else SIZE
                    for g, rank in text_ranks.items()
                ),
                lang,
            )
            for lang, lang_ranks in reference_profiles.items()
        )
        return lang, 1 - distance / (SIZE * len(text_ranks))

    docs = with_conflicting_columns(odd_docs, "score", "_measures")
    result = identify_language(docs, profiles, text_profile_size=50)
    expected = [
        (doc_id, *predict_language(text), "mine")
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows_equal(
        result.select("doc_id", "lang_pred", "score", "_measures"), expected
    )
    assert [doc_id for doc_id, lang, *_ in expected if lang == "und"] == [
        20,
        21,
        22,
        23,
    ]


@pytest.mark.parametrize("lang", ["aa", "bb"])
def test_identifies_language_of_short_held_out_texts(spark, profiles, lang):
    docs = make_documents_df(
        spark, [generate_text(seed, 3, lang) for seed in range(100, 200)], "wrong"
    )
    assert (to_pandas(identify_language(docs, profiles)).lang_pred == lang).all()


def test_save_and_load_preserve_predictions(spark, odd_docs, profiles, tmp_path):
    profiles.save(spark, tmp_path)
    loaded = LanguageProfiles.load(spark, tmp_path)
    expected = identify_language(odd_docs, profiles).toArrow()
    assert_rows_equal(identify_language(odd_docs, loaded), expected)
    with pytest.raises(FileExistsError):
        profiles.save(spark, tmp_path)


def test_ties_resolve_to_first_language(profiles):
    langs, scores = profiles.nearest(["щщщ".encode()], 50)
    assert (langs.to_pylist(), scores.tolist()) == (["aa"], [0.0])


def test_language_is_undetermined_without_training_data(odd_docs, no_docs, profiles):
    result = identify_language(odd_docs, fit_profiles(no_docs))
    assert_rows_equal(result.select("lang_pred", "score").distinct(), [("und", 0.0)])
    assert identify_language(no_docs, profiles).isEmpty()


def test_rejects_profiles_exceeding_max_entries(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ENTRIES", SIZE)
    with pytest.raises(InputError, match="too many"):
        fit_profiles(odd_docs, SIZE)
