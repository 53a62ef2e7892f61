from __future__ import annotations

import re

import pytest

from tablecast.llm.license_notices import MENTIONS, NOTICES, Notice
from tablecast.llm.licenses import WORD_PATTERN, scan_licenses
from tablecast.sources.literals import literal_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan, sorted_rows


def reference_mentions(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    matches = [
        (start, label)
        for phrase, label in MENTIONS.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_mentions_match_brute_force_search(spark):
    edge_case_texts = [
        "MIT License",
        "cc cc-BY_cc\nby; the GNU general-public LICENSE, Apache\tLicense",
        "submit license, mit licenses, mit license, MİT license, license mit",
        "public license gnu general",
        "cc by " * 20_000,
    ]
    rows = [
        *edge_case_rows(),
        *[(100 + n, text, None, None) for n, text in enumerate(edge_case_texts)],
    ]
    docs = with_conflicting_columns(
        literal_table(spark, rows, DOCUMENT_SCHEMA), "words", "votes", "key", "score"
    )
    result = scan_licenses(docs)
    assert_rows_equal(
        result.drop("labels", "score"),
        [(n, *reference_mentions(text)) for n, text, *_ in rows],
    )
    plan = physical_plan(result.where("labels <> ''"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_detects_each_notice_without_false_positives(spark):
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(1, 9)}. {notice.text}. {generate_text(2, 9)}"
            for notice in NOTICES
        ],
    )
    result = sorted_rows(
        scan_licenses(docs).select("doc_id", "base_labels", "labels", "score")
    )
    for notice, (_, base_labels, labels, score) in zip(NOTICES, result, strict=True):
        assert (set(labels.split(",")), score) == (
            {notice.label, *base_labels.split(",")} - {""},
            1.0,
        )


def test_tolerates_small_edits_except_in_key_phrases(spark):
    (bsd_text,) = [notice.text for notice in NOTICES if notice.label == "bsd"]
    cases = {
        bsd_text.replace("and use", "and any further use"): ("bsd", 1.0),
        bsd_text.replace("Redistribution", "Sharing").replace("following ", ""): (
            "bsd",
            19 / 21,
        ),
        bsd_text.replace("are permitted", "are not permitted"): ("", 0.0),
        " ".join(reversed(bsd_text.split())): ("", 0.0),
        bsd_text.replace("modification,", f"modification {generate_text(0, 30)}"): (
            "",
            0.0,
        ),
        "an Apache License of some kind": ("apache", 0.5),
    }
    result = scan_licenses(make_documents_df(spark, cases)).select(
        "doc_id", "labels", "score"
    )
    assert_rows_equal(
        result, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_empty_input_returns_empty_result(no_docs):
    assert scan_licenses(no_docs).isEmpty()


def test_rejects_single_word_notice(no_docs):
    with pytest.raises(ValueError, match="fewer than two"):
        scan_licenses(no_docs, [Notice("x", "free", ())])
