"""Test the corpus jobs and pipeline on generated data, edge-case rows and empty tables."""

from __future__ import annotations

import math
import random
import zlib
from base64 import b64encode
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tablecast.llm import jobs
from tablecast.llm.neighbours import NeighbourSearch
from tablecast.llm.quality_rules import apply_quality_rules
from tablecast.llm.simhash import fingerprint
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, run_reference_sql, to_pandas, read_input


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def documents(folder):
    return read_input(folder, "documents").to_pandas().sort_values("doc_id")


def reference_fold_ids(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_predicts_language_of_held_out_documents(spark, folder, documents):
    result = to_pandas(jobs.language_predictions(spark, folder)).merge(documents)
    assert (result.held_out == (reference_fold_ids(result.doc_id, 5) == 0)).all()
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_predicts_quality_of_held_out_documents(spark, folder):
    result = to_pandas(jobs.quality_scores(spark, folder)).merge(
        read_input(folder, "labels").to_pandas()
    )
    assert (result.held_out == (reference_fold_ids(result.doc_id, 4) == 2)).all()
    pass_rates = result[result.held_out].groupby("quality").predicted.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.97


def test_perplexity_filter_agrees_with_unseen_labels(spark, folder):
    result = to_pandas(jobs.perplexity_verdicts(spark, folder)).merge(
        read_input(folder, "labels").to_pandas()
    )
    pass_rates = result[~result.base_failed].groupby("quality").kept.mean()
    # Some documents labelled good contain a passage in another language and are also filtered out.
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.95


def test_perplexity_filter_is_robust_to_heavily_duplicated_text(
    spark, folder, documents
):
    labels = read_input(folder, "labels").to_pandas()
    english_docs = documents.query("lang == 'en'")
    good_texts = english_docs.merge(labels).query("quality == 1").text
    duplicate_text = next(text for text in good_texts if len(text.split()) >= 300)
    duplicates_df = spark.range(-(len(english_docs) // 2), 0).select(
        "id", lit(duplicate_text), lit("en")
    )
    docs = jobs.read_table(spark, folder, "documents").where("lang = 'en'")
    result = to_pandas(
        apply_quality_rules(docs.select("doc_id", "text", "lang").union(duplicates_df))
    )
    assert len(result) == len(english_docs) * 3 // 2
    pass_rates = (
        result[~result.base_failed].merge(labels).groupby("quality").kept.mean()
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.95


def test_neighbour_search_meets_recall_target(spark, folder):
    vectors = jobs.read_table(spark, folder, "embeddings")
    queries = vectors.where("vec_id % 50 = 0")
    assert NeighbourSearch(vectors).recall(queries, 5) >= 0.9
    assert jobs.nearest_embeddings(spark, folder).count() == 5 * queries.count()


def test_fingerprints_are_hex_encoded(spark, folder, documents):
    result = to_pandas(jobs.near_duplicate_groups(spark, folder)).merge(documents)
    assert result.fingerprint.tolist() == [
        f"{fingerprint(text.encode()) % 2**64:016x}" for text in result.text
    ]
    assert (result.groupby("text").component_id.nunique() == 1).all()


def test_archived_pages_match_reference_sql(spark, folder):
    expected = run_reference_sql("archived_pages", folder)
    assert_rows_equal(
        jobs.archived_pages(spark, folder).select(*expected.column_names), expected
    )


def test_stored_token_checksums_match_reference_tokenizer(spark, data_dir):
    expected, offset = [], 0
    for row in read_input(data_dir, "documents").sort_by("doc_id").to_pylist():
        token_ids = [*reference_token_ids("word_bpe_49k.json", row["text"]), 1]
        expected.append((row["doc_id"], offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(jobs.stored_tokens(spark, data_dir), expected)


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, folder, documents):
    chunks = to_pandas(corpus_pipeline.run(spark, folder))
    packed_docs = documents[documents.doc_id.isin(chunks.doc_id)]
    assert packed_docs.text.is_unique and len(packed_docs) > 0.6 * len(documents)
    assert (
        packed_docs.merge(read_input(folder, "labels").to_pandas()).quality.mean()
        > 0.98
    )
    assert chunks.sequence_id.nunique() <= 1.01 * math.ceil(chunks.length.sum() / 2048)
    for chunk in chunks.merge(packed_docs).itertuples():
        token_ids = [*reference_token_ids("byte_bpe_50k.json", chunk.text), 0]
        assert chunk.ids_crc32 == checksum(
            token_ids[chunk.start : chunk.start + chunk.length]
        )


def test_drops_latin_script_text_in_unknown_languages(spark, folder, documents):
    # Synthetic samples: random letters, base64, and passages in Finnish, Indonesian and Polish.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(2000)
    ]
    texts = [
        *(" ".join(words[n::10]) for n in range(10)),
        *(b64encode(rng.randbytes(600)).decode() for _ in range(10)),
        "Aamulla kävelimme järven rantaan ja katselimme, kuinka sumu nousi hitaasti veden yltä.",
        "Pagi itu kami berjalan ke tepi danau dan melihat kabut yang perlahan naik dari air.",
        "Rano poszliśmy nad jezioro i patrzyliśmy, jak mgła powoli unosi się nad wodą.",
    ]
    docs = jobs.read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    rows = [(-n, text, None, "src0") for n, text in enumerate(texts, start=1)]
    input_df = docs.union(literal_table(spark, rows, DOCUMENT_SCHEMA))
    result = to_pandas(corpus_pipeline.keep_known_languages(spark, input_df, folder))
    assert (result.doc_id < 0).sum() == 0
    assert sorted(result.doc_id) == documents.doc_id.tolist()


def test_all_stages_handle_edge_cases_and_empty_input(spark, no_docs, tmp_path):
    # Add deliberately corrupted text and a writing system absent from the labelled rows.
    corrupted_rows = [
        (n, generate_text(n).replace(" ", "%%% "), "aa", "src1") for n in range(40, 50)
    ]
    rows = [
        *edge_case_rows(),
        *corrupted_rows,
        (50, "съешь же ещё этих булок", None, "src1"),
    ]
    labels = [(n, int(n < 40)) for n in [*range(30), *range(40, 46)]]
    literal_table(
        spark, [*labels, (46, None)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    conflicting_cols = [
        "score",
        "held_out",
        "predicted",
        "original",
        "domain",
        "epoch",
        "n_tokens",
    ]
    docs = with_conflicting_columns(
        literal_table(spark, rows, DOCUMENT_SCHEMA), *conflicting_cols
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, str(tmp_path)).isEmpty()
        result = materialize(stage(spark, docs, str(tmp_path)))
        dropped_ids[name] = {row[0] for row in rows} - {
            row.doc_id for row in result.collect()
        }
        if name != "best_fit_packing":
            assert result.dtypes == docs.dtypes
            assert_rows_equal(
                result.select(*conflicting_cols).distinct(),
                [("mine",) * len(conflicting_cols)],
            )
    assert dropped_ids["language_id"] - {27} == {20, 21, 22, 23, 50}
    assert (
        set(range(40, 50))
        <= dropped_ids["quality_classifier"]
        <= set(range(20, 51)) | {-(2**63)}
    )
    assert dropped_ids["simhash_near_dedup"] == {21, 22, 26, None}
    assert {20, 21, 22} <= dropped_ids["source_mixing"]
    assert not dropped_ids["best_fit_packing"]
