"""Test the pipeline with an output directory: restarts, the stage report and training sequences."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablecast.llm.tokens import ID_TYPE
from tablecast.sources.workspace import Workspace
from tests.support import SimulatedCrash, to_pandas, read_input


def test_training_sequences_contain_packed_chunks(spark, data_dir, tmp_path):
    corpus_pipeline.main(
        ["training_sequences", "--input", data_dir, "--output", str(tmp_path)]
    )
    sequences = (
        to_pandas(Workspace(spark, tmp_path).read("sequences"))
        .set_index("sequence_id")
        .ids
    )
    chunks = to_pandas(corpus_pipeline.run(spark, data_dir, tmp_path))
    bytes_per_id = ID_TYPE.itemsize
    assert sequences.map(len).sum() == bytes_per_id * chunks.length.sum() > 0
    for chunk in chunks.itertuples():
        chunk_bytes = sequences[chunk.sequence_id][bytes_per_id * chunk.offset :][
            : bytes_per_id * chunk.length
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32

    report = to_pandas(corpus_pipeline.stage_report(spark, data_dir, tmp_path))
    assert report.stage.tolist() == [name for name, _ in corpus_pipeline.STAGES]
    doc_count = len(read_input(data_dir, "documents"))
    assert [*report.rows_in, len(chunks)] == [doc_count, *report.rows_out]


def test_failed_run_resumes_unless_input_changed(
    spark, data_dir, tmp_path, monkeypatch
):
    stage_calls, failures = [], [SimulatedCrash()]

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.where("lang = 'en'")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        if failures:
            raise failures.pop()
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    documents = read_input(data_dir, "documents")
    labels = read_input(data_dir, "labels")
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    resumed_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    assert resumed_df.count() == documents["lang"].to_pylist().count("en")
    assert stage_calls == ["first", "second", "second"]

    pq.write_table(labels[1:], tmp_path / "labels.parquet")
    corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    assert stage_calls[3:] == ["first", "second"]
