"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``. Null text
is treated as empty, and every stage accepts an empty DataFrame.

Usage: ``python corpus_pipeline.py training_sequences --input DIR --output DIR``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, struct, when

from tablecast.cli import build_job_parser, run_job
from tablecast.llm import jobs
from tablecast.llm.simhash import drop_near_duplicates
from tablecast.sources.files import Folder
from tablecast.sources.literals import literal_table
from tablecast.sources.workspace import Workspace

__all__ = ["run", "stage_report", "training_sequences"]

# A text that only shares its alphabet with a known language already scores about 1/3.
MIN_LANGUAGE_SCORE = 0.4


def _with_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Copy each row into an ``original`` struct so operators cannot overwrite its columns."""
    return docs.select(*required_cols, struct("*").alias("original"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or an unknown language, and fill null ``lang`` with predictions.

    The model is trained on rows that have a ``lang``, so the result is empty if there are none.
    """
    predictions = jobs.with_languages(
        _with_original_row(docs, "doc_id", "text", "lang")
    )
    labelled_row = col("original").withField("lang", coalesce("lang", "lang_pred"))
    # Filter via explode: a separate filter would make Spark evaluate the prediction twice.
    accepted = when(col("score") >= MIN_LANGUAGE_SCORE, array(labelled_row))
    return predictions.select(explode(accepted).alias("original")).select("original.*")


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. With no labels, drop all rows."""
    labels = jobs.read_table(spark, sf_dir, "labels")
    scored = jobs.with_quality(_with_original_row(docs, "doc_id", "text"), labels)
    return scored.where("predicted = 1").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping a single row with the smallest ``doc_id`` per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping empty documents."""
    mixture_input = _with_original_row(docs, "doc_id", "text", "lang", "source")
    return jobs.build_mixture(mixture_input).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Repeated documents are packed once per copy."""
    return jobs.build_placements(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_high_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def _workspace(spark: SparkSession, sf_dir: str, output_dir: str | None) -> Workspace:
    """Create the stage output workspace. Outputs are reused only if inputs and config match."""
    if output_dir is None:
        return Workspace(spark)
    folder = Folder(spark, sf_dir)
    signatures = [
        folder.signature(f"{name}.parquet") for name in ("documents", "labels")
    ]
    config = MIN_LANGUAGE_SCORE, jobs.MIN_QUALITY_SCORE, jobs.DOMAINS, jobs.RECIPE
    stage_names = [name for name, _ in STAGES]
    return Workspace(
        spark, output_dir, (signatures, stage_names, config, jobs.SEQUENCE_LENGTH)
    )


def _tables(
    workspace: Workspace, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> list[DataFrame]:
    """Run the stages and return the input documents followed by each stage's persisted output."""
    spark = workspace.spark
    tables = [jobs.read_table(spark, sf_dir, "documents")]
    for name, stage in stages:
        tables.append(
            workspace.write_once(name, partial(stage, spark, tables[-1], sf_dir))
        )
    return tables


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the placement of each chunk.

    Each stage writes Parquet under its own name, which the next stage reads back. With an
    ``output_dir``, outputs are kept and an interrupted run resumes after its last completed stage.
    """
    return _tables(_workspace(spark, sf_dir, output_dir), sf_dir, STAGES)[-1]


def training_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sequences planned by ``run``, with their token IDs, to ``sequences``.

    Given the same ``output_dir``, both jobs share the outputs of all stages before packing.
    """
    workspace = _workspace(spark, sf_dir, output_dir)
    mixed_docs = _tables(workspace, sf_dir, STAGES[:-1])[-1]
    return workspace.write_once("sequences", partial(jobs.sequences_of, mixed_docs))


def stage_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report input and output row counts per stage, running any incomplete stages."""
    tables = _tables(_workspace(spark, sf_dir, output_dir), sf_dir, STAGES)
    counts = [table.count() for table in tables]
    rows = [(i + 1, name, *counts[i : i + 2]) for i, (name, _) in enumerate(STAGES)]
    return literal_table(
        spark, rows, "stage_no int, stage string, rows_in long, rows_out long"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    registry = sys.modules[__name__]
    parser = build_job_parser("corpus_pipeline", registry)
    args = parser.parse_args(argv)
    run_job(getattr(registry, args.job), args.input, args, parser.error)


if __name__ == "__main__":
    main()
