"""Streaming ingestion of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tablecast.operators.merging import MergeRule, add_up
from tablecast.sources import deliveries
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace
from tablecast.streaming.runner import Pace, append_stream

_FILE_KEY = ["feed", "file_name"]
_STATUSES = (deliveries.SKIPPED, deliveries.ACCEPTED, deliveries.REJECTED)


def _aggregate_file_stats(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy(*_FILE_KEY).agg(
        F.max("landed_at").alias("landed_at"),
        count("*").alias("line_count"),
        *[
            count_if(col("status") == status).alias(f"{status}_lines")
            for status in _STATUSES
        ],
    )


def _merge_file_stats(names: list[str]) -> dict[str, Column]:
    """Return aggregate expressions that merge a file's statistics across micro-batches."""
    return {**add_up(names), "landed_at": F.max("landed_at")}


def csv_landing_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Route incoming lines to one typed table per feed and track per-file statistics.

    Rejected lines go to ``landed_quarantine`` and accepted ones to ``landed_<feed>``. Returns the
    table ``landed_files``, which holds the skipped, accepted and rejected line counts for each
    file.
    """
    workspace = Workspace(spark, output_dir)
    file_stats = workspace.table(
        "landed_files", MergeRule(_FILE_KEY, _merge_file_stats)
    )
    quarantine = workspace.table("landed_quarantine")
    feeds = {feed: workspace.table(f"landed_{feed}") for feed in deliveries.FEEDS}

    def build_outputs(batch_df: DataFrame) -> dict:
        return {
            file_stats: _aggregate_file_stats(batch_df),
            quarantine: deliveries.rejected_lines(batch_df),
            **{
                table: deliveries.accepted_records(batch_df, feed)
                for feed, table in feeds.items()
            },
        }

    lines_df = InputTables(spark, input_dir).stream("csv_lines", pace.files_per_batch)
    append_stream(
        deliveries.check_lines(lines_df), build_outputs, workspace, "landed_files", pace
    )
    return file_stats.read()
