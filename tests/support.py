"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tablecast.sources.schemas import SCHEMAS
from tablecast.statements import load_sql

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_jobs_concurrently(
    run_job: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Future]:
    """Run jobs concurrently and return completed futures so each can be checked in its own test."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def append_input_file(
    input_dir: Path, name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append ``rows`` to the input table ``name`` as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        rows = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / ".draft"
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(rows, temp_path)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def write_inputs(
    input_dir: Path, tables: Mapping[str, Iterable[Sequence] | pa.Table]
) -> str:
    """Write ``tables`` as Parquet under ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        append_input_file(input_dir, name, rows)
    return str(input_dir)


def read_input(input_dir: str, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{input_dir}/{name}.parquet")


def run_sql(query: str, input_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB has to be told not to rely on them.
            scan = f"read_parquet('{file_pattern}', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {path.stem} AS FROM {scan}")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(name: str, input_dir: str | Path) -> pa.Table:
    """Run the reference query ``name`` in DuckDB over the tables in ``input_dir``."""
    return run_sql(load_sql(name), input_dir)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return tuple(_sort_key(item) for item in value)
    return (value is None, round(value, 6) if isinstance(value, float) else value)


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=_sort_key
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence] | pa.Table) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for floats.

    If ``expected`` is an Arrow table, also compare column names and types.
    """
    found = df.toArrow()
    if isinstance(expected, pa.Table):
        assert found.column_names == expected.column_names
        assert [t.id for t in found.schema.types] == [
            t.id for t in expected.schema.types
        ]
        expected = sorted_rows(expected)
    expected = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(sorted_rows(found), expected):
        assert _values_match(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(expected)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas for checks computed independently of Spark."""
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = to_pandas(
        df.select(spark_partition_id().alias("task"))
    ).value_counts()
    return partition_sizes.max() / partition_sizes.sum()


def rms(errors) -> float:
    """Compute the root mean square of ``errors``."""
    return float(np.sqrt(np.mean(np.square(errors))))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the ranks of the positive rows."""
    positives = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def record_calls(
    monkeypatch, target, name: str, crash_when=lambda *args, **kwargs: False
) -> list:
    """Patch a method and return a list that records its successful calls.

    Calls for which ``crash_when`` returns true raise ``SimulatedCrash`` before the method runs.
    """
    original, calls = getattr(target, name), []

    def wrapper(self, *args, **kwargs):
        if crash_when(self, *args, **kwargs):
            raise SimulatedCrash
        result = original(self, *args, **kwargs)
        calls.append((args, kwargs))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls
