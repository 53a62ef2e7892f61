"""Read and write CSV files with a header row. Empty fields represent missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import FractionalType, StructType

from tablecast.functions.numbers import fixed_decimals
from tablecast.operators.columns import nans_to_null
from tablecast.sources.schemas import InputError

DEFAULT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Limit file size because CSV files are not splittable when read with ``multiLine``.
ROWS_PER_FILE = 500_000

# Common header aliases that differ from the schema's column name by more than case and underscores.
_HEADER_SYNONYMS = {"name": "fullname"}


def _normalize_header(header: list[str]) -> list[str]:
    normalized = [name.replace("_", "").lower() for name in header]
    return [_HEADER_SYNONYMS.get(name, name) for name in normalized]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory, passing ``options`` such as ``sep`` or ``multiLine`` to Spark.

    With a ``schema``, the header must match its columns in order (``PassengerId`` is accepted for
    ``passenger_id``) and malformed values fail the job. Without one, Spark infers the schema in
    an extra pass.
    """
    reader = spark.read.options(
        **{**DEFAULT_CSV_OPTIONS, "mode": "FAILFAST", **options}
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    header = reader.csv(path).columns
    if _normalize_header(header) != _normalize_header(schema.names):
        raise InputError(f"{path} has the header {header}, expected {schema.names}")
    file_schema = StructType()
    for name, field in zip(header, schema):
        file_schema.add(name, field.dataType)
    return reader.csv(path, schema=file_schema, enforceSchema=False).toDF(*schema.names)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    decimals: int | None = None,
    single_file: bool = False,
    separator: str = ",",
) -> None:
    """Write ``df`` to the new directory ``path``, in files of at most :data:`ROWS_PER_FILE` rows.

    ``decimals`` formats fractional columns to that many decimal places, rounding half to even.
    ``single_file`` repartitions to one partition and lifts the row limit; use it only when a
    downstream consumer needs one file and the result is small.
    """
    output_df = nans_to_null(df)
    if decimals is not None:
        fractional_cols = [
            f.name for f in df.schema if isinstance(f.dataType, FractionalType)
        ]
        output_df = output_df.withColumns(
            {c: fixed_decimals(col(c), decimals) for c in fractional_cols}
        )
    if single_file:
        output_df = output_df.repartition(1)
    writer = output_df.write.options(
        **DEFAULT_CSV_OPTIONS,
        timestampNTZFormat=_OUTPUT_TIMESTAMP_FORMAT,
        emptyValue="",
    )
    writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(
        path, sep=separator
    )
