"""Load a job's input tables by name from a single directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablecast.sources.csv_files import DEFAULT_CSV_OPTIONS, read_csv
from tablecast.sources.files import Folder
from tablecast.sources.schemas import SCHEMAS, InputError

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class CsvFolder:
    """An input directory and its CSV dialect, accepted by every job in place of a plain path.

    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.
    """

    path: str
    separator: str = ","
    multi_line: bool = False


class InputTables:
    """Reads tables stored as ``<name>.parquet`` or ``<name>.csv``, each a file or a directory.

    ``inputs["passengers"]`` reads that table with its declared schema. ``csv_options`` are passed
    to Spark's CSV reader.
    """

    def __init__(
        self, spark: SparkSession, folder: str | CsvFolder, **csv_options: str | bool
    ):
        if isinstance(folder, CsvFolder):
            csv_options = {
                "sep": folder.separator,
                "multiLine": folder.multi_line,
                **csv_options,
            }
            folder = folder.path
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._csv_options = csv_options

    def _format(self, name: str) -> str:
        for file_format in FORMATS:
            if self._folder.has(f"{name}.{file_format}"):
                return file_format
        raise InputError(
            f"{self._folder.path} holds neither {name}.parquet nor {name}.csv"
        )

    def __getitem__(self, name: str) -> DataFrame:
        base_path = f"{self._folder.path}/{name}"
        if self._format(name) == "csv":
            return read_csv(
                self.spark, f"{base_path}.csv", SCHEMAS[name], **self._csv_options
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        file_format = self._format(name)
        reader = self.spark.readStream.format(file_format).schema(SCHEMAS[name])
        if file_format == "csv":
            reader = reader.options(
                **{**DEFAULT_CSV_OPTIONS, "mode": "FAILFAST", **self._csv_options}
            )
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self._folder.path}/{name}.{{{file_format}}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).load(pattern)

    def register_views(self, names: Iterable[str]) -> None:
        """Register each table as a temporary view of the same name."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def check_schema(self, name: str) -> None:
        """Raise :class:`InputError` if a declared column is missing or has the wrong type."""
        if self._format(name) == "parquet":
            df = self.spark.read.parquet(f"{self._folder.path}/{name}.parquet")
        else:
            df = self[name]
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'absent')}, expected {expected_type}"
            for field in SCHEMAS[name]
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise InputError(f"{name}: {'; '.join(mismatches)}")

    def signature(self, names: Iterable[str]) -> list[str]:
        """Fingerprint each table to detect changes and distinguish a resumed job from a new one."""
        return [
            self._folder.signature(f"{name}.{self._format(name)}") for name in names
        ]
