"""Save and load fitted models of bounded size, so later crawls can be scored with the same model.

A model is stored as a folder containing the Parquet table ``rows`` and its settings in
``model.json``. That file is written last, so its absence indicates an incomplete write.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import SparkSession

from tablecast.sources.files import Folder

METADATA_FILE = "model.json"


def write_model(
    spark: SparkSession, path: str, model_class: type, settings: dict, table: pa.Table
) -> None:
    """Write a model of type ``model_class`` to a new folder."""
    folder = Folder(spark, path)
    if folder.has(METADATA_FILE):
        raise FileExistsError(f"{path} holds a model already")
    spark.createDataFrame(table).write.parquet(f"{folder.path}/rows")
    folder.create_text(
        METADATA_FILE, json.dumps({"kind": model_class.__name__, "settings": settings})
    )


def read_model(
    spark: SparkSession, path: str, model_class: type
) -> tuple[dict, pa.Table]:
    """Read the settings and rows of a ``model_class`` model. Row order is not guaranteed."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text(METADATA_FILE))
    if metadata["kind"] != model_class.__name__:
        raise TypeError(
            f"{path} holds a {metadata['kind']}, not a {model_class.__name__}"
        )
    return metadata["settings"], spark.read.parquet(f"{folder.path}/rows").toArrow()
