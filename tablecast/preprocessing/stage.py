"""Base classes for defining Spark ML estimators and persistable transformers as dataclasses."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablecast.sources.files import Folder

_METADATA_FILE = "part-00000"


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator configured by its dataclass fields. Subclasses implement ``_fit``."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class Stage(Model, MLReadable, MLWritable):
    """A transformer that keeps all state in dataclass fields. Subclasses implement ``_transform``.

    Each field holds a JSON-serializable value or, for state that grows with the data, a DataFrame.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        """Return an ``MLWriter`` that saves this transformer's fields."""
        return _TransformerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return an ``MLReader`` that loads a saved instance of this class."""
        return _TransformerReader(cls)


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class _TransformerWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        values, schemas = {}, {}
        for field in fields(self._stage):
            value = getattr(self._stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                schemas[field.name] = value.schema.jsonValue()
            else:
                values[field.name] = value
        metadata = {
            "class": _qualified_class_name(type(self._stage)),
            "values": values,
            "tables": schemas,
        }
        folder = Folder(self.sparkSession, f"{path}/metadata")
        folder.create_text(_METADATA_FILE, json.dumps(metadata))


class _TransformerReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = json.loads(
            Folder(spark, f"{path}/metadata").read_text(_METADATA_FILE)
        )
        if metadata["class"] != _qualified_class_name(self._kind):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self._kind.__name__}"
            )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["tables"].items()
        }
        return self._kind(**metadata["values"], **tables)
