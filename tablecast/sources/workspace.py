"""A job's output directory, which stores named tables, reports, models and CSV exports."""

from __future__ import annotations

import hashlib
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tablecast.session import map_concurrently
from tablecast.sources.csv_files import write_csv
from tablecast.sources.files import Folder
from tablecast.sources.scratch import scratch_path
from tablecast.sources.tables import VersionedOutput, Table


class Workspace:
    """Named outputs in one directory. Writing to an existing name overwrites that output.

    Without a ``path`` the outputs go to scratch space and last until the application ends.

    ``depends_on`` holds everything that determines a job's results, such as its settings and input
    signature. The ``*_once`` methods skip steps that an earlier run completed with the same
    dependencies, so an interrupted job can resume. Without ``depends_on`` no step is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, depends_on: Any = None
    ):
        self.spark = spark
        self.path = str(path) if path else scratch_path(spark, "output")
        self._outputs: dict[str, VersionedOutput] = {}
        self.run_key = None
        if depends_on is not None:
            self.run_key = hashlib.sha256(repr(depends_on).encode()).hexdigest()

    def output(self, name: str) -> VersionedOutput:
        """Return the versioned output ``name``, regardless of its content type."""
        if name not in self._outputs:
            self._outputs[name] = VersionedOutput(self.spark, f"{self.path}/{name}")
        return self._outputs[name]

    def has(self, name: str) -> bool:
        """Return whether the output ``name`` has a committed write."""
        return self.output(name).exists()

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` only selects existing columns from files in this workspace."""
        plan = df._jdf.queryExecution().optimizedPlan()
        files = df.inputFiles()
        if plan.nodeName() == "Project" and plan.outputSet().subsetOf(
            plan.child().outputSet()
        ):
            plan = plan.child()
        root_uri = f"{Folder(self.spark, self.path).uri()}/".replace(":///", ":/")
        is_scan = plan.nodeName() == "LogicalRelation" and bool(files)
        return is_scan and all(
            file.replace(":///", ":/").startswith(root_uri) for file in files
        )

    def table(
        self, name: str, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> Table:
        """Return the table ``name``; see :class:`Table` for ``merge``."""
        return Table(self.spark, f"{self.path}/{name}", merge)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df, partition_by=partition_by, token=self.run_key)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return self.table(name).read()

    def write_csv(self, name: str, df: DataFrame, **options: Any) -> str:
        """Export ``df``, passing ``options`` to :func:`write_csv`, and return the directory."""
        output = self.output(name)
        output.commit(lambda path: write_csv(df, path, **options), token=self.run_key)
        return output.folders()[0]

    def save_model(self, name: str, model: Transformer) -> None:
        """Save a fitted transformer or pipeline, with one directory per stage."""
        stages = model.stages if isinstance(model, PipelineModel) else [model]

        def save_stages(model_dir: str) -> None:
            def save_stage(index: int) -> None:
                stages[index].write().session(self.spark).save(
                    f"{model_dir}/stage_{index}"
                )

            map_concurrently(self.spark, save_stage, range(len(stages)))

        class_names = [
            f"{type(stage).__module__}:{type(stage).__name__}" for stage in stages
        ]
        self.output(name).commit(save_stages, token=self.run_key, content=class_names)

    def load_model(self, name: str) -> PipelineModel:
        """Load the saved stages as a single ``PipelineModel``."""
        output = self.output(name)
        (model_dir,), class_names = output.folders(), output.latest().content

        def load_stage(index: int) -> Transformer:
            reader = pkgutil.resolve_name(class_names[index]).read()
            return reader.session(self.spark).load(f"{model_dir}/stage_{index}")

        return PipelineModel(
            map_concurrently(self.spark, load_stage, range(len(class_names)))
        )

    def save_value(self, name: str, value: Any) -> None:
        """Save a small JSON value, such as a score or the state of an iterative fit."""
        self.output(name).commit(token=self.run_key, content=value)

    def load_value(self, name: str) -> Any:
        """Return the saved value, or None if there is none."""
        return self.output(name).latest().content

    def is_finished(self, name: str) -> bool:
        """Return whether ``name`` is up to date: committed by a run with the same dependencies."""
        return (
            self.run_key is not None
            and self.output(name).latest().token == self.run_key
        )

    def from_one_run(self, *names: str) -> bool:
        """Return whether all ``names`` were last written with the same dependencies."""
        return len({self.output(name).latest().token for name in names}) == 1

    def write_once(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table ``name``, building and writing it unless it is up to date."""
        if self.is_finished(name):
            return self.read(name)
        return self.write(name, build_fn(), partition_by)

    def fit_once(self, name: str, fit_fn: Callable[[], PipelineModel]) -> PipelineModel:
        """Return the model ``name``, fitting and saving it unless it is up to date."""
        if self.is_finished(name):
            return self.load_model(name)
        model = fit_fn()
        self.save_model(name, model)
        return model

    def compute_once(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the small JSON value ``name``, computing and saving it unless it is up to date."""
        if not self.is_finished(name):
            self.save_value(name, compute_fn())
        return self.load_value(name)
