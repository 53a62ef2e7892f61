"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates rows when a step is retried. Here every write goes to a new subdirectory and becomes
visible only once a small commit record references it. Readers therefore see the last committed
snapshot, even if a writer fails. Nothing is deleted; :meth:`VersionedOutput.superseded` lists what
a retention job may remove. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecast.operators.merging import MergeRule
from tablecast.sources.files import Folder

MAX_UNMERGED_WRITES = 16
# Compact an older directory only if the newer ones total at least this fraction of its size.
MIN_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class Commit:
    """A committed snapshot of an output. Commit 0 is the state before the first write.

    The snapshot has ``part_count`` directories: those of the parent commit ``follows``, plus
    ``part``.
    """

    number: int = 0
    part: str | None = None
    follows: int = 0
    part_count: int = 0
    token: str | int | None = None
    content: Any = None


class VersionedOutput:
    """A directory that stores data files, a model or a JSON value, along with its commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = Folder(spark, f"{path}/_commits")
        self._known = Commit()

    @staticmethod
    def _record(version: int) -> str:
        return f"{version:010d}.json"

    def _read(self, version: int) -> Commit:
        return Commit(**json.loads(self._log.read_text(self._record(version))))

    def latest(self) -> Commit:
        """Return the latest commit."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._known.number, 1
        while step:
            if self._log.has(self._record(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._known.number:
            self._known = self._read(version)
        return self._known

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.latest().number > 0

    def _writes(self, skip: int = 0) -> list[Commit]:
        if not self.exists():
            raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
        commits = [self._known] if self._known.part_count > skip else []
        while commits and commits[-1].part_count > skip + 1:
            commits.append(self._read(commits[-1].follows))
        return commits[::-1]

    def folders(self, skip: int = 0) -> list[str]:
        """Return the current snapshot's directories, oldest first, omitting the first ``skip``."""
        return [f"{self.path}/{commit.part}" for commit in self._writes(skip)]

    def superseded(self) -> list[str]:
        """Return the directories of replaced or aborted writes, which no new reader will open."""
        active_parts = (
            {commit.part for commit in self._writes()} if self.exists() else set()
        )
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if "v" < name < f"v{self._known.number + 1:010d}"
            and name not in active_parts
        ]

    def commit(
        self,
        write_fn: Callable[[str], Any] | None = None,
        *,
        after: Commit = Commit(),
        token: str | int | None = None,
        content: Any = None,
    ) -> None:
        """Write a new directory with ``write_fn`` and commit it on top of the commit ``after``.

        Existing directories that are not part of ``after`` are superseded. ``content`` is any JSON
        value to store with the commit. ``token`` is an idempotency key for the writing step, so a
        restarted job can tell whether that step has completed.
        """
        version, part = self.latest().number + 1, None
        if write_fn is not None:
            part = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
            write_fn(f"{self.path}/{part}")
        commit = Commit(
            version, part, after.number, after.part_count + bool(part), token, content
        )
        self._log.create_text(self._record(version), json.dumps(vars(commit)))
        self._known = commit


class Table(VersionedOutput):
    """A Parquet table that supports overwrite, append and, given a ``merge`` rule, upsert.

    Upserts are merge-on-read: each appends one row per changed key, so its cost scales with the
    changes rather than the table. Writes periodically compact recent deltas to keep reads cheap.
    The base data is rewritten only once the deltas reach a significant fraction of its size.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeRule | None = None):
        super().__init__(spark, path)
        self._merge = merge

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        token: str | int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Partitioned tables support only further overwrites.

        If the written row count differs from ``expected_rows``, raise without committing.
        """

        def write_parquet(path: str) -> None:
            # Write small in-memory DataFrames, such as reports, to a single file.
            output_df = df.coalesce(1) if df.isLocal() else df
            output_df.write.partitionBy(*partition_by).parquet(path)
            if expected_rows is not None:
                row_count = self.spark.read.schema(df.schema).parquet(path).count()
                if row_count != expected_rows:
                    raise ValueError(
                        f"{self.path} got {row_count} rows, expected {expected_rows}"
                    )

        self.commit(write_parquet, token=token, content=df.schema.jsonValue())

    def append(self, df: DataFrame, *, token: str | int | None = None) -> None:
        """Append ``df``, unless the latest commit has the same idempotency ``token``."""
        parent = self.latest()
        if token is not None and token == parent.token:
            return
        if self._merge and parent.part_count >= MAX_UNMERGED_WRITES:
            parent = self._last_write_to_keep()
            df = self._merge.reduce(
                df.unionByName(self.read_writes(skip=parent.part_count))
            )
        self.commit(
            df.write.parquet, after=parent, token=token, content=df.schema.jsonValue()
        )

    def _last_write_to_keep(self) -> Commit:
        folder = Folder(self.spark, self.path)
        newer_bytes = 0
        for commit in reversed(self._writes()):
            part_bytes = folder.size(commit.part)
            if 0 < newer_bytes < MIN_COMPACTION_RATIO * part_bytes:
                return commit
            newer_bytes += part_bytes
        return Commit()

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._known.content)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def read_writes(self, skip: int = 0) -> DataFrame:
        """Read the rows without merging them, omitting the first ``skip`` writes."""
        return self._scan(self.folders(skip))

    def read(self) -> DataFrame:
        """Read the current snapshot, applying the merge rule if there is one."""
        base_path, *delta_paths = self.folders()
        if self._merge and delta_paths:
            return self._merge.upsert(self._scan([base_path]), self._scan(delta_paths))
        return self._scan([base_path, *delta_paths])
