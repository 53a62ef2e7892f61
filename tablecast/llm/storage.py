"""Binary file I/O on shared storage for Spark tasks, using Arrow file systems."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_BUFFER_BYTES = 2**20


def _locate(folder_uri: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(folder_uri)
    return filesystem, f"{path}/{name}"


def attempt_file_name(stem: str, suffix: str) -> str:
    """Return a file name unique to the current task attempt.

    A file is read only once a table committed by Spark references it. Failed, retried or
    speculative tasks can leave orphaned files, but cannot corrupt or duplicate committed output.
    """
    return f"{stem}-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file under ``folder_uri`` for writing."""
    filesystem, path = _locate(folder_uri, name)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file under ``folder_uri`` for random-access reads."""
    filesystem, path = _locate(folder_uri, name)
    return filesystem.open_input_file(path)
