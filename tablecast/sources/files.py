"""Small-file I/O on any storage that Spark supports: local disk, HDFS or an object store.

This is the only module that uses the Hadoop FileSystem API.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory in shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and host that Spark would use."""
        return self._storage.makeQualified(self._locate()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._storage.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self._storage.exists(self._locate()):
            return []
        entries = self._storage.listStatus(self._locate())
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory ``name``."""
        return self._storage.getContentSummary(self._locate(name)).getLength()

    def signature(self, name: str) -> str:
        """Hash the path, size and modification time of the file ``name`` or all files under it."""
        listing = self._storage.listFiles(self._locate(name), True)
        file_metadata = []
        while listing.hasNext():
            status = listing.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._storage.open(self._locate(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._storage.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories this application created."""
        self._storage.delete(self._locate(), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._storage.mkdirs(self._locate(name))
        self._storage.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"
