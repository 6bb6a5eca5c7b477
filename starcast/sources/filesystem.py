"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._files.exists(self._folder):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        ]

    def n_bytes(self) -> int:
        """Return the total size of the folder's files in bytes, or 0 if it doesn't exist."""
        if not self._files.exists(self._folder):
            return 0
        return self._files.getContentSummary(self._folder).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} lacks {name}")
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, empty, uniquely named subfolder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starcast-scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
