"""Utilities for small files, such as markers and model settings, on any file system that Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of non-empty files without opening them."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


class Folder:
    """A folder on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder. The target path must not exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was published by another writer."
            )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a JSON file, overwriting it if it exists."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Create a new JSON file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_name, value)
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named folder created by this run. This is the only kind of folder that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._root)
