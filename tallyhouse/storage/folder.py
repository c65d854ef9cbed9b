"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import json
from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def subfolder(self, name: str) -> Folder:
        """Return a handle to a subfolder, which need not exist."""
        child = copy(self)
        child.location = self.path(name)
        return child

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def stamp(self, pattern: str) -> str:
        """Fingerprint the entries matching a glob pattern by count, total size and latest modification time."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        size = sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )
        last_modified = max(
            (status.getModificationTime() for status in statuses), default=0
        )
        return f"{self.path(pattern)}: {len(statuses)} entries, {size} bytes, changed at {last_modified}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        )

    def entries(self, subfolder: str, pattern: str) -> list[str]:
        """List a subfolder's entries that match a glob pattern, as paths relative to this folder."""
        return [f"{subfolder}/{name}" for name in self.names(f"{subfolder}/{pattern}")]

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another job has written {self.path(name)}")

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name and register its path as owned by this instance and its subfolder handles."""
        name = f"{prefix}{uuid4().hex}"
        self._own.add(self.path(name))
        return name

    def remove_if_own(self, path: str) -> bool:
        """Delete a folder only if ``fresh_name`` registered it or its parent. Return whether it was deleted."""
        is_owned = path in self._own or path.rpartition("/")[0] in self._own
        return is_owned and self._files.delete(self._hadoop_path(path), True)

    def new_temporary_folder(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self.fresh_name(f"{prefix}-")
        temp_path = self._entry(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return self.subfolder(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
