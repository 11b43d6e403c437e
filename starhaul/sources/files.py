"""Helpers for folders and small files on any file system configured for Spark: HDFS, object storage or local disk."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Streaming file source options. By default Spark ignores files over a week older than the newest one it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A folder accessed through the Hadoop FileSystem API. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(str(root))
        self._system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = (
            root_path
            if root_path.isAbsolute()
            else self._system.makeQualified(root_path)
        ).toString()

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._system.exists(self._locate(name))

    def make(self, name: str) -> str:
        """Create the folder ``name`` if it does not exist, and return its path."""
        self._system.mkdirs(self._locate(name))
        return self.path(name)

    def children(self, name: str) -> list[str]:
        """List the entries of the folder ``name`` in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )
        return sorted(
            entry
            for entry in entries
            if "=" in entry or not entry.startswith(("_", "."))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or below ``name``."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def modified(self, name: str) -> int:
        """Return the modification time of ``name``. For a folder, this is when its listing last changed."""
        return self._system.getFileStatus(self._locate(name)).getModificationTime()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename ``name`` to ``new_name`` unless the target exists, and return whether it succeeded."""
        return not self.exists(new_name) and self._system.rename(
            self._locate(name), self._locate(new_name)
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Create a JSON file atomically. Return False if it already exists."""
        parent, _, basename = name.rpartition("/")
        temp_name = f"{parent}/_{basename}.{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.rename(temp_name, name):
            return True
        if not self.exists(name):
            raise OSError(f"Could not create {self.path(name)}")
        return False

    def _locate(self, name: str) -> Any:
        return self._path(self.path(name))
