"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder; empty if it is missing."""
        path = self._child(subfolder)
        statuses = self._system.listStatus(path) if self._system.exists(path) else []
        if not len(statuses):
            return []
        # Fetch all paths as one "{path,path}" string, since each Py4J call takes a millisecond.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, creating the target's parent folder if needed."""
        target_path = self._child(new_name)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._child(name), target_path):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")


class Manifest:
    """A small JSON document with atomic updates. Concurrent writers are not supported.

    Each revision is a new, sequentially numbered file, so the latest can be found by exponential
    and binary search without listing the folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._revision = 0
        self._content = None

    def read(self) -> Any:
        """Return the content of the latest revision, or None if nothing has been written."""
        revision, step = self._revision, 1
        while self._folder.exists(f"{revision + step}.json"):
            revision, step = revision + step, 2 * step
        while step := step // 2:
            revision += step * self._folder.exists(f"{revision + step}.json")
        if revision != self._revision:
            self._content = json.loads(self._folder.read_text(f"{revision}.json"))
            self._revision = revision
        return self._content

    def write(self, content: Any) -> None:
        """Replace the content by writing a new revision."""
        self.read()
        self._folder.write_text(f"{self._revision + 1}.json", json.dumps(content))
