"""File operations for any file system that Spark can read (HDFS, object store, local)."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory accessible to all executors. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Self:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def absolute(self) -> Self:
        """Return this directory with a fully qualified path, including the URI scheme."""
        return type(self)(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def path_from(self, parent: Self) -> str:
        """Return this path relative to ``parent``."""
        return self.path.removeprefix(parent.path).lstrip("/")

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Only used on directories created by this process."""
        self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: Self) -> None:
        """Rename this entry to ``target``, which must not exist yet."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically."""
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
