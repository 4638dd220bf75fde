"""Paths on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or folder path, used for listings and small marker files. Table I/O always goes through Spark."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return _get_java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self.location
        )

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including the file system scheme."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching files and folders."""
        return self._locations(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else None
        return sorted(
            location.rpartition("/")[2] for location in self._locations(statuses)
        )

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def total_bytes(self) -> int:
        """Return the size of this file, or the recursive size of this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def copy_to(self, target: SharedPath) -> None:
        """Copy this file to ``target``, which must not exist."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        self._file_util.copy(
            self._fs, self._path, target._fs, target._path, False, False, hadoop_conf
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def own_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named managed subfolder, without creating it."""
        return ManagedFolder(self.spark, str(self / f"{prefix}-{uuid4().hex}"))

    def rename_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        self.write_new_bytes(text.encode())

    def write_new_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @property
    def _file_util(self) -> JavaClass:
        return _get_java_class(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")

    def _locations(self, statuses: JavaObject | None) -> list[str]:
        """Return the paths of a ``FileStatus`` array, fetched as one string to avoid a Py4J call per path."""
        if not statuses:
            return []
        array_seq_class = _get_java_class(
            self.spark._jvm, "scala.collection.immutable.ArraySeq"
        )
        return (
            array_seq_class.unsafeWrapArray(self._file_util.stat2Paths(statuses))
            .mkString("\0")
            .split("\0")
        )


@lru_cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


def escape_glob(path: str | SharedPath) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class ManagedFolder(SharedPath):
    """A uniquely named folder owned by this process. These are the only paths the library can delete."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
