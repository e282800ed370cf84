"""Directory operations on any file system Spark can access. Table data is never read or written here."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileSizes(NamedTuple):
    """A table's data file count, total size and largest file size, with sizes in bytes."""

    files: int
    total: int
    largest: int


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.path = os.fspath(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def create(self) -> None:
        if not self._files.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def file_sizes(self) -> FileSizes:
        """Return size statistics for the data files, excluding marker and checksum files."""
        sizes = [entry.getLen() for entry in self._data_files()]
        return FileSizes(len(sizes), sum(sizes), max(sizes, default=0))

    def move_files_to(self, target: Folder, label: str) -> None:
        """Move the data files into ``target``, adding ``label`` to their names to avoid collisions."""
        for entry in self._data_files():
            name = entry.getPath().getName().replace("part-", f"part-{label}-", 1)
            if not self._files.rename(
                entry.getPath(), target._handle.suffix(f"/{name}")
            ):
                raise OSError(f"cannot move {name} to {target.path}")

    def add_file(self, name: str, content: bytes) -> str:
        """Write a new small file, such as a model, and return its fully qualified URI."""
        stream = self._files.create(self._handle.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.uri_of(name)

    def uri_of(self, name: str) -> str:
        return (
            self._files.makeQualified(self._handle.suffix(f"/{name}"))
            .toUri()
            .toString()
        )

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _data_files(self) -> list:
        entries = self._files.listStatus(self._handle)
        return [
            entry
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]


class OwnedFolder(Folder):
    """A directory this run will create. Existing paths are rejected, so ``remove`` can't delete pre-existing data."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._files.delete(self._handle, True)


class TemporaryFolder(OwnedFolder):
    """A directory that is created immediately and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.create()
        self._files.deleteOnExit(self._handle)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._handle)
