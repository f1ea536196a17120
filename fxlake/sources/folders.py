"""Folder utilities for any Hadoop file system, such as listing entries and creating markers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on the cluster's shared storage. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _located(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI of an existing path, resolving any mount points."""
        fs, path = self._located()
        return fs.resolvePath(path).toString()

    def setting(self, key: str) -> str | None:
        """Return a value from the Hadoop configuration used to access the path."""
        return self.spark._jsc.hadoopConfiguration().get(key)

    def exists(self) -> bool:
        fs, path = self._located()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder if it does not exist. An empty folder can also serve as a marker."""
        fs, path = self._located()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder."""
        fs, path = (self / name)._located()
        with closing(fs.create(path)) as stream:
            stream.write(content)

    def names(self, prefix: str = "") -> Iterator[str]:
        """Yield the names of direct children with this prefix. A missing folder yields nothing."""
        fs, path = self._located()
        for entry in fs.listStatus(path) if fs.exists(path) else ():
            if (name := entry.getPath().getName()).startswith(prefix):
                yield name


class ManagedFolder(Folder):
    """A uniquely named temporary folder, the only kind of folder the library ever deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}.{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        fs, path = self._located()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        fs, path = self._located()
        fs.deleteOnExit(path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
