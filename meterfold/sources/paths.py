"""Paths on any file system accessible to the Spark session. Used for metadata only."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from meterfold.errors import OutputExists

SUCCESS_MARKER = "_SUCCESS"


def generate_unique_name() -> str:
    """Return a name that is unique across runs and attempts."""
    return uuid.uuid4().hex


class StoragePath:
    """A file or directory on a Hadoop file system; ``str()`` returns the location for Spark."""

    def __init__(self, spark: SparkSession, location: str | StoragePath) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self._location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return self._at(self._path.getParent().toString())

    @property
    def scheme(self) -> str:
        """The URI scheme, such as ``file`` or ``hdfs``."""
        return self._location.partition(":")[0]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def is_finished(self) -> bool:
        """Return whether this directory contains a ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def mark_finished(self) -> None:
        """Create a ``_SUCCESS`` marker in this directory if it is missing."""
        self._files.createNewFile((self / SUCCESS_MARKER)._path)

    def children(self) -> list[StoragePath]:
        """Return non-hidden entries sorted by name, or an empty list if this is not a directory."""
        return [self / name for name in sorted(self._visible_names())]

    def first_child(self) -> StoragePath | None:
        """Return an arbitrary non-hidden entry, or ``None`` if there is none."""
        return next((self / name for name in self._visible_names()), None)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self.parent / f"_{generate_unique_name()}"
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise OutputExists(f"{target} already exists")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_temporary_child(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        return TemporaryFolder(self, prefix)

    @contextmanager
    def borrowed_child(self, prefix: str) -> Iterator[StoragePath]:
        """Like ``new_temporary_child``, but delete the directory when the context exits."""
        temp_dir = self.new_temporary_child(prefix)
        try:
            yield temp_dir.path
        finally:
            temp_dir.remove()

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self._location)

    def _visible_names(self) -> list[str]:
        path = self._path
        if not self._files.isDirectory(path):
            return []
        # Streams leave thousands of entries; join them in the JVM to avoid a Py4J call for each.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(path)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (entry.rpartition("/")[2] for entry in joined_paths.split("\0"))
        return [name for name in names if name and not name.startswith(("_", "."))]

    def _at(self, location: str) -> StoragePath:
        new_path = copy.copy(self)
        new_path._location = location
        return new_path


class TemporaryFolder:
    """A temporary directory created by this run and therefore safe for it to delete."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        self.path = parent / f"{prefix}-{generate_unique_name()}"
        self.path.make_folder()
        self.path._files.deleteOnExit(self.path._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of at application exit."""
        self.path._files.delete(self.path._path, True)
        self.path._files.cancelDeleteOnExit(self.path._path)
