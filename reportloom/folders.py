"""Directory and marker file utilities for any file system Spark is configured to use."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return a PyArrow file system and path for Python tasks, which cannot use the Hadoop API."""
        if self.location.startswith("file:"):
            return LocalFileSystem(), self.location.removeprefix("file:")
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.location))

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create the directory and delete it on exit. Raise if it already exists, so existing data is never deleted."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        try:
            yield
        finally:
            self._system.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        # Join the paths in the JVM: a long-running stream leaves too many entries for one Py4J call each.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"could not finish writing {self._child(name).toString()}")

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
