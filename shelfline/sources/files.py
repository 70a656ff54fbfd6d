"""Manage small metadata files on any file system that Spark can access. Not used for row data."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(location))
        self._fs = root.getFileSystem(self._settings)
        self.location: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._inside(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._inside(name))

    def row_groups(self, file_uri: str) -> int:
        """Return a Parquet file's row group count, which limits its read parallelism."""
        path = self._path(getattr(self._jvm, "java.net.URI")(file_uri))
        input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        file_reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            file_reader.open(input_file.fromPath(path, self._settings))
        ) as reader:
            return reader.getRowGroups().size()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without fetching the others."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self, name: str) -> str:
        """Create a directory if it doesn't exist and return its path."""
        self._fs.mkdirs(self._inside(name))
        return self.path(name)

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created."""
        self._fs.delete(self._inside(name), True)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._fs.create(self._inside(temp_name), False)) as stream:
            stream.write(text.encode())
        self._fs.mkdirs(self._inside(name).getParent())
        try:
            self.rename(temp_name, name)
        except FileExistsError:
            self.remove(temp_name)
            raise

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory; raise FileExistsError if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._inside(source), self._inside(target)
        ):
            raise FileExistsError(self.path(target))

    def _inside(self, name: str):
        return self._path(self.path(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._inside(pattern)) or []
