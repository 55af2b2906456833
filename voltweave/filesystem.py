"""Hadoop file system operations that Spark's Python API does not expose."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the path with its scheme and host, as Spark readers and writers expect it."""
        return self._files.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def entries(self) -> Iterator[str]:
        """Lazily yield the entry names in this folder, if it exists."""
        if self.exists():
            statuses = self._files.listStatusIterator(self._path)
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob pattern."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def read_text(self) -> str | None:
        """Return the content of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Atomically overwrite a small file, so a crash leaves either the old or new content."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        path = self._files.makeQualified(self._path)
        temp_path = path.suffix(".draft")
        with closing(self._files.create(temp_path, True)) as stream:
            stream.write(text.encode())
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            path.toUri(), self._files.getConf()
        )
        context.rename(temp_path, path, options)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not move {self._path} to {target}")


class TemporaryFolder(Location):
    """A randomly named folder that is deleted on application exit, or earlier by ``discard``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
