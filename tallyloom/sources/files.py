"""File operations not provided by DataFrame readers and writers.

These use the session's Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_path_class(spark)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file within its file system without overwriting an existing file."""
    fs, target_path = resolve_hadoop_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {destination}")


def _get_path_class(spark: SparkSession) -> JavaClass:
    return spark._jvm.org.apache.hadoop.fs.Path


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._make_path = _get_path_class(spark)
        self._files, self._path = resolve_hadoop_path(spark, path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file without overwriting an existing file."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str) -> JavaObject:
        return self._make_path(self._path, name)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._child(pattern)) or []
