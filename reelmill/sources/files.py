"""Small-file helpers for any file system accessible through the cluster's Hadoop configuration."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob."""
    return len(_glob_status(spark, pattern))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, staging_path = _get_filesystem_and_path(
        spark, posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(f"{path} was written by another job")


class OwnedDirectory:
    """A uniquely named directory created by this run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = posixpath.join(parent, self.name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def publish_as(self, name: str) -> str:
        """Atomically rename the completed directory to ``name`` under the same parent and return its new path."""
        target_path = self._location.getParent().suffix(f"/{name}")
        if self._system.exists(target_path) or not self._system.rename(
            self._location, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )
        return self._system.makeQualified(target_path).toString()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
