"""Hadoop FileSystem helpers for operations missing from the Spark API, on any supported file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, directory: str) -> int:
    """Return the depth of ``directory`` relative to the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.makeQualified(hadoop_path).depth()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with a single rename to avoid partial output. Never overwrites the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on ``discard`` or when Spark exits.

    The library never deletes anything other than these directories.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/tablewright-{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
