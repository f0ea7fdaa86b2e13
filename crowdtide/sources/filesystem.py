"""Lightweight metadata operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the location, size and modification time (in nanoseconds) of each file in a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if status.isDirectory():
            yield from walk(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime() * 1_000_000


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file with the same guarantees as ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a temporary folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a temporary folder created by this run."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.delete(hadoop_path, True)
