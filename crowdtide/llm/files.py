"""Manifest-based commits for binary output files written directly by Spark tasks.

Each task attempt writes uniquely named files and reports them as rows. Spark commits those rows as the output folder's
manifest, so orphaned files from failed or duplicate attempts are never read.
"""

import contextlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crowdtide.sources import filesystem
from crowdtide.sources.task_files import locate

MANIFEST = "manifest"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path. Raises ``FileExistsError`` if it already contains committed output."""
    if has_manifest(spark, folder):
        raise FileExistsError(
            f"{folder} already holds an output; choose another folder."
        )
    return filesystem.qualify_path(spark, folder)


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a manifest."""
    return any(
        name.startswith("part-")
        for name in filesystem.list_names(spark, f"{folder}/{MANIFEST}")
    )


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files``, commit their rows as the folder's manifest, and return the manifest."""
    files.write.mode("append").parquet(f"{folder}/{MANIFEST}")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed output, with one row per file."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def task_file_name(file_idx: int, extension: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition id and then by ``file_idx``."""
    return f"{TaskContext.get().partitionId():07d}-{file_idx:05d}-{uuid.uuid4().hex[:12]}.{extension}"


@contextlib.contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to ``name`` on success."""
    fs, path = locate(folder)
    fs.create_dir(path)
    with fs.open_output_stream(
        f"{path}/.{name}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(f"{path}/.{name}", f"{path}/{name}")
