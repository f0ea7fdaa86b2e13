"""Spark runtime utilities: a shared scratch directory, reliable checkpoints and size estimates."""

import contextlib
import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crowdtide.errors import CrowdtideError
from crowdtide.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table below this size is a fraction of one input split, so even a skewed group cannot overload a task.
SMALL_TABLE_BYTES = 16 * 1024 * 1024

# The JVM does not JIT-compile methods over 8000 bytes. Smaller splits keep all cores busy until the end of a stage.
_TEXT_PROCESSING_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Truncates a DataFrame's lineage by materializing it in the shared directory.
Materializer = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()
_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            filesystem.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise CrowdtideError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="crowdtide-")
            filesystem.delete_on_exit(spark, temp_dir)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def output_folder(spark: SparkSession, requested: str | None, *new_names: str) -> str:
    """Return the requested output directory or, for a trial run without one, a new path in the shared directory.

    ``new_names`` are the relative paths the job will create. Fails fast if any of them already exists.
    """
    if not requested:
        return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    for name in new_names:
        if filesystem.exists(spark, f"{requested}/{name}"):
            raise FileExistsError(
                f"{requested}/{name} already exists; choose another output folder."
            )
    return requested


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def saved(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, which is smaller than a checkpoint and supports column pruning."""
    spark = rows.sparkSession
    path = f"{folder or _scope_folder.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``saved`` whose tables are deleted when the context exits."""
    with _temp_folder(spark) as folder:
        yield partial(saved, folder=folder)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread ``saved`` in the context, so long-running streams do not fill the disk."""
    with _temp_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextlib.contextmanager
def _temp_folder(spark: SparkSession) -> Iterator[str]:
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        filesystem.delete_temp_folder(spark, folder)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Unlike a checkpoint, this leaves no files behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextlib.contextmanager
def text_work(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for hundreds of expressions per row, without overriding user settings.

    Whole-stage codegen would otherwise fuse them into a method too large to JIT-compile, which would run interpreted.
    """
    with _setup_lock:
        unset_keys = [
            key
            for key in _TEXT_PROCESSING_SETTINGS
            if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _TEXT_PROCESSING_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is small enough that no group can overload a task."""
    return estimate_size_bytes(rows) <= SMALL_TABLE_BYTES


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
