"""Recursively list files into a DataFrame, including those that Spark's readers skip."""

import collections
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crowdtide.operators.tables import union_tables
from crowdtide.runtime import Materializer
from crowdtide.sources import filesystem
from crowdtide.sources.task_files import is_reachable_folder, list_folder

# Maximum number of subfolders a task lists beyond its input folders. The rest are deferred to the next pass.
FOLDERS_PER_TASK = 256

ENTRY_SCHEMA = "location string, size long, modified long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"location": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def list_files(
    spark: SparkSession, roots: Sequence[str], save: Materializer
) -> DataFrame:
    """List the ``location``, ``size`` and ``modified`` time of every file under the absolute paths ``roots``.

    Results are materialized with ``save``. Small trees take one pass, and large ones fan out across the cluster.
    Storage that is only accessible through Hadoop is listed on the driver, because tasks cannot reach it.
    """
    if not all(map(is_reachable_folder, roots)):
        entries = _to_record_batches(
            entry for root in roots for entry in filesystem.walk(spark, root)
        )
        return save(
            spark.createDataFrame(pa.Table.from_batches(entries, _ENTRY_ARROW_SCHEMA))
        )
    folders_df = spark.createDataFrame(pa.table({"location": list(roots)}))
    num_folders = len(roots)
    file_dfs = []
    while num_folders:
        partitioned_df = folders_df.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )
        entries = save(
            partitioned_df.mapInArrow(
                lambda batches: _to_record_batches(_descend(batches)), ENTRY_SCHEMA
            )
        )
        file_dfs.append(entries.filter("size IS NOT NULL"))
        folders_df = entries.filter("size IS NULL").select("location")
        num_folders = folders_df.count()
    return union_tables(*file_dfs)


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Traverse folders breadth-first, yielding their files and then any unvisited folders with a null size."""
    queue = collections.deque(
        folder for batch in batches for folder in batch["location"].to_pylist()
    )
    for _ in range(len(queue) + FOLDERS_PER_TASK):
        for location, size, modified in list_folder(queue.popleft()) if queue else ():
            if size is None:
                queue.append(location)
            else:
                yield location, size, modified
    yield from ((folder, None, None) for folder in queue)


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), _ENTRY_ARROW_SCHEMA)
        for chunk in itertools.batched(entries, 10_000)
    )
