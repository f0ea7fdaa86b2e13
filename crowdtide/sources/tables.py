"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.functions.numbers import any_of
from crowdtide.sources import filesystem, folders
from crowdtide.sources.buckets import BucketedTable

# Repartition a scan only if it would use at most this fraction of the cores, so large tables are not shuffled.
SPREAD_BELOW = 0.5

# Number of consecutive posts kept together when a small table is repartitioned.
_REPARTITION_BLOCK_SIZE = 512


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load_series(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``load_table``. If it is bucketed by symbol, per-symbol operations avoid a shuffle."""
    table = BucketedTable.find(
        spark, f"{data_dir}/{name}.parquet", schemas.TABLE_SCHEMAS[name]
    )
    return table.read() if table else load_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files."""
    # By default Spark would skip a file that arrives with a week-old modification time.
    options = {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).options(**options)
    # The file source requires a folder or a glob. This glob matches only the table, whether it is a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested posts, repartitioning for text processing if needed."""
    posts = load_table(spark, data_dir, "snapshot_posts")
    return _repartition_if_needed(posts, posts, _post_block_id())


def stream_posts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ingested posts, repartitioning for text processing if needed."""
    posts = stream_table(spark, data_dir, "snapshot_posts", files_per_batch)
    return _repartition_if_needed(
        posts, load_table(spark, data_dir, "snapshot_posts"), _post_block_id()
    )


def load_files(
    spark: SparkSession, data_dir: str, name: str, roots: Sequence[str] = ()
) -> DataFrame:
    """Read the raw files of a directory tree as ``file_path`` and ``file_text``, optionally limited to ``roots``.

    Read from the folder ``<name>`` if it exists. Otherwise use the table ``<name>.parquet`` with one row per file,
    which is the preferred way to store millions of small files on a cluster.
    """
    if filesystem.exists(spark, f"{data_dir}/{name}"):
        return folders.read_folder(spark, f"{data_dir}/{name}", roots)
    table = load_table(spark, data_dir, name)
    return _repartition_if_needed(
        _filter_by_roots(table, roots), table, F.col("file_path")
    )


def stream_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``root`` from a directory tree stored as a table."""
    files = _filter_by_roots(
        stream_table(spark, data_dir, name, files_per_batch), [root]
    )
    return _repartition_if_needed(
        files, load_table(spark, data_dir, name), F.col("file_path")
    )


def _filter_by_roots(files: DataFrame, roots: Sequence[str]) -> DataFrame:
    return (
        files.filter(
            any_of(F.col("file_path").startswith(f"{root}/") for root in roots)
        )
        if roots
        else files
    )


def _repartition_if_needed(
    rows: DataFrame, source_df: DataFrame, by: Column
) -> DataFrame:
    """Repartition ``rows`` across all cores if the source has too few partitions to parallelize text processing."""
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, by)
        if source_df.rdd.getNumPartitions() <= num_cores * SPREAD_BELOW
        else rows
    )


def _post_block_id() -> Column:
    return F.floor(F.col("row_id") / _REPARTITION_BLOCK_SIZE)
