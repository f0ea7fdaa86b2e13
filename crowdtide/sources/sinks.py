"""Writers for result datasets. Files are never overwritten: an existing path is an error unless appending."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from crowdtide.runtime import run_in_parallel, is_small
from crowdtide.sources import filesystem
from crowdtide.sources.folders import FILE_PARTITION

# Multiline CSV is not splittable, so one task reads a whole file. Roll over to a new file after this many rows.
MAX_CSV_FILE_ROWS = 100_000

# Standard CSV. Spark's defaults would escape quotes with a backslash, trim text, and split it at line breaks.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}
# With a Unicode noncharacter as the null marker, unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": chr(0xFFFF)}}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "csv",
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    append: bool = False,
    gather: bool = True,
    gzip: bool = False,
) -> None:
    """Write a dataset partitioned on the ``by`` columns, with its files and rows sorted by ``order``.

    Use ``gather=False`` to skip the shuffle when there are few partitions. In CSV, nested columns are written as JSON.
    """
    output_df = rows
    if by or order:
        output_df = (
            repartition_for_write(rows, by, order) if gather else rows
        ).sortWithinPartitions(*by, *order)
    if file_format == "csv":
        nested_cols = [
            f.name
            for f in rows.schema
            if isinstance(f.dataType, (ArrayType, MapType, StructType))
        ]
        output_df = output_df.withColumns(
            {name: F.to_json(name) for name in nested_cols}
        )
    writer = output_df.write.format(file_format).options(
        **_WRITE_OPTIONS.get(file_format, {})
    )
    if file_format == "csv":
        writer = writer.option("maxRecordsPerFile", MAX_CSV_FILE_ROWS)
    if gzip:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    writer.partitionBy(*by).mode("append" if append else "errorifexists").save(path)


def write_files(
    rows: DataFrame,
    folder: str,
    name: Column,
    columns: Sequence[Column | str],
    *,
    order: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write ``columns`` as one logical CSV file per ``name``, readable under that name by ``folders.read_folder``."""
    output_df = rows.select(name.alias(FILE_PARTITION), *columns)
    write_table(output_df, folder, by=[FILE_PARTITION], order=order, append=append)


def write_by_subreddit(posts: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write posts partitioned by subreddit. Reading ``path`` returns the combined dataset."""
    write_table(posts, path, file_format, by=["subreddit"], order=["file_name"])


def write_reports(folder: str, reports: Mapping[str, DataFrame]) -> None:
    """Write each table as CSV under ``reports/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    run_in_parallel(
        spark,
        *(
            partial(write_table, df, f"{folder}/reports/{name}")
            for name, df in reports.items()
        ),
    )


def next_run_folder(spark: SparkSession, folder: str) -> str:
    """Return the next numbered subfolder path for a job's per-run output. The highest number is the latest run."""
    run_numbers = [
        int(name) for name in filesystem.list_names(spark, folder) if name.isdecimal()
    ]
    return f"{folder}/{max(run_numbers, default=0) + 1:06d}"


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read a dataset written by ``write_table``, preserving strings, nulls and numbers exactly."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS.get(file_format, {}))
        .load(path)
    )


def repartition_for_write(
    rows: DataFrame, by: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Repartition by the output partition columns to avoid writing many small files.

    Large partitions are still split across multiple tasks, into contiguous ranges if ``order`` is given.
    """
    if by and is_small(rows):
        # File creation dominates the cost here, so use all cores even though the data is small.
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return (
            rows.repartitionByRange(num_cores, *by, *order)
            if order
            else rows.repartition(num_cores, *by)
        )
    return (
        rows.repartitionByRange(*by, *order) if order else rows.hint("rebalance", *by)
    )
