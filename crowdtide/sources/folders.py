"""Read a tree of raw text files into a DataFrame of ``file_path`` (relative) and ``file_text`` (null if unreadable).

The tree is listed once into a persisted manifest, and tasks open only the files in that manifest. Every listed file is
accounted for even if it later changes or is deleted, and late-arriving files are picked up by the next listing.
Spark's built-in file sources would list again, and would skip empty files and names that start with _ or a dot.
"""

import codecs
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from crowdtide.operators.skew import filter_by_keys
from crowdtide.operators.tables import empty_table, union_tables
from crowdtide.runtime import Materializer, materialize, saved
from crowdtide.sources import filesystem, listing
from crowdtide.sources.csv_files import split_into_chunks
from crowdtide.sources.task_files import is_reachable_folder, read_file, read_lines

# Spark cannot name its output files, so a logical file is written as a ``file=<name>`` partition of part files.
FILE_PARTITION = "file"
_PART_FILE_PATTERN = rf"{FILE_PARTITION}=([^/]+)/part-[^/]+\z"

# Replaces a slash in a logical file name so that it is not treated as a path separator.
_ESCAPED_SLASH = "\N{DIVISION SLASH}"

# Marker, checksum, metadata and staging paths that Spark and Hadoop write alongside the data.
_METADATA_PATH_PATTERN = (
    r"(?:^|/)(?:_SUCCESS$|\.[^/]*\.crc$|_temporary/|_spark_metadata/|\.spark-staging-)"
)

_SCHEME_AND_HOST = r"^[^/]*(?://[^/]*)?"

# CSV files above this size are read by multiple tasks and returned as chunks of about this size, one per row.
PIECE_BYTES = 16 * 1024 * 1024

# Target input size per task, and the cost of opening a file, expressed as bytes added to its size.
_TASK_BYTES = 32 * 1024 * 1024
_OPENING_BYTES = 32 * 1024


def read_folder(
    spark: SparkSession, folder: str, roots: Sequence[str] = ()
) -> DataFrame:
    """Recursively read all files in a folder, or only in the subfolders ``roots``, skipping any that are missing."""
    return read_manifest_files(build_manifest(spark, folder, roots), folder)


def build_manifest(
    spark: SparkSession,
    folder: str,
    roots: Sequence[str] = (),
    save: Materializer = saved,
) -> DataFrame:
    """List the ``file_path``, ``location``, ``size`` and ``modified`` time of the files ``read_folder`` would read.

    Spark output has one row per part file. The folder does not have to exist, and no files are opened.
    """
    base = filesystem.qualify_path(spark, folder).rstrip("/")
    root_paths = [
        path
        for path in [f"{base}/{root}" for root in roots] or [base]
        if filesystem.exists(spark, path)
    ]
    listing_df = (
        listing.list_files(spark, root_paths, save)
        if root_paths
        else empty_table(spark, listing.ENTRY_SCHEMA)
    )
    path = F.substr("location", F.lit(len(base) + 2))
    name = F.replace(
        _percent_decode(F.regexp_extract(path, _PART_FILE_PATTERN, 1)),
        F.lit("/"),
        F.lit(_ESCAPED_SLASH),
    )
    logical_path = F.concat(F.regexp_replace(path, _PART_FILE_PATTERN, ""), name)
    return listing_df.filter(~path.rlike(_METADATA_PATH_PATTERN)).select(
        logical_path.alias("file_path"), "*"
    )


def read_manifest_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a full or filtered manifest. Every file gets a row, even if it has since been deleted.

    Large files yield one row per chunk and Spark output one row per part file, each including the header.
    Only CSV files are opened. A file that is missing or contains invalid UTF-8 yields a single row with null text,
    regardless of its size. Any other I/O error fails the task.
    """
    size = F.col("size")
    is_csv = F.col("file_path").endswith(".csv")
    to_read_df = manifest_df.filter(is_csv & (size > 0))
    num_files, total_bytes, max_size = to_read_df.agg(
        F.count("*"), F.sum(size + _OPENING_BYTES), F.max(size)
    ).first()
    dfs = [
        manifest_df.filter(~is_csv | (size == 0)).select(
            "file_path", F.when(is_csv, "").alias("file_text")
        )
    ]
    if num_files:
        num_tasks = max(
            total_bytes // _TASK_BYTES + 1,
            min(num_files, manifest_df.sparkSession.sparkContext.defaultParallelism),
        )
        direct_read = is_reachable_folder(
            filesystem.qualify_path(manifest_df.sparkSession, folder)
        )
        small_df = to_read_df.filter(size <= PIECE_BYTES)
        large_df = to_read_df.filter(size > PIECE_BYTES)
        dfs.append(
            _decode_contents(
                _read_contents(small_df, num_tasks)
                if direct_read
                else _scan_contents(small_df)
            )
        )
        if max_size > PIECE_BYTES:
            dfs.append(
                _decode_contents(
                    _chunk_large_files(
                        _read_lines(large_df, num_tasks)
                        if direct_read
                        else _scan_lines(large_df)
                    )
                )
            )
    return union_tables(*dfs)


def restore_slashes(name: Column) -> Column:
    """Unescape the slashes in a full or partial name extracted from a ``file_path``."""
    return F.replace(name, F.lit(_ESCAPED_SLASH), F.lit("/"))


def _read_contents(files_df: DataFrame, num_tasks: int) -> DataFrame:
    """Add each file's ``content`` using a UDF, so that files excluded by a downstream filter are never read."""

    @F.arrow_udf("binary")
    def read_files(locations: pa.Array) -> pa.Array:
        return pa.array(
            [read_file(location) for location in locations.to_pylist()], pa.binary()
        )

    return files_df.repartition(num_tasks).withColumn("content", read_files("location"))


def _read_lines(files_df: DataFrame, num_tasks: int) -> DataFrame:
    """Read byte ranges in parallel into rows of ``line`` and ``place`` (its offset). Missing files yield null lines."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                lines = dict(
                    read_lines(
                        row["location"], row["start"], row["start"] + PIECE_BYTES
                    )
                )
                if row["start"] == 0:
                    lines[0] = lines.get(0, b"").removeprefix(codecs.BOM_UTF8)
            except FileNotFoundError:
                lines = {row["start"]: None}
            if lines:
                path_cols = {
                    name: pa.repeat(row[name], len(lines))
                    for name in ("file_path", "location")
                }
                yield pa.record_batch(
                    path_cols
                    | {
                        "place": list(lines),
                        "line": pa.array(lines.values(), pa.binary()),
                    }
                )

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(PIECE_BYTES))
    )
    ranges_df = files_df.select(
        "file_path", "location", start_offsets.alias("start")
    ).repartition(num_tasks)
    return ranges_df.mapInArrow(
        read_ranges, "file_path string, location string, place long, line binary"
    )


def _scan_contents(files_df: DataFrame) -> DataFrame:
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _scan(
        files_df,
        files_df.sparkSession.read.format("binaryFile").schema(schema),
        F.col("content"),
    )


def _scan_lines(files_df: DataFrame) -> DataFrame:
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    reader = (
        files_df.sparkSession.read.format("text")
        .schema("line string")
        .option("lineSep", "\n")
    )
    return _scan(files_df, reader, position, F.col("line"))


def _scan(files_df: DataFrame, reader: DataFrameReader, *columns: Column) -> DataFrame:
    """Add ``columns`` using a Spark reader, for storage that tasks cannot open directly. Skipped files get nulls."""
    existing_paths = (
        row.location
        for row in files_df.toLocalIterator()
        if filesystem.exists(files_df.sparkSession, row.location)
    )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in existing_paths
    ]
    scan_df = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True).load(
        escaped_paths
    )
    keyed_df = scan_df.select(
        _percent_decode(
            F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        ).alias("key"),
        *columns,
    )
    return files_df.withColumn(
        "key", F.regexp_replace("location", _SCHEME_AND_HOST, "")
    ).join(keyed_df, "key", "left")


def _chunk_large_files(lines_df: DataFrame) -> DataFrame:
    """Return the ``content`` of large files in chunks. Unreadable or blank files yield a single row."""
    file_key = F.struct("file_path", "location").alias("file_path")
    line = F.col("line")
    lines_df = materialize(lines_df.select(file_key, "place", line.cast("string")))
    is_readable = F.bool_and(line.isNotNull() & F.is_valid_utf8(line))
    is_blank = F.bool_and(line.isin("", "\r"))
    status_df = lines_df.groupBy("file_path").agg(
        is_readable.alias("readable"), is_blank.alias("blank")
    )
    unsplit_df = status_df.filter("NOT readable OR blank").select(
        "file_path", F.when(F.col("readable"), "")
    )
    chunks_df = split_into_chunks(
        filter_by_keys(lines_df, unsplit_df.select("file_path"), negate=True),
        PIECE_BYTES,
    )
    return chunks_df.union(unsplit_df).select(
        "file_path.file_path", F.col("file_text").alias("content")
    )


def _decode_contents(files_df: DataFrame) -> DataFrame:
    raw = F.col("content").cast("string")
    text = F.when(
        raw.startswith("\N{BYTE ORDER MARK}"), F.substr(raw, F.lit(2))
    ).otherwise(raw)
    return files_df.select("file_path", F.try_validate_utf8(text).alias("file_text"))


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Plus signs are preserved, as they only mean a space in query strings."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
