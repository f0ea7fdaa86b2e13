"""Snapshot files: one CSV of posts per subreddit and collection run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.functions.numbers import all_of
from crowdtide.functions.paths import path_dirname, path_basename, subreddit_from_path
from crowdtide.functions.times import SNAPSHOT_FOLDER, parse_date
from crowdtide.operators.skew import filter_by_keys
from crowdtide.runtime import materialize
from crowdtide.sources import filesystem, sinks
from crowdtide.sources.csv_files import parse_csv_records
from crowdtide.sources.folders import build_manifest, restore_slashes

# Landing folders for snapshots, the root of the dated batches, and the price files to skip in those folders.
LANDING_ROOTS = (SNAPSHOT_FOLDER, "ETH", "BTC")
BATCH_ROOT = "batches"
SKIPPED_NAMES = ("BTC_prices.csv", "ETH_preprocessed.csv")

REQUIRED_COLUMNS = ("title", "selftext", "is_comment", "score")

# In order of precedence: if a file's splits have different statuses, the first one listed applies.
_STATUSES = ("ignored", "unreadable", "bad_header", "ok", "empty")

_DATED_PATH = rf"^{BATCH_ROOT}/([^/]+)/([^/]+)/([^/]+)\z"


def parse_snapshot_records(
    files: DataFrame, skip_names: Sequence[str] = SKIPPED_NAMES
) -> DataFrame:
    """Parse and validate snapshot files and their records. Malformed files never raise an error.

    ``status`` is the file-level result: ignored, unreadable, empty, bad_header or ok. In an ok file, valid records
    have ``is_good`` set and invalid ones keep their raw text in ``bad_record``. Every file yields at least one row.
    """
    file_name = path_basename(F.col("file_path"))
    header = F.col("header")
    status = F.col("status")
    is_ignored = ~file_name.endswith(".csv") | file_name.isin(*skip_names)
    read_status = F.when(is_ignored, "ignored").when(
        F.col("file_text").isNull(), "unreadable"
    )
    tagged_files = files.withColumns(
        {"status": read_status, "file_text": F.when(~is_ignored, F.col("file_text"))}
    )

    has_columns = all_of(
        F.array_contains(header, column) for column in REQUIRED_COLUMNS
    )
    header_status = (
        F.when(header.isNull(), "empty").when(has_columns, "ok").otherwise("bad_header")
    )
    records = parse_csv_records(tagged_files, schemas.SNAPSHOT_CSV).withColumn(
        "status", F.coalesce(status, header_status)
    )

    is_valid = (
        F.col("well_formed") & ~F.col("mistyped") & F.col("is_comment").isNotNull()
    )
    validation_cols = {
        "is_good": (status == "ok") & is_valid,
        "bad_record": F.when((status == "ok") & ~is_valid, F.col("record")),
    }
    return records.withColumns(validation_cols).drop(
        "header", "record", "well_formed", "mistyped"
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its status and its counts of valid and invalid records."""
    statuses = F.lit(list(_STATUSES))
    status = F.element_at(
        statuses, F.min(F.array_position(statuses, F.col("status"))).cast("int")
    )
    return records.groupBy("file_path").agg(
        status.alias("status"),
        F.count_if("is_good").alias("good_rows"),
        F.count("bad_record").alias("bad_rows"),
    )


def rejects(records: DataFrame) -> DataFrame:
    """Return the rows to quarantine: invalid records, and files that are unreadable, empty or have a bad header."""
    status = F.col("status")
    return records.filter(
        F.col("bad_record").isNotNull() | ~status.isin("ok", "ignored")
    ).select(
        "file_path",
        F.when(status == "ok", "bad_record").otherwise(status).alias("problem"),
        F.col("bad_record").alias("record"),
    )


def read_posts(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid records as posts with their subreddit, folder and file name, plus any columns in ``keep``."""
    path = F.col("file_path")
    return records.filter("is_good").select(
        *keep,
        restore_slashes(subreddit_from_path(path)).alias("subreddit"),
        path_dirname(path).alias("source_path"),
        restore_slashes(path_basename(path)).alias("file_name"),
        *schemas.SNAPSHOT_CSV.names,
    )


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep files at ``batches/<symbol>/<snap_date>/<file_name>`` with a valid date, and add those three columns."""
    symbol, date, file_name = (
        F.regexp_extract("file_path", _DATED_PATH, group) for group in (1, 2, 3)
    )
    dated_files = files.withColumns(
        {"symbol": symbol, "snap_date": parse_date(date), "file_name": file_name}
    )
    return dated_files.filter(F.col("snap_date").isNotNull())


def read_snapshots(files: DataFrame) -> DataFrame:
    """Parse the files in the dated batch folders with ``parse_snapshot_records``."""
    return parse_snapshot_records(filter_dated_files(files))


def write_snapshots(posts: DataFrame, folder: str) -> None:
    """Write one CSV per ``file_name`` to a folder without overwriting existing snapshots.

    New content for an existing file name goes to a numbered run folder under ``revisions``. To detect changes, the
    digest of every written snapshot is stored in the table ``<folder>_digests``.
    """
    spark = posts.sparkSession
    columns = schemas.SNAPSHOT_CSV.names
    digests_path = f"{folder}_digests"
    digest = F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28, 0)"))
    digests = posts.groupBy("file_name").agg(digest.alias("digest"))
    if filesystem.exists(spark, digests_path):
        digests = digests.subtract(
            sinks.read_dataset(spark, digests_path, digests.schema, "parquet")
        )
    new_posts = posts
    if filesystem.exists(spark, folder):
        file_names = build_manifest(spark, folder).select(
            restore_slashes(F.col("file_path")).alias("file_name")
        )
        existing = materialize(file_names)
        digests = materialize(digests)
        new_posts = filter_by_keys(posts, existing, negate=True)
        revised_posts = filter_by_keys(
            posts, existing.join(digests, "file_name", "semi")
        )
        if not revised_posts.isEmpty():
            # Readers only derive the subreddit from the file name inside a folder named SNAPSHOT_FOLDER.
            run_folder = f"{sinks.next_run_folder(spark, f'{folder}/revisions')}/{SNAPSHOT_FOLDER}"
            sinks.write_files(revised_posts, run_folder, F.col("file_name"), columns)
    sinks.write_files(new_posts, folder, F.col("file_name"), columns, append=True)
    sinks.write_table(digests, digests_path, "parquet", append=True)
