"""Ingestion jobs for forum listings, raw snapshot files and analysts' CSV files."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.errors import EmptyInputError
from crowdtide.functions.times import COLLECTOR_ZONE, SNAPSHOT_FOLDER, utc_date
from crowdtide.operators import indicators, resampling, threads
from crowdtide.operators.sentiment import READING_KEYS
from crowdtide.operators.series import DAILY, HOURLY
from crowdtide.operators.tables import latest_by, row_counts, union_tables
from crowdtide.runtime import run_in_parallel, materialize, output_folder
from crowdtide.sources import filesystem, folders, market, sinks, snapshots
from crowdtide.sources.series_tables import SERIES_TABLES, append_new_rows, compact
from crowdtide.sources.tables import load_files, load_table

log = logging.getLogger(__name__)

_POST_CONTENT = ("title", "selftext", "score", "flair")


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched submissions and their top-level comments into post rows."""
    submissions = threads.deduplicate_submissions(
        load_table(spark, data_dir, "submissions")
    )
    posts = threads.flatten_threads(
        submissions, load_table(spark, data_dir, "thread_comments")
    )
    return posts.select(
        "is_comment", "source_id", "submission_id", "subreddit", *_POST_CONTENT
    )


def newest_submissions(
    spark: SparkSession, data_dir: str, *, count: int = threads.LISTING_SIZE
) -> DataFrame:
    """List the latest submissions of every subreddit, ranked as in its "new" listing."""
    ranked = threads.newest_submissions(
        threads.deduplicate_submissions(load_table(spark, data_dir, "submissions")),
        count,
    )
    return ranked.select(
        "subreddit", "listing_rank", "submission_id", "created_ts", "title", "score"
    )


def collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = threads.LISTING_SIZE,
    zone: str = COLLECTOR_ZONE,
) -> DataFrame:
    """Write one snapshot of each subreddit's latest threads to the landing folder ``reddit_data``.

    Meant to run on a schedule with the same ``output_dir``: earlier snapshots are retained and unchanged ones are not
    rewritten. A snapshot that has changed under the same name, as when only comments arrive, goes to ``revisions``.
    """
    submissions = threads.deduplicate_submissions(
        load_table(spark, data_dir, "submissions")
    )
    posts = threads.build_snapshots(
        submissions, load_table(spark, data_dir, "thread_comments"), count, zone
    )
    posts = materialize(
        posts.select(
            "file_name", "subreddit", "is_comment", "source_id", *_POST_CONTENT
        )
    )
    snapshots.write_snapshots(
        posts, f"{output_folder(spark, output_dir)}/{SNAPSHOT_FOLDER}"
    )
    return posts


def audit_snapshot_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every raw snapshot file and count its valid and invalid records. Rejects go to ``quarantine``."""
    folder = output_folder(spark, output_dir, "quarantine")
    records = snapshots.parse_snapshot_records(
        load_files(spark, data_dir, "snapshot_files")
    )
    validation_results = materialize(
        records.select("file_path", "status", "is_good", "bad_record")
    )
    sinks.write_table(snapshots.rejects(validation_results), f"{folder}/quarantine")
    return snapshots.audit_files(validation_results)


def ingest_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    roots: Sequence[str] = snapshots.LANDING_ROOTS,
) -> DataFrame:
    """Load the snapshot files under several roots as posts tagged with their subreddit, source folder and file.

    Writes ``posts`` by subreddit, ``quarantine``, and row counts by subreddit and by folder. A missing root or a
    corrupt file never fails the job.
    """
    folder = output_folder(spark, output_dir, "posts", "quarantine", "reports")
    records = materialize(
        snapshots.parse_snapshot_records(
            load_files(spark, data_dir, "snapshot_files", roots)
        )
    )
    posts = snapshots.read_posts(records)
    counts = {
        "by_subreddit": posts.groupBy("subreddit").count(),
        "by_folder": posts.groupBy("source_path").count(),
    }
    run_in_parallel(
        spark,
        lambda: sinks.write_by_subreddit(posts, f"{folder}/posts"),
        lambda: sinks.write_table(snapshots.rejects(records), f"{folder}/quarantine"),
        lambda: sinks.write_reports(folder, counts),
        lambda: _warn_about_missing_roots(records, roots),
    )
    return posts


def read_price_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read daily and hourly price files of any layout into one typed table in UTC.

    Empty files and records without a valid timestamp go to ``quarantine``.
    """
    folder = output_folder(spark, output_dir, "quarantine")
    records = materialize(
        market.price_records(_load_market_files(spark, data_dir, market.PRICE_ROOT))
    )
    sinks.write_table(market.rejects(records), f"{folder}/quarantine")
    return market.read_bars(records)


def read_signal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of saved daily signals into one long-format table, by coin and model."""
    return market.read_signal_tables(
        _load_market_files(spark, data_dir, market.SIGNAL_ROOT)
    )


def read_performance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every coin's daily price performance, accepting either name for the performance column."""
    return market.read_performance(
        _load_market_files(spark, data_dir, market.PERFORMANCE_ROOT)
    )


def import_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    roots: Sequence[str] = snapshots.LANDING_ROOTS,
) -> DataFrame:
    """Convert folders of CSV files into a data folder for the other jobs, and return each table's row count.

    Writes ``snapshot_posts``, ``hourly_bars``, ``sentiment_history`` and ``daily_bars``, the last with trend labels
    derived from the prices. Bars and readings are deduplicated, keeping the last record in the file, and sub-hourly
    bars are resampled to hourly. Unreadable input goes to ``quarantine``, and empty tables are not written.
    """
    folder = output_folder(spark, output_dir, "snapshot_posts.parquet", "quarantine")
    post_records, price_records, sentiment_records = run_in_parallel(
        spark,
        lambda: _with_row_id(
            snapshots.parse_snapshot_records(
                load_files(spark, data_dir, "snapshot_files", roots)
            )
        ),
        lambda: _with_row_id(
            market.price_records(_load_market_files(spark, data_dir, market.PRICE_ROOT))
        ),
        lambda: _with_row_id(
            market.sentiment_records(
                _load_market_files(spark, data_dir, market.SENTIMENT_ROOT)
            )
        ),
    )
    rejected = union_tables(
        snapshots.rejects(post_records),
        *map(market.rejects, (price_records, sentiment_records)),
    )
    sinks.write_table(rejected, f"{folder}/quarantine")

    bars = market.read_bars(price_records)
    is_daily = F.col("bar_interval") == "1d"
    daily_bars = latest_by(
        bars.filter(is_daily).withColumn("bar_date", utc_date(F.col("ts"))),
        DAILY.row_key,
        "row_id",
    )
    tables = {
        "snapshot_posts": snapshots.read_posts(post_records, keep=["row_id"]),
        "hourly_bars": resampling.resample(
            latest_by(bars.filter(~is_daily), HOURLY.row_key, "row_id"), "1h"
        ),
        "daily_bars": daily_bars,
        "sentiment_history": latest_by(
            market.accepted(sentiment_records), READING_KEYS, "row_id"
        ),
    }

    def save_table(name: str) -> DataFrame:
        df = tables[name]
        if df.isEmpty():
            return df
        if name == "daily_bars":
            df = indicators.with_settled_labels(df, DAILY)
        output_df = df.withColumns(
            dict.fromkeys(["landed_at", "fetched_at"], F.current_timestamp())
        )
        sinks.write_table(
            output_df.select(*schemas.TABLE_SCHEMAS[name].names),
            f"{folder}/{name}.parquet",
            "parquet",
        )
        return load_table(spark, folder, name)

    return row_counts(
        dict(
            zip(
                tables,
                run_in_parallel(spark, *(partial(save_table, name) for name in tables)),
            )
        )
    )


def import_labelled_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of daily price files that already contain trend labels, each named <symbol>.csv.

    Stores them as ``daily_bars``, so that ``output_dir`` is a data folder for the daily training jobs. A Train_label
    other than 1 to 4 becomes null and is never derived from the prices. For duplicate dates in a file, the last record
    is kept. Every file and record that cannot be loaded goes to ``quarantine``.
    """
    folder = output_folder(spark, output_dir, "daily_bars.parquet", "quarantine")
    records = _with_row_id(market.labelled_price_records(_read_folder(spark, data_dir)))
    sinks.write_table(market.rejects(records), f"{folder}/quarantine")
    bars = latest_by(
        market.read_bars(records).withColumn("bar_date", utc_date(F.col("ts"))),
        DAILY.row_key,
        "row_id",
    )
    output_df = bars.withColumn("fetched_at", F.current_timestamp()).select(
        *schemas.TABLE_SCHEMAS["daily_bars"].names
    )
    sinks.write_table(output_df, f"{folder}/daily_bars.parquet", "parquet")
    return load_table(spark, folder, "daily_bars").drop("fetched_at")


def import_intraday_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of hourly or sub-hourly price files, each named <symbol>.csv, and resample them to hourly bars.

    Stores them as ``hourly_bars``, so that ``output_dir`` is a data folder for the hourly jobs. Each row includes the
    interval and count of its source bars, and whether they cover the full hour. For duplicate timestamps in a file,
    the highest-volume bar is kept. Every file and record that cannot be loaded goes to ``quarantine``.
    """
    folder = output_folder(spark, output_dir, "hourly_bars.parquet", "quarantine")
    records = materialize(market.intraday_price_records(_read_folder(spark, data_dir)))
    sinks.write_table(market.rejects(records), f"{folder}/quarantine")
    max_volume_bar = F.max(F.struct(*reversed(schemas.BAR_VALUES))).alias("bar")
    bars = (
        market.read_bars(records)
        .groupBy(*HOURLY.row_key)
        .agg(max_volume_bar)
        .select(*HOURLY.row_key, "bar.*")
    )
    hourly_bars = resampling.resample_to_hourly(bars)
    path = f"{folder}/hourly_bars.parquet"
    sinks.write_table(
        hourly_bars.withColumn("fetched_at", F.current_timestamp()), path, "parquet"
    )
    return sinks.read_dataset(spark, path, hourly_bars.schema, "parquet")


def store_series_by_symbol(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(SERIES_TABLES),
    buckets: int | None = None,
) -> DataFrame:
    """Append bars and readings to tables that are bucketed by symbol and sorted by time, and count each symbol's rows.

    ``output_dir`` becomes a data folder from which the series jobs read each coin without a shuffle. Later batches
    only add files to the buckets of their own coins. ``buckets`` defaults to the number of cores, and only
    ``compact_series_tables`` changes it later.
    """
    names = _unique_table_names(tables)
    folder = output_folder(spark, output_dir)

    def append_to_table(name: str) -> DataFrame:
        stored = append_new_rows(
            load_table(spark, data_dir, name), folder, name, buckets
        ).read()
        counts = stored.groupBy("symbol").agg(
            F.count_distinct(*SERIES_TABLES[name]).alias("row_count")
        )
        return counts.select(F.lit(name).alias("name"), "*")

    return union_tables(
        *run_in_parallel(spark, *(partial(append_to_table, name) for name in names))
    )


def compact_series_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(SERIES_TABLES),
    buckets: int | None = None,
) -> DataFrame:
    """Compact bars and readings, dropping superseded and duplicate rows, and count each symbol's rows before and after.

    Every batch leaves a small file in each bucket that it touches. ``output_dir`` becomes a data folder with one
    sorted file per bucket, which gives every series job the same results and supports further appends. Set ``buckets``
    to rebucket a table that has grown. The source is not modified, so concurrent readers are unaffected.
    """
    names = _unique_table_names(tables)
    folder = output_folder(spark, output_dir, *(f"{name}.parquet" for name in names))

    def compact_table(name: str) -> DataFrame:
        versions = (
            load_table(spark, data_dir, name),
            compact(spark, data_dir, folder, name, buckets).read(),
        )
        before, after = (df.groupBy("symbol").count() for df in versions)
        counts = before.toDF("symbol", "rows_before").join(
            after.toDF("symbol", "rows_after"), "symbol", "left"
        )
        return counts.select(F.lit(name).alias("name"), "*")

    return union_tables(
        *run_in_parallel(spark, *(partial(compact_table, name) for name in names))
    )


def _unique_table_names(tables: Sequence[str]) -> list[str]:
    if not tables or not SERIES_TABLES.keys() >= set(tables):
        raise ValueError(f"Name some of the tables {', '.join(SERIES_TABLES)}.")
    return list(dict.fromkeys(tables))


def _read_folder(spark: SparkSession, folder: str) -> DataFrame:
    if not filesystem.exists(spark, folder):
        raise EmptyInputError(f"There is no folder {folder}.")
    return folders.read_folder(spark, folder)


def _load_market_files(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return load_files(spark, data_dir, "market_files", [root])


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` that increases within each file. Checkpointing keeps it stable across task retries."""
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


def _warn_about_missing_roots(records: DataFrame, roots: Sequence[str]) -> None:
    counts_per_root = F.array(
        *(F.count_if(F.col("file_path").startswith(f"{root}/")) for root in roots)
    )
    for root, row_count in zip(roots, records.agg(counts_per_root).first()[0]):
        if not row_count:
            log.warning("The root %s is missing or holds no files.", root)
