"""Streaming jobs that incrementally update a stored table.

Each job processes the available input and returns its table. Rerunning with the same ``output_dir`` resumes from the
checkpoint. Set ``every`` to a trigger interval, such as '5 minutes', to keep the job running. ``files_per_batch``
limits the number of files per micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdtide.models.bundle import load_artifacts
from crowdtide.models.text import Scorer
from crowdtide.plans import inputs
from crowdtide.plans.signals import DAILY_SIGNAL_COLUMNS
from crowdtide.runtime import output_folder
from crowdtide.sources import filesystem
from crowdtide.sources.ledger import FileLedger
from crowdtide.sources.snapshots import BATCH_ROOT
from crowdtide.sources.tables import (
    load_files,
    stream_files,
    stream_posts,
    stream_table,
)
from crowdtide.streaming import indicators, posts, predictions
from crowdtide.streaming.files import SnapshotIngestor


def stream_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score each snapshot file exactly once as it arrives in the dated batch directories.

    Files that fail scoring are reported and retried later. ``ledger`` tracks the status of each file.
    """
    source_dir = f"{data_dir}/snapshot_files"
    resolved_scorer = inputs.sentiment_scorer(spark, data_dir, scorer)
    ingestor = SnapshotIngestor(
        spark, resolved_scorer, output_folder(spark, output_dir)
    )
    if filesystem.exists(spark, source_dir):
        return ingestor.follow_folder(source_dir, every, files_per_batch).result()
    file_stream = stream_files(
        spark, data_dir, "snapshot_files", BATCH_ROOT, files_per_batch
    )
    load_existing_files = partial(
        load_files, spark, data_dir, "snapshot_files", [BATCH_ROOT]
    )
    return ingestor.follow_table(file_stream, load_existing_files, every).result()


def snapshot_file_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Process pending files in the dated batch directories and return each file's state: scored, rejected or failed."""
    folder = output_folder(spark, output_dir)
    stream_snapshot_files(spark, data_dir, output_dir=folder, scorer=scorer)
    return (
        FileLedger(spark, folder)
        .table.read()
        .select("file_path", "snap_date", "state", "problem", "attempts")
    )


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Update the sentiment indices per coin and hour as posts arrive.

    Posts count towards their event-time hour, however late they arrive. A model failure stops the stream.
    """
    post_stream = stream_posts(spark, data_dir, files_per_batch)
    resolved_scorer = inputs.sentiment_scorer(spark, data_dir, scorer)
    return posts.stream_hourly_sentiment(
        post_stream, resolved_scorer, output_folder(spark, output_dir), every
    ).result()


def stream_daily_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    model: str = inputs.DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Update each subreddit's daily trading signal as posts arrive.

    Posts count towards their event-time day, however late they arrive. A model failure stops the stream.
    """
    post_stream = stream_posts(spark, data_dir, files_per_batch)
    resolved_scorer = inputs.signal_scorer(spark, data_dir, model, scorer)
    stream = posts.stream_daily_signals(
        post_stream, model, resolved_scorer, output_folder(spark, output_dir), every
    )
    return stream.result().select(*DAILY_SIGNAL_COLUMNS)


def stream_bar_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each coin's latest Hull moving average and average true range as hourly bars arrive or are revised."""
    bar_stream = stream_table(spark, data_dir, "hourly_bars", files_per_batch)
    return indicators.stream_bar_indicators(
        bar_stream, output_folder(spark, output_dir), every
    ).result()


def stream_latest_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Refresh a coin's next-day prediction whenever one of its daily bars arrives or is revised.

    Serves the model bundle in ``bundle_dir``. If omitted, the first run bundles the saved trend model for reuse.
    """
    folder = output_folder(spark, output_dir)
    if bundle_dir is None:
        bundle_dir = f"{folder}/bundle"
        if not filesystem.exists(spark, bundle_dir):
            inputs.publish_trend_model(spark, data_dir, bundle_dir)
    bar_stream = stream_table(spark, data_dir, "daily_bars", files_per_batch)
    return predictions.stream_latest_prediction(
        bar_stream, load_artifacts(spark, bundle_dir), folder, every
    ).result()
