"""Jobs that score post sentiment and aggregate it to one row per snapshot.

They use the transformer at ``models/sentiment`` in the data directory, falling back to the linear 'sentiment' model in
the weights table. Pass ``scorer`` to use a custom model instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.models.text import SENTIMENT_MODEL, Scorer, may_fail
from crowdtide.models.transformer import TransformerClassifier
from crowdtide.operators import sentiment
from crowdtide.operators.sentiment import READING_KEYS
from crowdtide.operators.tables import union_tables
from crowdtide.plans.inputs import require_transformer_dir, sentiment_scorer
from crowdtide.runtime import materialize, output_folder
from crowdtide.sources import filesystem, readings, sinks, snapshots
from crowdtide.sources.tables import load_files, load_posts, load_table

log = logging.getLogger(__name__)

_PROBABILITIES = [
    f"{label}{suffix}"
    for suffix in ("", "_prefix")
    for label in lexicon.SENTIMENT_LABELS
]


def mask_sentiment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's plain and coin-prefixed model inputs, with mentions and URLs masked."""
    return sentiment.with_sentiment_texts(load_posts(spark, data_dir)).select(
        "row_id", "plain_text", "prefixed_text"
    )


def score_post_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = SENTIMENT_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score each post's sentiment with and without a prefix that frames it as a price outlook for its coin.

    Unless the model is linear, the result includes an ``error`` column for posts that failed scoring.
    """
    resolved_scorer = sentiment_scorer(spark, data_dir, scorer, model)
    scored_df = sentiment.score_sentiment(load_posts(spark, data_dir), resolved_scorer)
    error_cols = ["error"] if may_fail(resolved_scorer) else []
    return scored_df.select("row_id", *_PROBABILITIES, "top_label", *error_cols)


def transformer_sentiment_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score each post's plain and prefixed text using a pretrained sentiment transformer, with no fallback model.

    The model is loaded from ``model_dir``, which defaults to ``models/sentiment`` in the data directory.
    """
    model_path = require_transformer_dir(
        spark, model_dir or f"{data_dir}/models/{SENTIMENT_MODEL}"
    )
    return score_post_sentiment(
        spark, data_dir, scorer=TransformerClassifier(model_path)
    )


def snapshot_sentiment_indices(
    spark: SparkSession, data_dir: str, *, scorer: Scorer | None = None
) -> DataFrame:
    """Compute mean, vote-weighted and strongly positive sentiment indices per snapshot, for plain and prefixed text.

    Unless the model is linear, the result includes a ``failed_posts`` count. Failed posts are excluded from the indices.
    """
    resolved_scorer = sentiment_scorer(spark, data_dir, scorer)
    indices_df = sentiment.snapshot_sentiment(
        load_posts(spark, data_dir), resolved_scorer
    )
    return indices_df if may_fail(resolved_scorer) else indices_df.drop("failed_posts")


def batch_folder_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dates_per_save: int = 60,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score the date directories under ``batches``, write date-partitioned results, and merge them into one CSV dataset.

    Results are saved in batches of ``dates_per_save`` dates. Rerunning with the same ``output_dir`` skips completed
    (symbol, date) pairs, so an interruption loses at most one batch. A date is reprocessed if any of its files
    failed scoring.
    """
    if dates_per_save < 1:
        raise ValueError("A save must hold at least one date.")
    output_path = output_folder(spark, output_dir)
    results_table = readings.results_table(spark, output_path)
    is_rerun = filesystem.exists(spark, output_path)
    resolved_scorer = sentiment_scorer(spark, data_dir, scorer)
    files_df = snapshots.filter_dated_files(
        load_files(spark, data_dir, "snapshot_files", [snapshots.BATCH_ROOT])
    )
    pending_df = sentiment.pending_dates(
        files_df, readings.get_completed_dates(spark, output_path)
    )
    dates = results_table.periods_in(pending_df)
    for start in range(0, len(dates), dates_per_save):
        batch_dates = dates[start : start + dates_per_save]
        batch_df = pending_df.filter(
            F.col("snap_date").between(batch_dates[0], batch_dates[-1])
        )
        with readings.score_files(batch_df, resolved_scorer) as scored_files:
            saved_dates = scored_files.save(
                results_table, output_path, repeated=is_rerun
            )
        log.info(
            "Saved results for %d dates from %s to %s.",
            len(saved_dates),
            batch_dates[0],
            batch_dates[-1],
        )
    return readings.write_merged(results_table, output_path)


def pending_sentiment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (symbol, date) pairs that have snapshots but no sentiment results, with their file and post counts."""
    posts_df = load_table(spark, data_dir, "snapshot_posts")
    files_df = sentiment.with_snapshot_keys(
        posts_df.groupBy("subreddit", "source_path", "file_name").count()
    )
    daily_counts_df = files_df.groupBy("symbol", "snap_date").agg(
        F.count_distinct("source_path", "file_name").alias("files"),
        F.sum("count").alias("posts"),
    )
    return sentiment.pending_dates(
        daily_counts_df, load_table(spark, data_dir, "sentiment_history")
    )


def merge_sentiment_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Upsert missing snapshots into the sentiment history, without scoring or storing any file twice.

    The history is partitioned by date under ``output_dir``. Only partitions with new rows are rewritten, and the
    history is then merged into one CSV dataset. Snapshots that fail scoring are logged to ``failed_snapshots`` and
    retried on the next run.
    """
    output_path = output_folder(spark, output_dir)
    table = readings.history_table(spark, output_path)
    existing_df = table.read()
    source_history_df = load_table(spark, data_dir, "sentiment_history")
    imported_df = existing_df.filter(F.col("origin") == "history")
    missing_history_df = sentiment.normalize_history(source_history_df).join(
        imported_df, list(READING_KEYS), "left_anti"
    )
    resolved_scorer = sentiment_scorer(spark, data_dir, scorer)
    scored_df = sentiment.compute_new_readings(
        load_posts(spark, data_dir),
        union_tables(source_history_df, existing_df),
        resolved_scorer,
    )
    if may_fail(resolved_scorer):
        scored_df = materialize(scored_df)
        failed_df = scored_df.filter("failed_posts > 0").select(
            *READING_KEYS, "failed_posts"
        )
        sinks.write_table(failed_df, f"{output_path}/failed_snapshots", append=True)
        scored_df = scored_df.filter("failed_posts = 0")
    updates_df = union_tables(
        missing_history_df.withColumn("origin", F.lit("history")),
        scored_df.withColumn("origin", F.lit("new")),
    )
    log.info(
        "Updated %d dates of the history.", len(table.upsert(materialize(updates_df)))
    )
    return readings.write_merged(table, output_path)
