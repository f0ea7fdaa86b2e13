"""Score post sentiment and aggregate it into six indices per snapshot or hour."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import lexicon, schemas
from crowdtide.functions.numbers import array_argmax, choice_at_index, softmax_scores
from crowdtide.functions.text import coin_name, mask_tokens, outlook_prefix
from crowdtide.functions.times import (
    date_from_filename,
    hour_from_hhmm,
    hour_timestamp,
    pad_hhmm,
    time_from_filename,
)
from crowdtide.models.text import Scorer, StrictScorer
from crowdtide.operators.scoring import with_scoring_results
from crowdtide.operators.skew import filter_by_keys
from crowdtide.operators.tables import compute_once, null_non_finite

# A post is strongly positive above this probability.
STRONG_POSITIVE = 0.8

READING_KEYS = ("symbol", "snap_date", "file_name")
READING_COLUMNS = (*READING_KEYS, "snap_time", *schemas.SENTIMENT_INDICES)


def with_sentiment_texts(posts: DataFrame, subreddit: str = "subreddit") -> DataFrame:
    """Add the masked model inputs: ``plain_text`` (the body) and ``prefixed_text`` (with a prefix naming the coin)."""
    # The prefix ends in a space, so masking it separately is equivalent to masking the concatenated text.
    prefix = mask_tokens(F.col("_prefix"))
    text_cols = {
        "plain_text": mask_tokens(F.col("selftext")),
        "_prefix": outlook_prefix(F.lit(""), coin_name(F.col(subreddit))),
    }
    return (
        posts.withColumns(text_cols)
        .withColumn("prefixed_text", F.concat(prefix, "plain_text"))
        .drop("_prefix")
    )


def score_sentiment(
    posts: DataFrame,
    scorer: Scorer,
    subreddit: str = "subreddit",
    batch_size: int | None = None,
) -> DataFrame:
    """Add rounded ``<label>`` and ``<label>_prefix`` probabilities, the plain text's ``top_label``, and ``error``."""
    labels = lexicon.SENTIMENT_LABELS
    texts = {"_plain": F.col("plain_text"), "_prefixed": F.col("prefixed_text")}
    scored = with_scoring_results(
        with_sentiment_texts(posts, subreddit), [(scorer, texts)], labels, batch_size
    )
    plain_logits = F.col("_plain.logits")
    prefixed_logits = F.col("_prefixed.logits")
    return scored.select(
        *posts.columns,
        *(p.alias(label) for label, p in softmax_scores(plain_logits, labels).items()),
        *(
            p.alias(f"{label}_prefix")
            for label, p in softmax_scores(prefixed_logits, labels).items()
        ),
        choice_at_index(labels, array_argmax(plain_logits)).alias("top_label"),
        F.coalesce("_plain.error", "_prefixed.error").alias("error"),
    )


class WeightedMean(NamedTuple):
    """The per-post value and weight expressions that define a sentiment index."""

    value: Column
    weight: Column


def sentiment_mean(positive_prob: Column) -> WeightedMean:
    """Define the unweighted mean of the positive probability."""
    return WeightedMean(positive_prob, F.lit(1.0))


def sentiment_weighted(positive_prob: Column, score: Column) -> WeightedMean:
    """Define the vote-weighted mean of the positive probability. Posts without net upvotes have weight 1."""
    return WeightedMean(positive_prob, F.greatest(score, F.lit(1)).cast("double"))


def sentiment_strong_share(
    positive_prob: Column, threshold: float = STRONG_POSITIVE
) -> WeightedMean:
    """Define the share of posts whose positive probability is strictly above ``threshold``."""
    return WeightedMean((positive_prob > threshold).cast("double"), F.lit(1.0))


def sentiment_sums(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``posts``, ``failed_posts`` and each index's partial sums per group, all additive across batches."""
    means = {}
    for suffix in ("", "_prefix"):
        positive_prob = F.col(f"positive{suffix}")
        means[f"b_b1{suffix}"] = sentiment_mean(positive_prob)
        means[f"b_b2{suffix}"] = sentiment_weighted(positive_prob, F.col("score"))
        means[f"b_a4{suffix}"] = sentiment_strong_share(positive_prob)
    return scored.groupBy(*keys).agg(
        F.count("*").alias("posts"),
        F.count("error").alias("failed_posts"),
        *(
            F.sum(weight * value).alias(f"{name}_sum")
            for name, (value, weight) in means.items()
        ),
        *(
            F.sum(F.when(value.isNotNull(), weight)).alias(f"{name}_weight")
            for name, (value, weight) in means.items()
        ),
    )


def with_indices(sums: DataFrame) -> DataFrame:
    """Add the six indices to the output of ``sentiment_sums``."""
    indices = {
        name: F.col(f"{name}_sum") / F.col(f"{name}_weight")
        for name in schemas.SENTIMENT_INDICES
    }
    return sums.withColumns(indices)


def sentiment_indices(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``posts``, the six indices and ``failed_posts`` per group. The indices exclude failed posts."""
    return with_indices(sentiment_sums(scored, keys)).select(
        *keys, "posts", *schemas.SENTIMENT_INDICES, "failed_posts"
    )


def with_snapshot_keys(posts: DataFrame) -> DataFrame:
    """Add the ``symbol`` and ``snap_date`` keys to loaded posts, dropping posts from undated snapshots."""
    keyed = compute_once(
        posts,
        symbol=F.lower("subreddit"),
        snap_date=date_from_filename(F.col("file_name")),
    )
    return keyed.filter(F.col("snap_date").isNotNull())


def snapshot_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute one reading per loaded snapshot, including ``failed_posts``. File names are parsed after aggregation."""
    keys = ["symbol", "source_path", "file_name"]
    file_name = F.col("file_name")
    scored = score_sentiment(posts, scorer).withColumn("symbol", F.lower("subreddit"))
    return sentiment_indices(scored, keys).select(
        *keys,
        date_from_filename(file_name).alias("snap_date"),
        time_from_filename(file_name).alias("snap_time"),
        "posts",
        *schemas.SENTIMENT_INDICES,
        "failed_posts",
    )


def file_sentiment(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute one reading for each file in the dated batch folders that has at least one valid record."""
    scored = score_sentiment(records.filter("is_good"), scorer, subreddit="symbol")
    snap_time = time_from_filename(F.col("file_name")).alias("snap_time")
    readings = sentiment_indices(scored, ["file_path", *READING_KEYS])
    return readings.select(
        *READING_KEYS,
        snap_time,
        "posts",
        *schemas.SENTIMENT_INDICES,
        "file_path",
        "failed_posts",
    )


def score_by_hour(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Score posts whose snapshot has an hour, returning ``symbol``, ``hour_ts`` and the inputs to the indices.

    Supports streaming DataFrames. A model failure stops the query, because a skipped post cannot be added to its
    hourly aggregate later.
    """
    file_name = F.col("file_name")
    parsed = compute_once(
        posts, _date=date_from_filename(file_name), _time=time_from_filename(file_name)
    )
    timestamped = compute_once(
        parsed, hour_ts=hour_timestamp(F.col("_date"), hour_from_hhmm(F.col("_time")))
    )
    timestamped = timestamped.filter(F.col("hour_ts").isNotNull())
    scored = score_sentiment(timestamped, StrictScorer(scorer)).withColumn(
        "symbol", F.lower("subreddit")
    )
    return scored.select(
        "symbol", "hour_ts", "positive", "positive_prefix", "score", "error"
    )


def pending_dates(inputs: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the input rows whose symbol and date have not been processed yet."""
    return filter_by_keys(inputs, processed.select("symbol", "snap_date"), negate=True)


def normalize_history(history: DataFrame) -> DataFrame:
    """Pad times to HHMM, replace non-finite indices with null and deduplicate the stored readings."""
    padded = history.withColumn("snap_time", pad_hhmm(F.col("snap_time")))
    return (
        null_non_finite(padded, schemas.SENTIMENT_INDICES)
        .select(*READING_COLUMNS)
        .distinct()
    )


def compute_new_readings(
    posts: DataFrame, existing_readings: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute readings for dated snapshots missing from ``existing_readings``. Other posts are not scored.

    If a file was loaded from several folders, keep the copy whose ``source_path`` sorts first.
    """
    new_posts = filter_by_keys(
        with_snapshot_keys(posts), existing_readings.select(*READING_KEYS), negate=True
    )
    grouped_readings = snapshot_sentiment(new_posts, scorer).groupBy(
        *READING_KEYS, "snap_time"
    )
    value_cols = (*schemas.SENTIMENT_INDICES, "failed_posts")
    return grouped_readings.agg(
        *(F.min_by(name, "source_path").alias(name) for name in value_cols)
    )
