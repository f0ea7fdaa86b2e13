"""Incrementally update sentiment and signals as posts arrive.

Aggregation reuses the batch operators, and late posts are never dropped. If the model fails on a post, the stream
stops before that batch is written, and a restart replays it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crowdtide import schemas
from crowdtide.models.text import Scorer, CachedScorer
from crowdtide.operators import sentiment, signals
from crowdtide.streaming.runner import LiveTable
from crowdtide.streaming.sums import Summarize, maintain_aggregates


def stream_hourly_sentiment(
    posts: DataFrame, scorer: Scorer, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the six sentiment indices per coin and hour in a table under ``folder``."""
    keys = ("symbol", "hour_ts")
    path = f"{folder}/hourly_sentiment"
    stream, aggregate = _build_scoring_stages(
        posts,
        scorer,
        lambda df: sentiment.score_by_hour(df, scorer),
        sentiment.sentiment_sums,
    )
    query, read = maintain_aggregates(
        stream, keys, aggregate, sentiment.with_indices, path, interval
    )
    return LiveTable(
        query, lambda: read().select(*keys, "posts", *schemas.SENTIMENT_INDICES)
    )


def stream_daily_signals(
    posts: DataFrame,
    model: str,
    scorer: Scorer,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each subreddit's daily signal in a table under ``folder``."""
    scorers = {model: scorer}
    path = f"{folder}/daily_signals_{model}"
    stream, aggregate = _build_scoring_stages(
        posts,
        scorer,
        lambda df: signals.dated_post_signals(df, scorers),
        signals.daily_signal_sums,
    )
    query, read = maintain_aggregates(
        stream, signals.DAY_KEYS, aggregate, signals.with_daily_signal, path, interval
    )
    return LiveTable(
        query, lambda: read().select(*signals.DAY_KEYS, *signals.DAY_VALUES)
    )


def _build_scoring_stages(
    posts: DataFrame,
    scorer: Scorer,
    score: Callable[[DataFrame], DataFrame],
    aggregate: Summarize,
) -> tuple[DataFrame, Summarize]:
    """Return the input stream and its per-batch aggregation function, with ``score`` applied in one of the two.

    A cached scorer reads and updates its cache once per micro-batch. Any other scorer runs in the streaming query
    plan, where its model stays loaded between batches.
    """
    if isinstance(scorer, CachedScorer):
        return posts, lambda batch, keys: aggregate(score(batch), keys)
    return score(posts), aggregate
