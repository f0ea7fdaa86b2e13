"""Confidence-threshold signals and daily statistics. Relevance uses an extra candidate label instead of keywords."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions import votes
from crowdtide.functions.numbers import percent_of, round_half_even
from crowdtide.functions.text import TITLE_MARKER, concat_text, strip
from crowdtide.models.text import Scorer
from crowdtide.operators.profiling import SKETCH_ACCURACY
from crowdtide.operators.scoring import classify_zero_shot
from crowdtide.operators.series import Series
from crowdtide.operators.skew import aggregate_with_medians
from crowdtide.operators.tables import compute_once
from crowdtide.operators.timeseries import (
    daily_changes,
    rolling_means,
    rolling_volatility,
)

CONFIDENCE_THRESHOLD = 0.4
MIN_TEXT_LENGTH = 5

CHOICES = ("buy", "sell", "hold")
SCORES = tuple(f"{choice}_score" for choice in CHOICES)
SPREAD_MEASURES = (*SCORES, "signal_confidence", "signal_direction", "signal_strength")
MEASURES = (*SPREAD_MEASURES, "buy_sell_ratio")

SUBREDDIT_DAYS = Series(("subreddit",), "post_date")


def threshold_signals(
    posts: DataFrame,
    scorer: Scorer,
    threshold: float = CONFIDENCE_THRESHOLD,
    text_column: str | None = None,
) -> DataFrame:
    """Flag posts as ``is_trading_relevant`` when the model predicts buy, sell or hold with enough confidence.

    Scores and signal metrics are null for irrelevant posts. The input text is the title and body unless
    ``text_column`` is set. Text that is too short or fails to score is marked irrelevant with confidence 0.
    """
    labels = lexicon.THRESHOLD_CANDIDATES
    if text_column:
        text = F.when(
            F.length(strip(F.col(text_column))) >= MIN_TEXT_LENGTH, F.col(text_column)
        )
    else:
        text = concat_text(F.col("title"), F.col("selftext"), TITLE_MARKER)
    signal = votes.threshold_signal(F.col("top_label"), F.col("top_score"), threshold)
    classified = compute_once(
        classify_zero_shot(posts, text, scorer, labels), predicted_signal=signal
    )

    is_relevant = F.col("predicted_signal").isNotNull()
    scored = classified.withColumns(
        {
            "is_trading_relevant": is_relevant,
            "top_label": F.coalesce("top_label", F.lit(labels[-1])),
            "signal_confidence": F.coalesce("top_score", F.lit(0.0)),
            **{
                name: F.when(is_relevant, F.col("scores")[index])
                for index, name in enumerate(SCORES)
            },
        }
    )
    metrics = votes.signal_metrics(F.col("buy_score"), F.col("sell_score"))
    return scored.withColumns(metrics).drop("scores", "ranked_labels", "top_score")


def daily_score_stats() -> dict[str, Column]:
    """Return aggregate expressions for daily score counts, means and sample standard deviations."""
    means = {f"{name}_mean": F.avg(name) for name in MEASURES}
    stddevs = {f"{name}_std": F.stddev_samp(name) for name in SPREAD_MEASURES}
    return {
        "total_trading_posts": F.count("*"),
        "buy_score_count": F.count("buy_score"),
        **means,
        **stddevs,
    }


def daily_signal_mix() -> dict[str, Column]:
    """Return aggregate expressions for daily post counts per signal."""
    return {
        f"{choice}_count": F.count_if(F.col("predicted_signal") == choice)
        for choice in CHOICES
    }


def overall_signal_mix(signals: DataFrame) -> DataFrame:
    """Return a single row with total, relevant and per-signal post counts."""
    counts = {
        "total_posts": F.count("*"),
        "relevant_posts": F.count_if("is_trading_relevant"),
        **daily_signal_mix(),
    }
    return signals.agg(*(count.alias(name) for name, count in counts.items()))


def daily_signal_summary(
    signals: DataFrame,
    keys: Sequence[str] = ("subreddit", "post_date"),
    *,
    stored: bool = False,
) -> DataFrame:
    """Aggregate relevant posts into daily score statistics (4 decimals), signal mix and ``net_bullish_sentiment``.

    Set ``stored`` if rereading the signals does not rerun inference, to skip materializing them for the median passes.
    """
    relevant_posts = signals.filter("is_trading_relevant").select(
        *keys, "predicted_signal", *MEASURES
    )
    daily_stats = aggregate_with_medians(
        relevant_posts,
        keys,
        daily_score_stats() | daily_signal_mix(),
        MEASURES,
        stored=stored,
    )
    stat_columns = [
        f"{name}_{stat}" for name in MEASURES for stat in ("mean", "median", "std")
    ]
    summary = daily_stats.select(
        *keys,
        "total_trading_posts",
        "buy_score_count",
        *(
            round_half_even(F.col(name)).alias(name)
            for name in stat_columns
            if name in daily_stats.columns
        ),
        *(f"{choice}_count" for choice in CHOICES),
        *(
            percent_of(F.col(f"{c}_count"), F.col("total_trading_posts")).alias(
                f"{c}_pct"
            )
            for c in CHOICES
        ),
    )
    return summary.withColumn(
        "net_bullish_sentiment", F.col("buy_pct") - F.col("sell_pct")
    )


def signal_trends(
    summary: DataFrame, series: Series = SUBREDDIT_DAYS, spans: Sequence[int] = (3, 7)
) -> DataFrame:
    """Compute moving averages, daily changes and volatility from the daily summary. Spans are in rows, not days."""
    direction_column = "signal_direction_mean"
    mean_columns = {
        "buy_pct": "buy_pct",
        "sell_pct": "sell_pct",
        "sentiment": direction_column,
    }
    change_columns = {
        "sentiment_change": direction_column,
        "bullish_sentiment_change": "net_bullish_sentiment",
    }
    trends = rolling_means(summary, series, mean_columns, spans)
    trends = daily_changes(trends, series, change_columns)
    trends = rolling_volatility(
        trends, series, {"sentiment_volatility": direction_column}, max(spans)
    )
    return trends.drop(
        *(name for name in summary.columns if name not in series.row_key)
    )


def approx_score_medians(
    signals: DataFrame, keys: Sequence[str] = ("post_date",)
) -> DataFrame:
    """Compute the daily count and approximate median scores of relevant posts, using a mergeable sketch."""
    medians = [
        F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(f"{name}_median")
        for name in SCORES
    ]
    return (
        signals.filter("is_trading_relevant")
        .groupBy(*keys)
        .agg(F.count("*").alias("total_trading_posts"), *medians)
    )
