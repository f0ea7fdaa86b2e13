"""Jobs on hourly data: regular sentiment series, returns, indicators, trend labels and the hourly training set.

``zone`` is the time zone of the sentiment readings, and ``excluded_dates`` are the days whose readings are dropped.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdtide import schemas
from crowdtide.functions.times import COLLECTOR_ZONE
from crowdtide.models.text import Scorer, StrictScorer
from crowdtide.operators import (
    datasets,
    hourly,
    indicators,
    lead_lag,
    prices,
    sentiment,
)
from crowdtide.operators.hourly import PATCHY_DATES
from crowdtide.operators.series import Series
from crowdtide.operators.skew import filter_by_keys
from crowdtide.operators.tables import exclude_dates, split_by_time_range
from crowdtide.plans import ingestion, inputs
from crowdtide.runtime import materialize, output_folder
from crowdtide.sources.bars import upsert_bars, hourly_bars_table
from crowdtide.sources.tables import load_posts, load_series, load_table

log = logging.getLogger(__name__)


def missing_sentiment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours without a sentiment reading on each date, to find the days on which collection failed."""
    return hourly.missing_hours(load_series(spark, data_dir, "sentiment_history"))


def sentiment_coverage(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Count how many of each coin's hourly bars have measured rather than imputed sentiment."""
    bars, readings = (
        load_table(spark, data_dir, name)
        for name in ("hourly_bars", "sentiment_history")
    )
    return hourly.coverage(bars, readings, zone)


def sentiment_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = "UTC",
    max_lag: int = lead_lag.MAX_LAG_HOURS,
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Cross-correlate each sentiment index with hourly returns. A positive lag means that sentiment leads."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    readings = exclude_dates(
        load_series(spark, data_dir, "sentiment_history"), excluded_dates
    )
    return series.apply(
        partial(lead_lag.lead_lag, zone=zone, max_lag=max_lag), readings, bars
    )


def hourly_sentiment_grid(
    spark: SparkSession, data_dir: str, *, excluded_dates: Sequence[str] = PATCHY_DATES
) -> DataFrame:
    """Resample irregular sentiment readings to 24 hourly slots per date, forward-filling within each date."""
    return hourly.hourly_grid(
        exclude_dates(load_series(spark, data_dir, "sentiment_history"), excluded_dates)
    )


def hourly_sentiment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    gaps: str = "interpolate",
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Fill the remaining gaps in hourly sentiment and lag it by one row for use as model features."""
    readings = exclude_dates(
        load_series(spark, data_dir, "sentiment_history"), excluded_dates
    )
    return hourly.sentiment_features(readings, gaps=gaps)


def hourly_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every coin's bar-to-bar log returns of the OHLCV columns."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    return series.apply(prices.log_diffs, bars).drop(*schemas.BAR_VALUES)


def clip_bars_to_sentiment(
    spark: SparkSession, data_dir: str, *, excluded_dates: Sequence[str] = PATCHY_DATES
) -> DataFrame:
    """Filter each coin's hourly bars to the date range of its sentiment readings."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    readings = exclude_dates(
        load_series(spark, data_dir, "sentiment_history"), excluded_dates
    )
    return series.apply(hourly.clip_to_readings, bars, readings)


def join_price_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = "UTC",
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Join hourly log returns with lagged sentiment, whose times are interpreted in ``zone``, keeping complete rows."""
    return inputs.hourly_features(spark, data_dir, zone, excluded_dates)[0]


def posts_to_hourly_features(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = COLLECTOR_ZONE,
    excluded_dates: Sequence[str] = PATCHY_DATES,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Build hourly model features from raw posts and bars, converting snapshot times from ``zone`` to UTC.

    Posts from excluded dates or from subreddits without bars cannot affect the result, so they are not scored. A
    model error fails the job.
    """
    bars, series = inputs.hourly_bars(spark, data_dir)
    bar_symbols = load_table(spark, data_dir, "hourly_bars").select("symbol")
    posts = exclude_dates(
        sentiment.with_snapshot_keys(load_posts(spark, data_dir)), excluded_dates
    )
    strict_scorer = StrictScorer(inputs.sentiment_scorer(spark, data_dir, scorer))
    readings = materialize(
        sentiment.snapshot_sentiment(filter_by_keys(posts, bar_symbols), strict_scorer)
    )
    return series.apply(
        partial(hourly.hourly_features, zone=zone, excluded_dates=()), bars, readings
    )


def close_ema(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = (25, 50)
) -> DataFrame:
    """Compute exponential moving averages of every coin's hourly close over its full history."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    closes = indicators.filter_priced_bars(bars).select(*series.row_key, "close_price")
    return series.apply(
        lambda df, spec: indicators.ema(df, spec, "close_price", *spans), closes
    )


def hull_moving_average(
    spark: SparkSession, data_dir: str, *, span: int = indicators.HULL_SPAN
) -> DataFrame:
    """Compute a low-lag, Hull-style moving average of every coin's hourly close, and its gradient."""

    def compute_hull_ma(closes: DataFrame, spec: Series) -> DataFrame:
        return indicators.hull_gradient(
            indicators.hull_ma(closes, spec, span=span).drop("close_price"), spec
        )

    bars, series = inputs.hourly_bars(spark, data_dir)
    return series.apply(
        compute_hull_ma,
        indicators.filter_priced_bars(bars).select(*series.row_key, "close_price"),
    )


def average_true_range(
    spark: SparkSession, data_dir: str, *, span: int = indicators.ATR_SPAN
) -> DataFrame:
    """Measure every coin's hourly volatility as its average true range."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    range_prices = indicators.filter_priced_bars(bars).select(
        *series.row_key, *indicators.RANGE_PRICES
    )
    return series.apply(partial(indicators.atr, span=span), range_prices).drop(
        *indicators.RANGE_PRICES
    )


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every hourly bar as an upward or downward reversal or a trend continuation. Labels use future bars."""
    bars, series = inputs.hourly_bars(spark, data_dir)
    labelled = series.apply(
        indicators.label_bars, bars.select(*series.row_key, *indicators.RANGE_PRICES)
    )
    return labelled.select(
        *series.row_key, "raw_label", "trend_label", "train_label", "class_idx"
    )


def labelled_hourly_features(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = "UTC",
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Return the hourly price and sentiment features with the close price and trend class added."""
    return inputs.hourly_features(spark, data_dir, zone, excluded_dates, labelled=True)[
        0
    ]


def build_hourly_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = datasets.HOURLY_LOOKBACK,
    zone: str = "UTC",
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Build scaled, labelled windows from hourly bars and sentiment readings, split chronologically."""

    def build_samples(bars: DataFrame, readings: DataFrame, spec: Series) -> DataFrame:
        df = hourly.hourly_features(
            bars,
            readings,
            spec,
            labelled=True,
            zone=zone,
            excluded_dates=excluded_dates,
        )
        return datasets.build_training_set(df, spec, schemas.HOURLY_FEATURES, lookback)

    bars, series = inputs.hourly_bars(spark, data_dir)
    samples = series.apply(
        build_samples, bars, load_series(spark, data_dir, "sentiment_history")
    )
    return samples.select(
        *series.row_key, "features", "class_idx", "one_hot", "split_name"
    )


def refresh_hourly_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
    lookback: int = datasets.HOURLY_LOOKBACK,
    zone: str = "UTC",
    excluded_dates: Sequence[str] = PATCHY_DATES,
) -> DataFrame:
    """Append a batch of bars and readings to the bucketed tables and rebuild the training set from the full history.

    Only the new batch is shuffled by symbol, as the history in ``output_dir`` is already bucketed by symbol.
    """
    folder = output_folder(spark, output_dir)
    tables = ("hourly_bars", "sentiment_history")
    ingestion.store_series_by_symbol(
        spark, data_dir, output_dir=folder, tables=tables, buckets=buckets
    )
    return build_hourly_training_set(
        spark, folder, lookback=lookback, zone=zone, excluded_dates=excluded_dates
    )


def upsert_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert new, revised and late-arriving records into the stored table of current hourly bars.

    Records are split into ``deliveries`` batches of equal fetch-time range and committed separately, oldest first, so
    a long backfill shows its progress. Rerunning with the same ``output_dir`` is idempotent.
    """
    table = hourly_bars_table(spark, output_folder(spark, output_dir))
    for batch_num, batch in enumerate(
        split_by_time_range(
            load_table(spark, data_dir, "hourly_bars"), "fetched_at", deliveries
        ),
        1,
    ):
        updated_dates = upsert_bars(table, batch)
        log.info(
            "Delivery %d of %d updated %d days.",
            batch_num,
            deliveries,
            len(updated_dates),
        )
    return table.read()
