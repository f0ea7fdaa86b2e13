"""Price bar deduplication, log returns, candlestick features and latest prices."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.functions.numbers import finite
from crowdtide.operators.series import DAILY, Series
from crowdtide.operators.tables import drop_incomplete, latest_by, null_non_finite


def normalize_bars(raw_bars: DataFrame, series: Series) -> DataFrame:
    """Keep the latest fetch of each bar, casting OHLCV values to double and replacing non-finite values with null.

    A later fetch replaces the entire row, even if it has more missing values.
    """
    typed_bars = raw_bars.withColumns(
        {name: F.col(name).try_cast("double") for name in schemas.BAR_VALUES}
    )
    return null_non_finite(latest_by(typed_bars, series.row_key), schemas.BAR_VALUES)


def log_returns(bars: DataFrame, series: Series) -> DataFrame:
    """Add ``ln(value / previous value)`` for each OHLCV column; null unless both values are positive."""

    def build_returns(window: WindowSpec) -> dict[str, Column]:
        positive_values = [
            F.when(F.col(name) > 0, F.col(name)) for name in schemas.BAR_VALUES
        ]
        return {
            name: F.ln(x / F.lag(x).over(window))
            for name, x in zip(schemas.LOG_RETURNS, positive_values)
        }

    return series.with_nearby(bars, build_returns, before=1)


def log_diffs(bars: DataFrame, series: Series) -> DataFrame:
    """Like ``log_returns``, but computed as ``ln(value) - ln(previous value)``. Used by the hourly features."""

    def build_diffs(window: WindowSpec) -> dict[str, Column]:
        column_pairs = zip(schemas.LOG_RETURNS, schemas.BAR_VALUES)
        return {
            name: F.ln(source_col) - F.ln(F.lag(source_col).over(window))
            for name, source_col in column_pairs
        }

    return series.with_nearby(bars, build_diffs, before=1)


def candle_geometry(bars: DataFrame) -> DataFrame:
    """Add ``body``, ``bar_range``, ``upper_wick`` and ``lower_wick``. Each is null if any of its inputs is null."""
    close, high, low, open_price = map(F.col, schemas.BAR_VALUES[:4])
    has_body = close.isNotNull() & open_price.isNotNull()
    return bars.withColumns(
        {
            "body": close - open_price,
            "bar_range": high - low,
            "upper_wick": F.when(has_body, high - F.greatest(close, open_price)),
            "lower_wick": F.when(has_body, F.least(close, open_price) - low),
        }
    )


def candle_direction(bars: DataFrame) -> DataFrame:
    """Add ``direction``: 'up' if the close is at or above the open, 'down' if it is below or either is null."""
    return bars.withColumn(
        "direction",
        F.when(F.col("close_price") >= F.col("open_price"), "up").otherwise("down"),
    )


def price_features(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the nine daily model features, the label (if present) and the close. Drop bars missing any feature."""
    complete_bars = drop_incomplete(
        candle_geometry(log_returns(bars, series)), schemas.DAILY_FEATURES
    )
    label_cols = [name for name in ("train_label",) if name in bars.columns]
    return complete_bars.select(
        *series.row_key, *schemas.DAILY_FEATURES, *label_cols, "close_price"
    )


def latest_price(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest quote if finite, else its last close. Symbols without a close are omitted."""
    closes = bars.filter(F.col("close_price").isNotNull()).groupBy("symbol")
    latest = closes.agg(
        F.max("bar_date").alias("last_date"),
        F.max_by("close_price", "bar_date").alias("last_close"),
    )
    latest_quotes = quotes.groupBy("symbol").agg(
        finite(F.max_by("price", "quoted_at")).alias("quote")
    )
    return latest.join(latest_quotes, "symbol", "left").select(
        *latest.columns,
        F.coalesce("quote", "last_close").alias("current_price"),
        F.when(F.col("quote").isNull(), "close")
        .otherwise("quote")
        .alias("price_source"),
    )
