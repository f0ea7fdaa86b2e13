"""Technical indicators and the trend labels derived from them."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crowdtide.functions.trends import (
    DOWNTREND,
    NO_INFLECTION,
    TURN_DOWN,
    TURN_UP,
    UPTREND,
)
from crowdtide.operators.series import LAST_NON_NULL, Series
from crowdtide.operators.smoothing import Average
from crowdtide.operators.tables import drop_incomplete

HULL_SPAN = 50
ATR_SPAN = 14
RANGE_PRICES = ("close_price", "high_price", "low_price")


@dataclass(frozen=True)
class ReversalRule:
    """Thresholds for a reversal: a move against the Hull MA slope, measured in ATRs ``bars_ahead`` bars later."""

    atr_multiple: float = 2.25
    bars_ahead: int = 15
    flat_slope: float = 1e-6


DEFAULT_REVERSAL = ReversalRule()


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that have the close, high and low prices required by the indicators."""
    return drop_incomplete(bars, RANGE_PRICES)


def ema(df: DataFrame, series: Series, column: str, *spans: int) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average (EMA) of a non-null column, for each span."""
    return series.with_averages(
        df, [Average(f"ema_{span}", span, {column: 1}) for span in spans]
    )


def hull_averages(column: str = "close_price", span: int = HULL_SPAN) -> list[Average]:
    """Return the EMA definitions for ``hull_sma``: a fast and a slow EMA, extrapolated to cancel lag, then smoothed."""
    return [
        Average("hull_fast", max(span // 2, 1), {column: 1}),
        Average("hull_slow", span, {column: 1}),
        Average("hull_sma", math.isqrt(span), {"hull_fast": 2, "hull_slow": -1}),
    ]


def hull_ma(
    df: DataFrame, series: Series, column: str = "close_price", span: int = HULL_SPAN
) -> DataFrame:
    """Add ``hull_sma``, a Hull-style moving average built from EMAs."""
    return series.with_averages(df, hull_averages(column, span)).drop(
        "hull_fast", "hull_slow"
    )


def hull_gradient(df: DataFrame, series: Series) -> DataFrame:
    """Add the ``gradient`` of ``hull_sma`` and its one-row lag, ``prev_gradient``."""

    def build_gradients(window: WindowSpec) -> dict[str, Column]:
        lag_1, lag_2 = (F.lag("hull_sma", offset).over(window) for offset in (1, 2))
        return {"gradient": F.col("hull_sma") - lag_1, "prev_gradient": lag_1 - lag_2}

    return series.with_nearby(df, build_gradients, before=2)


def true_range(previous_close: Column) -> Column:
    """Return a bar's high-low range, extended to include the previous close when available."""
    high = F.col("high_price")
    low = F.col("low_price")
    return F.greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )


def with_true_range(bars: DataFrame, series: Series) -> DataFrame:
    """Add each bar's ``true_range``."""
    return series.with_nearby(
        bars,
        lambda w: {"true_range": true_range(F.lag("close_price").over(w))},
        before=1,
    )


def atr_average(span: int = ATR_SPAN) -> Average:
    """Return the EMA definition that computes ``atr`` from ``true_range``."""
    return Average("atr", span, {"true_range": 1})


def atr(bars: DataFrame, series: Series, span: int = ATR_SPAN) -> DataFrame:
    """Add ``true_range`` and its EMA, the average true range ``atr``."""
    return series.with_averages(with_true_range(bars, series), [atr_average(span)])


def reversal_labels(
    df: DataFrame, series: Series, rule: ReversalRule = DEFAULT_REVERSAL
) -> DataFrame:
    """Add ``raw_label``, marking upward and downward reversals confirmed by the future close.

    All other bars get 0, including those too recent to have a future close.
    """
    slope = F.col("prev_gradient")
    close = F.col("close_price")
    threshold = rule.atr_multiple * F.col("atr")

    def build_raw_label(window: WindowSpec) -> dict[str, Column]:
        future_close = F.lead(close, rule.bars_ahead).over(window)
        is_upturn = (slope < -rule.flat_slope) & (future_close > close + threshold)
        is_downturn = (slope > rule.flat_slope) & (future_close < close - threshold)
        return {
            "raw_label": F.when(is_upturn, TURN_UP)
            .when(is_downturn, TURN_DOWN)
            .otherwise(NO_INFLECTION)
        }

    return series.with_nearby(df, build_raw_label, after=rule.bars_ahead)


def trend_labels(df: DataFrame, series: Series) -> DataFrame:
    """Add ``trend_label``, ``train_label`` and its zero-based ``class_idx``.

    The trend follows the most recent reversal. ``train_label`` is the bar's reversal if it has one, else the trend.
    """
    reversal = F.when(F.col("raw_label") != NO_INFLECTION, F.col("raw_label"))
    trend = F.when(F.col("_last_turn") == TURN_DOWN, DOWNTREND).otherwise(UPTREND)
    label = F.coalesce(reversal, trend)
    filled = series.with_running(df, LAST_NON_NULL, {"_last_turn": reversal})
    return filled.withColumns(
        {"trend_label": trend, "train_label": label, "class_idx": label - 1}
    ).drop("_last_turn")


def label_bars(
    bars: DataFrame, series: Series, rule: ReversalRule = DEFAULT_REVERSAL
) -> DataFrame:
    """Drop bars missing required prices, then add indicators and labels. All four EMAs are computed in one pass."""
    tr_bars = with_true_range(filter_priced_bars(bars), series)
    smoothed = series.with_averages(tr_bars, [*hull_averages(), atr_average()]).drop(
        "hull_fast", "hull_slow"
    )
    return trend_labels(
        reversal_labels(hull_gradient(smoothed, series), series, rule), series
    )


def settled_labels(
    bars: DataFrame, series: Series, rule: ReversalRule = DEFAULT_REVERSAL
) -> DataFrame:
    """Like ``label_bars``, but with null labels on the latest bars, whose lookahead window is incomplete."""

    def mask_labels(window: WindowSpec) -> dict[str, Column]:
        is_final = F.lead("close_price", rule.bars_ahead).over(window).isNotNull()
        return {
            c: F.when(is_final, F.col(c))
            for c in ("raw_label", "trend_label", "train_label", "class_idx")
        }

    return series.with_nearby(
        label_bars(bars, series, rule), mask_labels, after=rule.bars_ahead
    )


def with_settled_labels(
    bars: DataFrame, series: Series, rule: ReversalRule = DEFAULT_REVERSAL
) -> DataFrame:
    """Add ``train_label`` to all bars. It is null where prices are missing or the lookahead window is incomplete."""
    labelled = settled_labels(bars.select(*series.row_key, *RANGE_PRICES), series, rule)
    return bars.join(
        labelled.select(*series.row_key, "train_label"), series.row_key, "left"
    )


def align_labels(features: DataFrame, labels: DataFrame, series: Series) -> DataFrame:
    """Inner join features with the ``class_idx`` of precomputed labels on the series' row key."""
    return features.join(labels.select(*series.row_key, "class_idx"), series.row_key)
