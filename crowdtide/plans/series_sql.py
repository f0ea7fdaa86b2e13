"""DuckDB query builders for price series, shared by the hourly and daily jobs."""

from collections.abc import Sequence

from crowdtide.plans.common_sql import format_each


def symbol_window_clause(time_col: str) -> str:
    """Return a WINDOW clause defining ``w``, partitioned by symbol and ordered by ``time_col``."""
    return f"WINDOW w AS (PARTITION BY symbol ORDER BY {time_col})"


def with_indicators(bars_query: str, time_col: str) -> str:
    """Build a recursive query that adds moving average indicators, dropping bars with a null close, high or low."""
    return f"""
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT *, row_number() OVER w AS step,
        greatest(high_price - low_price, abs(high_price - lag(close_price) OVER w),
                 abs(low_price - lag(close_price) OVER w)) AS true_range
    FROM ({bars_query}) WHERE close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL {symbol_window_clause(time_col)}
), averages(symbol, step, ema_25, ema_50, hull_sma, atr) AS (
    SELECT symbol, step, close_price, close_price, close_price, true_range FROM priced WHERE step = 1
    UNION ALL
    SELECT priced.symbol, priced.step, ema_25 + (close_price - ema_25) * 2 / 26 AS fast,
        ema_50 + (close_price - ema_50) * 2 / 51 AS slow, hull_sma + (2 * fast - slow - hull_sma) * 2 / 8,
        atr + (true_range - atr) * 2 / 15
    FROM averages JOIN priced ON priced.symbol = averages.symbol AND priced.step = averages.step + 1
)
SELECT *, hull_sma - lag(hull_sma) OVER w AS gradient, lag(hull_sma) OVER w - lag(hull_sma, 2) OVER w AS prev_gradient
FROM priced JOIN averages USING (symbol, step) {symbol_window_clause(time_col)}"""


def with_labels(bars_query: str, time_col: str) -> str:
    """Build a query that adds trend labels to the output of ``with_indicators``."""
    return f"""
WITH turns AS (
    SELECT *,
        CASE WHEN prev_gradient < -1e-6 AND lead(close_price, 15) OVER w > close_price + 2.25 * atr THEN 1
             WHEN prev_gradient > 1e-6 AND lead(close_price, 15) OVER w < close_price - 2.25 * atr THEN 2
             ELSE 0 END AS raw_label
    FROM ({with_indicators(bars_query, time_col)}) {symbol_window_clause(time_col)}
)
SELECT *, if(last_value(nullif(raw_label, 0) IGNORE NULLS) OVER w = 2, 4, 3) AS trend_label,
    if(raw_label > 0, raw_label, trend_label) AS train_label, train_label - 1 AS class_idx
FROM turns {symbol_window_clause(time_col)}"""


def build_training_set_query(
    labeled_query: str, time_col: str, feature_cols: Sequence[str], lookback: int
) -> str:
    """Build a query for min-max scaled lookback windows with one-hot targets and a train/validation split.

    ``labeled_query`` must return a ``class_idx`` column.
    """
    min_max_template = "coalesce(({0} - min({0}) OVER own) / nullif(max({0}) OVER own - min({0}) OVER own, 0), 0)::FLOAT"
    return f"""
WITH scaled AS (
    SELECT symbol, {time_col}, class_idx, [{format_each(min_max_template, feature_cols)}] AS step
    FROM ({labeled_query}) WINDOW own AS (PARTITION BY symbol)
), samples AS (
    SELECT *, list(step) OVER (w ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING) AS features
    FROM scaled {symbol_window_clause(time_col)} QUALIFY row_number() OVER w > {lookback}
)
SELECT symbol, {time_col}, features, class_idx, [(class_idx = class)::INT FOR class IN range(4)] AS one_hot,
    if(row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY symbol)), 'train', 'validation') AS split_name
FROM samples {symbol_window_clause(time_col)}"""
