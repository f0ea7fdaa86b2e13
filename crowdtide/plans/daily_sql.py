"""DuckDB reference queries for the daily jobs."""

from crowdtide import schemas
from crowdtide.functions.trends import TRENDS
from crowdtide.plans.common_sql import current_bars, format_each, finite
from crowdtide.plans.series_sql import (
    symbol_window_clause,
    build_training_set_query,
    with_labels,
)

CURRENT_BARS = current_bars("daily_bars", "bar_date")

TREND_NAMES = [trend.name for trend in TRENDS]

_BAR_COLUMNS = f"symbol, bar_date, {format_each('{0}', schemas.BAR_VALUES)}"
_AGE_DAYS = "max(bar_date) OVER (PARTITION BY symbol) - bar_date"
_FEATURE_VECTOR = f"[{format_each('{0}', schemas.DAILY_FEATURES)}]"

PRICE_HISTORY = (
    f"SELECT {_BAR_COLUMNS} FROM ({CURRENT_BARS}) QUALIFY {_AGE_DAYS} <= 1824"
)

TRAILING_CANDLES = f"""
SELECT {_BAR_COLUMNS}, if(close_price >= open_price, 'up', 'down') AS direction FROM ({CURRENT_BARS}) QUALIFY {_AGE_DAYS} <= 180"""

LATEST_PRICE = f"""
SELECT symbol, bar_date AS last_date, close_price AS last_close, coalesce(quote, close_price) AS current_price,
    if(quote IS NULL, 'close', 'quote') AS price_source
FROM (FROM ({CURRENT_BARS}) WHERE close_price IS NOT NULL QUALIFY {_AGE_DAYS} = 0)
    LEFT JOIN (
        SELECT symbol, {finite("price")} AS quote
        FROM live_quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC) = 1
    ) USING (symbol)"""

_SETTLED_LABEL_TEMPLATE = "if(row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) > 15, {0}, NULL) AS {0}"

LABELLED_BARS = f"""
SELECT {_BAR_COLUMNS}, atr, hull_sma, gradient, {format_each(_SETTLED_LABEL_TEMPLATE, ("raw_label", "trend_label", "train_label"))}
FROM ({with_labels(f"SELECT {_BAR_COLUMNS} FROM ({CURRENT_BARS})", "bar_date")})"""

_RETURNS = ", ".join(
    f"ln(if({value} > 0, {value}, NULL) / lag(if({value} > 0, {value}, NULL)) OVER w) AS {name}"
    for name, value in zip(schemas.LOG_RETURNS, schemas.BAR_VALUES)
)

PRICE_FEATURES = f"""
SELECT symbol, bar_date, {_RETURNS}, close_price - open_price AS body, high_price - low_price AS bar_range,
    high_price - greatest(close_price, open_price) AS upper_wick,
    least(close_price, open_price) - low_price AS lower_wick, train_label
FROM ({CURRENT_BARS}) {symbol_window_clause("bar_date")}
QUALIFY {format_each("{0} IS NOT NULL", schemas.DAILY_FEATURES, " AND ")}"""

RELABELLED_FEATURES = f"""
WITH days AS ({PRICE_FEATURES}), derived AS ({LABELLED_BARS})
SELECT days.*, derived.train_label - 1 AS class_idx FROM days JOIN derived USING (symbol, bar_date)"""

_STATISTICS = "min({0}) AS {0}_min, max({0}) AS {0}_max, avg({0}) AS {0}_mean, stddev_pop({0}) AS {0}_std"

_SCALER_STATS = f"""
SELECT symbol, {format_each(_STATISTICS, schemas.DAILY_FEATURES)}, list(DISTINCT train_label ORDER BY train_label) seen_labels
FROM days WHERE train_label BETWEEN 1 AND 4 GROUP BY symbol"""


def _scaled(formula: str) -> str:
    return f"""
WITH days AS MATERIALIZED ({PRICE_FEATURES})
SELECT symbol, bar_date, {format_each(formula + " AS {0}", schemas.DAILY_FEATURES)}, train_label
FROM days JOIN ({_SCALER_STATS}) USING (symbol)"""


MINMAX_FEATURES = _scaled(
    "({0} - {0}_min) / if({0}_max = {0}_min, 1, {0}_max - {0}_min)"
)

STANDARD_FEATURES = _scaled("({0} - {0}_mean) / if({0}_max = {0}_min, 1, {0}_std)")

TRAINING_SET = build_training_set_query(
    f"SELECT *, train_label - 1 AS class_idx FROM ({PRICE_FEATURES}) WHERE train_label BETWEEN 1 AND 4",
    "bar_date",
    schemas.DAILY_FEATURES,
    10,
)

BUNDLE_DESCRIPTION = f"""
WITH days AS ({PRICE_FEATURES})
SELECT symbol, unnest(range(9))::INT AS feature_no, unnest({list(schemas.DAILY_FEATURES)}) AS feature_name,
    unnest([{format_each("{0}_min", schemas.DAILY_FEATURES)}]) AS scale_min,
    unnest([{format_each("{0}_max", schemas.DAILY_FEATURES)}]) AS scale_max, seen_labels
FROM ({_SCALER_STATS})"""

_LATEST_WINDOWS = f"""
SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS bar_date, list({_FEATURE_VECTOR} ORDER BY bar_date) AS features
FROM (FROM ({MINMAX_FEATURES}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) <= 10)
GROUP BY symbol HAVING count(*) = 10"""

_LOOKBACK_WINDOWS = f"""
SELECT symbol, bar_date, list({_FEATURE_VECTOR}) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS features
FROM ({MINMAX_FEATURES}) {symbol_window_clause("bar_date")} QUALIFY row_number() OVER w > 10"""


def _predict_windows(windows_query: str) -> str:
    feature_names = [
        "<bias>",
        *(f"{name}@{step}" for step in range(10) for name in schemas.DAILY_FEATURES),
    ]
    return f"""
WITH inputs AS (
    SELECT symbol, bar_date, unnest({feature_names}) AS feature, unnest(list_prepend(1, flatten(features))) AS amount
    FROM ({windows_query})
), summed AS (
    SELECT symbol, bar_date,
        [{format_each("coalesce(sum(amount * weight) FILTER (class_label = '{0}'), 0)", (1, 2, 3, 4))}] AS logits
    FROM inputs LEFT JOIN (FROM model_weights WHERE model_name = 'trend') USING (feature) GROUP BY ALL
), raised AS (
    SELECT *, [exp(logit - list_max(logits)) FOR logit IN logits] AS masses FROM summed
)
SELECT symbol, bar_date, [mass / list_sum(masses) FOR mass IN masses] AS probs,
    list_position(probs, list_max(probs)) - 1 AS pred_class
FROM raised"""


LATEST_WINDOW = f"""
SELECT symbol, first_date, bar_date AS last_date, features::FLOAT[][] AS features FROM ({_LATEST_WINDOWS})"""

WINDOW_PREDICTIONS = f"""
SELECT symbol, bar_date, {format_each("probs[{0} + 1] AS p{0}", range(4))}, pred_class FROM ({_predict_windows(_LOOKBACK_WINDOWS)})"""

LATEST_PREDICTION = f"""
SELECT symbol, bar_date + 1 AS prediction_date, pred_class, list_max(probs) AS probability,
    pred_class + 1 AS stored_label, {TREND_NAMES}[stored_label] AS trend_name,
    {[trend.description for trend in TRENDS]}[stored_label] AS description
FROM ({_predict_windows(_LATEST_WINDOWS)})"""

LATEST_CALL = f"SELECT * EXCLUDE (description) FROM ({LATEST_PREDICTION})"

MARKET_OVERVIEW = f"""
WITH prices AS ({LATEST_PRICE}), calls AS ({LATEST_PREDICTION})
SELECT prices.*, prediction_date, trend_name, description, probability, [1, -1, 1, -1][stored_label] AS trade_position
FROM prices LEFT JOIN calls USING (symbol)"""

_VALUE_COLUMNS = format_each("{0}", schemas.BAR_VALUES)

RESAMPLED_BARS = f"""
WITH placed AS (
    SELECT symbol, '4h' AS bar_interval, floor(epoch(ts) / 14400) * 14400 AS start, epoch(ts) AS time, {_VALUE_COLUMNS}
    FROM ({current_bars("hourly_bars", "ts")})
    UNION ALL
    SELECT symbol, name, epoch(date_trunc(unit, bar_date)), epoch(bar_date), {_VALUE_COLUMNS}
    FROM ({CURRENT_BARS}), (VALUES ('1wk', 'week'), ('1mo', 'month'), ('3mo', 'quarter')) intervals(name, unit)
)
SELECT symbol, bar_interval, to_timestamp(start) AS ts, arg_max(close_price, time) AS close_price,
    max(high_price) AS high_price, min(low_price) AS low_price, arg_min(open_price, time) AS open_price,
    sum(volume) AS volume, count(*) AS source_bars
FROM placed GROUP BY symbol, bar_interval, start"""
