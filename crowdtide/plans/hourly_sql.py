"""DuckDB reference queries for the expected output of the hourly jobs."""

from crowdtide import schemas
from crowdtide.operators.hourly import PATCHY_DATES
from crowdtide.plans import sentiment_sql
from crowdtide.plans.common_sql import current_bars, format_each
from crowdtide.plans.series_sql import (
    symbol_window_clause,
    build_training_set_query,
    with_indicators,
    with_labels,
)

_SNAP_TIME_HHMM = r"CASE WHEN regexp_full_match(snap_time, '\d{1,4}') THEN try_cast(snap_time AS INT) END"

CURRENT_BARS = current_bars("hourly_bars", "ts")


def _build_hourly_grid(readings: str) -> str:
    ffill_template = "last_value({0} IGNORE NULLS) OVER (PARTITION BY symbol, snap_date ORDER BY hour) AS {0}"
    return f"""
WITH kept AS (
    SELECT symbol, snap_date, file_name, source_path, {_SNAP_TIME_HHMM} AS clock, clock // 100 AS hour,
        {sentiment_sql.FINITE_INDICES}
    FROM ({readings}) WHERE snap_date NOT IN {PATCHY_DATES}
), winners AS (
    FROM kept QUALIFY row_number() OVER (
        PARTITION BY symbol, snap_date, hour ORDER BY clock DESC, file_name DESC, source_path DESC) = 1
), slots AS (
    SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT symbol, snap_date FROM kept)
)
SELECT symbol, to_timestamp(epoch(snap_date) + 3600 * hour) AS ts,
    {format_each(ffill_template, ("file_name", *schemas.SENTIMENT_INDICES))}
FROM slots LEFT JOIN winners USING (symbol, snap_date, hour)"""


def _build_sentiment_features(readings: str, hours_ahead: int = 0) -> str:
    neighbours_template = """
        last_value(if({0} IS NULL, NULL, [epoch(ts), {0}]) IGNORE NULLS) OVER w AS {0}_a,
        first_value(if({0} IS NULL, NULL, [epoch(ts), {0}]) IGNORE NULLS)
            OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {0}_b"""
    lag_template = """
        lag(coalesce({0}, {0}_a[2] + ({0}_b[2] - {0}_a[2]) * (epoch(ts) - {0}_a[1]) / ({0}_b[1] - {0}_a[1]),
                     {0}_a[2], {0}_b[2])) OVER w AS {0}"""
    return f"""
SELECT symbol, ts - INTERVAL {hours_ahead} HOUR AS ts, {format_each(lag_template, schemas.SENTIMENT_INDICES)}
FROM (SELECT *, {format_each(neighbours_template, schemas.SENTIMENT_INDICES)} FROM ({_build_hourly_grid(readings)}) {symbol_window_clause("ts")})
{symbol_window_clause("ts")}"""


def _compute_log_returns(bars: str) -> str:
    log_return_exprs = ", ".join(
        f"ln(if({column} > 0, {column}, NULL)) - lag(ln(if({column} > 0, {column}, NULL))) OVER w AS {alias}"
        for alias, column in zip(schemas.LOG_RETURNS, schemas.BAR_VALUES)
    )
    return f"SELECT symbol, ts, {log_return_exprs} FROM ({bars}) {symbol_window_clause('ts')}"


def _clip_bars_to_sentiment_range(sentiment: str) -> str:
    return f"""
SELECT symbol, ts, {format_each("{0}", schemas.BAR_VALUES)}
FROM ({CURRENT_BARS})
    JOIN (SELECT symbol, min(ts) AS since, max(ts) AS till FROM ({sentiment}) GROUP BY symbol) USING (symbol)
WHERE ts BETWEEN since AND till"""


def _join_prices_with_sentiment(sentiment: str) -> str:
    return f"""
WITH sentiment AS MATERIALIZED ({sentiment})
FROM ({_compute_log_returns(_clip_bars_to_sentiment_range("FROM sentiment"))}) JOIN sentiment USING (symbol, ts)
WHERE {format_each("{0} IS NOT NULL", schemas.HOURLY_FEATURES, " AND ")}"""


_HISTORY = "SELECT *, '' AS source_path FROM sentiment_history"
_INDICATORS = with_indicators(CURRENT_BARS, "ts")

MISSING_HOURS = f"""
SELECT symbol, snap_date, [hour::INT FOR hour IN range(24) IF NOT list_contains(covered, hour)] AS missing_hours,
    len(missing_hours)::INT AS missing_count
FROM (SELECT symbol, snap_date, list({_SNAP_TIME_HHMM} // 100) AS covered FROM sentiment_history GROUP BY ALL)"""

COVERAGE = f"""
WITH priced AS (SELECT DISTINCT symbol, ts FROM hourly_bars), measured AS (
    SELECT DISTINCT symbol, to_timestamp(epoch(snap_date) + 3600 * ({_SNAP_TIME_HHMM} // 100)) AS ts
    FROM sentiment_history WHERE {_SNAP_TIME_HHMM} < 2400
)
SELECT symbol, count(priced.ts) AS bar_hours, count(measured.ts) AS sentiment_hours,
    bar_hours + sentiment_hours - count(*) AS shared_hours
FROM priced FULL JOIN measured USING (symbol, ts) GROUP BY symbol"""

SENTIMENT_GRID = _build_hourly_grid(_HISTORY)

SENTIMENT_FEATURES = _build_sentiment_features(_HISTORY)

LOG_RETURNS = _compute_log_returns(CURRENT_BARS)

CLIPPED_BARS = _clip_bars_to_sentiment_range(SENTIMENT_GRID)

PRICES_WITH_SENTIMENT = _join_prices_with_sentiment(SENTIMENT_FEATURES)

FEATURES_FROM_POSTS = _join_prices_with_sentiment(
    _build_sentiment_features(sentiment_sql.SNAPSHOT_INDICES, hours_ahead=8)
)

CLOSE_EMA = f"SELECT symbol, ts, close_price, ema_25, ema_50 FROM ({_INDICATORS})"

HULL_AVERAGE = (
    f"SELECT symbol, ts, hull_sma, gradient, prev_gradient FROM ({_INDICATORS})"
)

AVERAGE_TRUE_RANGE = f"SELECT symbol, ts, true_range, atr FROM ({_INDICATORS})"

NEWEST_INDICATORS = f"""
SELECT symbol, ts AS last_ts, step AS bars, hull_sma, gradient, atr
FROM ({_INDICATORS}) QUALIFY ts = max(ts) OVER (PARTITION BY symbol)"""

TREND_LABELS = f"""
SELECT symbol, ts, raw_label, trend_label, train_label, class_idx FROM ({with_labels(CURRENT_BARS, "ts")})"""

LABELLED_FEATURES = f"""
SELECT features.*, close_price, class_idx
FROM ({PRICES_WITH_SENTIMENT}) features JOIN ({with_labels(CLIPPED_BARS, "ts")}) USING (symbol, ts)"""

TRAINING_SET = build_training_set_query(
    LABELLED_FEATURES, "ts", schemas.HOURLY_FEATURES, 24
)

LEAD_LAG = f"""
WITH winners AS (
    SELECT symbol, epoch(snap_date)::BIGINT + 3600 * (clock // 100) AS second, {sentiment_sql.FINITE_INDICES}
    FROM (SELECT *, {_SNAP_TIME_HHMM} AS clock FROM sentiment_history WHERE snap_date NOT IN {PATCHY_DATES})
    WHERE clock < 2400
    QUALIFY row_number() OVER (PARTITION BY symbol, snap_date, clock // 100 ORDER BY clock DESC, file_name DESC) = 1
), measured AS (
    FROM winners UNPIVOT (value FOR index_name IN ({format_each("{0}", schemas.SENTIMENT_INDICES)}))
), returns AS (
    SELECT symbol, epoch(ts) AS second, log_close FROM ({LOG_RETURNS})
    QUALIFY epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY symbol ORDER BY ts) = 3600
)
SELECT m.symbol, index_name, lag_hours::INT AS lag_hours, count(*) AS pair_count,
    CASE WHEN count(*) >= 3 AND least(stddev_samp(value), stddev_samp(log_close)) >= 1e-12
        THEN corr(value, log_close) END AS correlation
FROM (SELECT *, unnest(range(-24, 25)) AS lag_hours FROM measured) m
JOIN returns r ON r.symbol = m.symbol AND r.second = m.second + 3600 * lag_hours
WHERE log_close IS NOT NULL GROUP BY 1, 2, 3"""
