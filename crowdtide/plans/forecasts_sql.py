"""DuckDB reference queries for the forecast evaluation jobs."""

from crowdtide.plans.common_sql import format_each
from crowdtide.plans.daily_sql import CURRENT_BARS, TREND_NAMES

_FORECASTS = f"""
SELECT *,
    CASE WHEN len(probs) = 4 AND len([p FOR p IN probs IF isfinite(p)]) = 4
         THEN list_position(probs, list_max(probs)) - 1 END AS pred_class,
    [1, -1, 1, -1][pred_class + 1] AS call, if(train_label BETWEEN 1 AND 4, train_label - 1, NULL) AS true_class
FROM (SELECT DISTINCT * FROM forecast_log) JOIN ({CURRENT_BARS}) USING (symbol, bar_date)"""

_LABELLED_FORECASTS = (
    f"FROM ({_FORECASTS}) WHERE pred_class IS NOT NULL AND true_class IS NOT NULL"
)
_TRADABLE_FORECASTS = (
    f"FROM ({_FORECASTS}) WHERE split_name = 'validation' AND close_price > 0"
)
_CURVE_WINDOW = "WINDOW w AS (PARTITION BY strategy, symbol ORDER BY bar_date)"
_SCORES = ("precision_score", "recall_score", "f1_score")

DECODED_FORECASTS = f"""
SELECT strategy, symbol, bar_date, close_price, pred_class, list_max(probs) AS probability,
    pred_class + 1 AS stored_label, {TREND_NAMES}[stored_label] AS trend_name, call AS trade_position
FROM ({_FORECASTS}) WHERE pred_class IS NOT NULL"""

CONFUSION_MATRIX = f"""
WITH judged AS ({_LABELLED_FORECASTS} AND split_name = 'validation'),
    cells AS (SELECT strategy, unnest(range(16))::INT AS cell FROM (SELECT DISTINCT strategy FROM judged))
SELECT strategy, true_class, pred_class, count(symbol) AS samples
FROM (SELECT strategy, cell // 4 AS true_class, cell % 4 AS pred_class FROM cells)
    LEFT JOIN judged USING (strategy, true_class, pred_class)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH margins AS (
    SELECT *, sum(samples) OVER (PARTITION BY strategy, true_class)::BIGINT AS support,
        sum(samples) OVER (PARTITION BY strategy, pred_class) AS calls
    FROM ({CONFUSION_MATRIX}) QUALIFY true_class = pred_class AND support + calls > 0
), classes AS (
    SELECT strategy, true_class::VARCHAR AS report_row, if(samples = 0, 0, samples / calls) AS precision_score,
        if(samples = 0, 0, samples / support) AS recall_score,
        if(samples = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score, support,
        sum(samples) OVER (PARTITION BY strategy) / sum(support) OVER (PARTITION BY strategy) AS accuracy
    FROM margins
)
FROM classes
UNION ALL
SELECT strategy, 'macro', {format_each("avg({0})", _SCORES)}, sum(support)::BIGINT, accuracy FROM classes GROUP BY ALL
UNION ALL
SELECT strategy, 'weighted', {format_each("weighted_avg({0}, support)", _SCORES)}, sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL"""

LOSS_AND_ACCURACY = f"""
SELECT strategy, split_name, count(*) AS samples, avg(-ln(greatest(probs[train_label], 1e-7))) AS loss,
    count(*) FILTER (pred_class = true_class) / count(*) AS accuracy
{_LABELLED_FORECASTS} GROUP BY ALL"""

EQUITY_CURVES = f"""
WITH steps AS (
    SELECT *, coalesce(1 + lag(call) OVER w * (close_price / lag(close_price) OVER w - 1), 1) AS growth
    {_TRADABLE_FORECASTS} AND call IS NOT NULL {_CURVE_WINDOW}
), grown AS (
    SELECT *, 10000 * product(growth) OVER w AS equity FROM steps {_CURVE_WINDOW}
)
SELECT strategy, symbol, bar_date, close_price, call AS trade_position,
    equity - lag(equity, 1, 10000) OVER w AS pnl, equity
FROM grown {_CURVE_WINDOW}"""

POSITION_BALANCE = f"""
WITH steps AS (
    SELECT *, coalesce(last_value(call IGNORE NULLS) OVER w, 0) AS trade_position,
        lead(close_price) OVER w / close_price - 1 AS change
    {_TRADABLE_FORECASTS} {_CURVE_WINDOW}
)
SELECT strategy, symbol, bar_date, trade_position, 10000 * product(1 + trade_position * change) OVER w AS balance
FROM steps WHERE change IS NOT NULL {_CURVE_WINDOW}"""

FINAL_EQUITY = f"""
SELECT strategy, symbol, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS curve_days,
    last(equity ORDER BY bar_date) AS final_equity
FROM ({EQUITY_CURVES}) GROUP BY ALL"""

EQUITY_SIDE_BY_SIDE = f"""
WITH curves AS ({EQUITY_CURVES})
FROM {format_each("(SELECT symbol, bar_date, equity AS {0} FROM curves WHERE strategy = '{0}')",
           ("run_a", "run_b", "run_c"), " NATURAL JOIN ")}"""

RISK_REPORT = f"""
WITH steps AS (
    SELECT *, lag(trade_position) OVER w AS held, held * (close_price / lag(close_price) OVER w - 1) AS gain,
        max(equity) OVER w AS peak
    FROM ({EQUITY_CURVES}) WINDOW w AS (PARTITION BY strategy, symbol ORDER BY bar_date)
)
SELECT strategy, symbol, count(*) - 1 AS step_count, arg_max(equity, bar_date) / 10000 - 1 AS total_return,
    arg_max(close_price, bar_date) / arg_min(close_price, bar_date) - 1 AS hold_return,
    max(1 - equity / peak) AS max_drawdown,
    CASE WHEN stddev_samp(gain) >= 1e-12 THEN avg(gain) / stddev_samp(gain) * sqrt(365) END AS sharpe_ratio,
    avg((gain > 0)::INT) AS win_rate, count(*) FILTER (held != trade_position) AS position_changes
FROM steps GROUP BY ALL"""
