"""DuckDB SQL reference queries for the signal jobs."""

from collections.abc import Sequence

from crowdtide import lexicon
from crowdtide.plans import daily_sql, ingestion_sql, posts_sql
from crowdtide.plans.common_sql import FILE_DATE, format_each, text_scores

_SIGNALS = "['BUY', 'SELL', 'HOLD', 'NEUTRAL']"


def _scored_posts(text_expr: str, model: str, labels: Sequence[str]) -> str:
    return f"""
WITH texts AS (SELECT row_id, {text_expr} AS text FROM snapshot_posts)
SELECT row_id, logits, probs, {list(labels)}[best] AS top_label, probs[best] AS top_score
FROM texts JOIN ({text_scores("FROM texts", model, labels)}) USING (text)"""


def _dominant_signal_index(shares: str, margin: str) -> str:
    """Build SQL for the 1-based index of the signal whose share leads by more than ``margin``, or NEUTRAL's index."""
    exceeds_margin = f"list_max({shares}) - list_reverse_sort({shares})[2] > {margin}"
    return f"if({exceeds_margin}, list_position({shares}, list_max({shares})), 4)"


def _post_signals(*models: str) -> str:
    scored_sql = " UNION ALL ".join(
        f"""SELECT *, '{model}' AS model_used
        FROM ({_scored_posts(posts_sql.MODEL_TEXT, model, lexicon.SIGNAL_CANDIDATES)})"""
        for model in models
    )
    return f"""
WITH voted AS (
    SELECT row_id, subreddit, post_date, score, rule_signal, top_label, top_score, model_used,
        [(if(class = rule_signal, 0.2, 0) + if(starts_with(upper(top_label), class), top_score, 0)) / (0.2 + top_score)
         FOR class IN {_SIGNALS}] AS shares
    FROM ({posts_sql.PREPROCESSED_POSTS})
        SEMI JOIN ({posts_sql.TRADING_POSTS}) USING (row_id)
        JOIN ({posts_sql.RULE_VOTES}) USING (row_id)
        JOIN ({scored_sql}) USING (row_id)
    WHERE model_used IN (SELECT model_name FROM model_weights)
)
SELECT row_id, subreddit, post_date, score, rule_signal, top_label, top_score, {_SIGNALS}[place] AS signal,
    if(place = 4, greatest(0.3, shares[4]), least(0.95, shares[place])) AS confidence, model_used
FROM (SELECT *, {_dominant_signal_index("shares", "0")} AS place FROM voted)"""


def _daily_signals(*models: str) -> str:
    weight_sql = "coalesce(sum(ln(1 + greatest(coalesce(score, 0), 0)) * confidence) FILTER (signal = '{0}'), 0)"
    return f"""
WITH days AS (
    SELECT model_used, subreddit, post_date, [{format_each(weight_sql, ("BUY", "SELL", "HOLD", "NEUTRAL"))}] AS weights,
        count(*) AS total_posts, avg(confidence) AS avg_confidence, sum(coalesce(score, 0))::BIGINT AS total_score
    FROM ({_post_signals(*models)}) WHERE post_date IS NOT NULL GROUP BY ALL
), shared AS (
    SELECT *, [if(weight = 0, 0, weight / list_sum(weights)) FOR weight IN weights] AS shares FROM days
)
SELECT model_used, subreddit, post_date, {_SIGNALS}[place] AS daily_signal, shares[place] AS signal_strength,
    shares[1] AS buy_ratio, shares[2] AS sell_ratio, shares[3] AS hold_ratio, total_posts, avg_confidence, total_score
FROM (SELECT *, {_dominant_signal_index("shares", "1e-9")} AS place FROM shared)"""


ZERO_SHOT_SCORES = f"""
SELECT row_id, probs[1] AS buy_score, probs[2] AS sell_score, probs[3] AS hold_score, probs[4] AS neutral_score,
    [{list(lexicon.SIGNAL_CANDIDATES)}[entry[2]::INT] FOR entry IN list_sort([[-logits[i], i] FOR i IN range(1, 5)])]
        AS ranked_labels,
    top_label, top_score
FROM ({_scored_posts(posts_sql.MODEL_TEXT, "bart", lexicon.SIGNAL_CANDIDATES)})"""

POST_SIGNALS = _post_signals("bart")

DAILY_SIGNALS = (
    f"SELECT * EXCLUDE (model_used), model_used FROM ({_daily_signals('bart')})"
)

DAILY_SIGNALS_BY_MODEL = _daily_signals("bart", "deberta", "roberta", "distilbert")

RUN_SUMMARY = f"""
SELECT subreddit, count(*) AS rows_in, count(signal) AS rows_kept, 100 * rows_kept / rows_in AS kept_pct,
    {format_each("count(*) FILTER (lower(signal) = '{0}') AS {0}_posts", ("buy", "sell", "hold", "neutral"))},
    avg(confidence) AS avg_confidence, count(DISTINCT kept.post_date) AS signal_days
FROM ({posts_sql.PREPROCESSED_POSTS}) LEFT JOIN ({POST_SIGNALS}) kept USING (row_id, subreddit)
GROUP BY subreddit"""

SIGNALS_WITH_PERFORMANCE = f"""
SELECT saved.coin, model_name, signal_date, daily_signal, performance_by_day
FROM ({ingestion_sql.SAVED_SIGNALS}) saved
    LEFT JOIN ({ingestion_sql.DAILY_PERFORMANCE}) moves ON moves.coin = saved.coin AND perf_date = signal_date"""

PERFORMANCE_BY_SIGNAL = f"""
SELECT model_name, daily_signal, count(*) AS signal_rows, count(change) AS measured_rows,
    count(*) FILTER (change > 0) AS up_rows, avg(change) AS mean_performance
FROM (SELECT *, {ingestion_sql.number("performance_by_day")} AS change FROM ({SIGNALS_WITH_PERFORMANCE}))
WHERE daily_signal IS NOT NULL GROUP BY ALL"""

_TWO_MODELS = rf"""
SELECT *, regexp_replace(subreddit, '^cryptomarkets_(btc|eth)$', '\1') AS coin
FROM ({_daily_signals("bart", "distilbert")})"""

_WITH_NEXT_RETURNS = f"""
WITH daily AS ({_TWO_MODELS}), closes AS (FROM ({daily_sql.CURRENT_BARS}) WHERE close_price > 0), moves AS (
    SELECT today.symbol AS coin, today.bar_date AS post_date, tomorrow.close_price / today.close_price - 1 AS change
    FROM closes today JOIN closes tomorrow ON tomorrow.symbol = today.symbol AND tomorrow.bar_date = today.bar_date + 1
)
FROM daily LEFT JOIN moves USING (coin, post_date)"""

NEXT_DAY_RETURNS = f"""
SELECT model_used, daily_signal, count(*) AS signal_days, count(change) AS measured_days,
    count(*) FILTER (change > 0) AS up_days, avg(change) AS mean_return
FROM ({_WITH_NEXT_RETURNS}) GROUP BY ALL"""

CROWD_PORTFOLIO = f"""
WITH positions AS (
    SELECT model_used, post_date, coin, change,
        sign(count(*) FILTER (daily_signal = 'BUY') - count(*) FILTER (daily_signal = 'SELL')) AS held
    FROM ({_WITH_NEXT_RETURNS}) WHERE change IS NOT NULL GROUP BY ALL
), traded AS (
    SELECT model_used, post_date + 1 AS trade_date, count(*) AS coins, count(*) FILTER (held = 1) AS long_coins,
        count(*) FILTER (held = -1) AS short_coins, avg(held * change) AS portfolio_return, avg(change) AS market_return
    FROM positions GROUP BY ALL
)
SELECT *, 10000 * product(1 + portfolio_return) OVER past AS equity,
    10000 * product(1 + market_return) OVER past AS market_equity
FROM traded WINDOW past AS (PARTITION BY model_used ORDER BY trade_date)"""

MODEL_AGREEMENT = f"""
WITH daily AS ({_TWO_MODELS})
SELECT one.daily_signal AS first_signal, other.daily_signal AS second_signal, count(*) AS signal_days
FROM daily one JOIN daily other USING (subreddit, post_date)
WHERE one.model_used = 'bart' AND other.model_used = 'distilbert' GROUP BY ALL"""

DETECTED_SIGNALS_WITH_PERFORMANCE = f"""
WITH daily AS ({_TWO_MODELS})
SELECT model_used, subreddit, daily.coin, post_date, daily_signal, signal_strength, performance_by_day
FROM daily LEFT JOIN ({ingestion_sql.DAILY_PERFORMANCE}) moves ON moves.coin = daily.coin AND perf_date = post_date"""

THRESHOLD_SIGNALS = f"""
SELECT row_id, top_label NOT LIKE 'irrelevant%' AND top_score >= 0.4 AS is_trading_relevant, top_label,
    top_score AS signal_confidence, if(is_trading_relevant, split_part(top_label, ' ', 1), NULL) AS predicted_signal,
    if(is_trading_relevant, probs[1], NULL) AS buy_score, if(is_trading_relevant, probs[2], NULL) AS sell_score,
    if(is_trading_relevant, probs[3], NULL) AS hold_score, buy_score / (sell_score + 1e-6) AS buy_sell_ratio,
    greatest(buy_score, sell_score) - 0.33 AS signal_strength, buy_score - sell_score AS signal_direction
FROM ({_scored_posts(posts_sql.MARKED_TEXT, "bart", lexicon.THRESHOLD_CANDIDATES)})"""

RELEVANT_DATED_POSTS = f"""
SELECT lower(subreddit) AS subreddit, {FILE_DATE} AS post_date, judged.*
FROM ({THRESHOLD_SIGNALS}) judged JOIN snapshot_posts USING (row_id)
WHERE is_trading_relevant AND post_date IS NOT NULL"""

_MEAN_MEDIAN = (
    "round_even(avg({0}), 4) AS {0}_mean, round_even(median({0}), 4) AS {0}_median"
)
_MEAN_MEDIAN_STD = _MEAN_MEDIAN + ", round_even(stddev_samp({0}), 4) AS {0}_std"
_MEASURES = (
    "buy_score",
    "sell_score",
    "hold_score",
    "signal_confidence",
    "signal_direction",
    "signal_strength",
)

DAILY_SUMMARY = f"""
SELECT subreddit, post_date, count(*) AS total_trading_posts, count(*) AS buy_score_count,
    {format_each(_MEAN_MEDIAN_STD, _MEASURES)}, {_MEAN_MEDIAN.format("buy_sell_ratio")},
    {format_each("count(*) FILTER (predicted_signal = '{0}') AS {0}_count", ("buy", "sell", "hold"))},
    {format_each("round_even(10000 * {0}_count / count(*), 0) / 100 AS {0}_pct", ("buy", "sell", "hold"))},
    buy_pct - sell_pct AS net_bullish_sentiment
FROM ({RELEVANT_DATED_POSTS}) GROUP BY 1, 2"""

_MOVING_AVERAGES = """
    if(place >= {0}, avg(buy_pct) OVER last{0}, NULL) AS buy_pct_ma{0},
    if(place >= {0}, avg(sell_pct) OVER last{0}, NULL) AS sell_pct_ma{0},
    if(place >= {0}, avg(signal_direction_mean) OVER last{0}, NULL) AS sentiment_ma{0}"""

SIGNAL_TRENDS = f"""
SELECT subreddit, post_date, {format_each(_MOVING_AVERAGES, (3, 7))},
    signal_direction_mean - lag(signal_direction_mean) OVER days AS sentiment_change,
    net_bullish_sentiment - lag(net_bullish_sentiment) OVER days AS bullish_sentiment_change,
    if(place >= 7, stddev_samp(signal_direction_mean) OVER last7, NULL) AS sentiment_volatility
FROM (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY post_date) AS place FROM ({DAILY_SUMMARY}))
WINDOW days AS (PARTITION BY subreddit ORDER BY post_date),
    last3 AS (PARTITION BY subreddit ORDER BY post_date ROWS 2 PRECEDING),
    last7 AS (PARTITION BY subreddit ORDER BY post_date ROWS 6 PRECEDING)"""
