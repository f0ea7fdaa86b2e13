"""DuckDB reference queries for the post preparation jobs."""

from crowdtide import lexicon
from crowdtide.plans.common_sql import (
    COIN_PREFIX,
    FILE_DATE,
    FILE_TIME,
    SPACE,
    format_each,
    lowered,
    contains_any,
    strip_whitespace,
    words,
)

MODEL_TEXT = "coalesce(title, '') || ' ' || coalesce(selftext, '')"
MARKED_TEXT = "coalesce(title, '') || ' [TITLE] ' || coalesce(selftext, '')"

_POSTS_WITH_TEXT = f"""
SELECT *,
    CASE WHEN is_comment THEN body
         WHEN len(body) < 20 OR starts_with(body, 'http') THEN head
         WHEN len(head) > 10 AND len(body) > 20 THEN head || ' ' || body
         WHEN len(body) >= len(head) THEN body
         ELSE head END AS full_text
FROM (SELECT *, {strip_whitespace("title")} AS head, {strip_whitespace("selftext")} AS body FROM snapshot_posts)"""

_WHOLE_WORD = (
    rf"(^|[^\pL\p{{Nd}}_])({'|'.join(lexicon.FINANCIAL_WORDS)})($|[^\pL\p{{Nd}}_])"
)

_POSTS_WITH_RELEVANCE = f"""
SELECT *,
    {contains_any("low", lexicon.CRYPTO_TERMS + lexicon.FINANCE_TERMS)} AS has_topic,
    {contains_any("low", lexicon.SPAM_TERMS)} AS has_spam,
    has_topic AND NOT has_spam AND {words("low")} >= 5 AS basic,
    (if({contains_any("low", lexicon.ENTITY_TERMS)}, 2, 0)
        + if({contains_any("low", [lexicon.AMOUNT_PATTERN, _WHOLE_WORD])}, 1.5, 0)
        + if({contains_any("full_text", [lexicon.PRICE_PATTERN])}, 1, 0))::DOUBLE AS relevance_score,
    basic AND relevance_score >= 1 AS advanced,
    len(trading_text) >= 10 AND {contains_any("trading_text", lexicon.COIN_TERMS)}
        AND {contains_any("trading_text", [*lexicon.TRADING_TERMS, lexicon.TRADING_FIGURE_PATTERN])}
        AND NOT {contains_any("trading_text", lexicon.TRADING_SPAM_TERMS)} AS trading
FROM (SELECT *, {lowered("full_text")} AS low, {strip_whitespace(lowered(MODEL_TEXT))} AS trading_text FROM ({_POSTS_WITH_TEXT}))"""


def _route_coin_mentions(default_expr: str) -> str:
    coins_expr = "[if(regexp_matches(low, 'bitcoin|btc'), 'btc', NULL), if(contains(low, 'eth'), 'eth', NULL)]"
    routed_expr = (
        f"['cryptomarkets_' || coin FOR coin IN {coins_expr} IF coin IS NOT NULL]"
    )
    return f"unnest(if(lower(subreddit) = 'cryptomarkets', {routed_expr}, [{default_expr}]))"


COMPOSED_TEXT = f"SELECT row_id, full_text, {words('full_text')}::INT AS word_count FROM ({_POSTS_WITH_TEXT})"

BASIC_RELEVANCE = f"SELECT row_id, has_topic, has_spam, basic AS is_relevant FROM ({_POSTS_WITH_RELEVANCE})"

ADVANCED_RELEVANCE = f"SELECT row_id, relevance_score, advanced AS is_relevant FROM ({_POSTS_WITH_RELEVANCE})"

TRADING_POSTS = f"SELECT row_id, subreddit, trading_text FROM ({_POSTS_WITH_RELEVANCE}) WHERE trading"

RELEVANCE_FUNNEL = f"""
SELECT lower(subreddit) AS subreddit, count(*) AS posts, count(*) FILTER (basic) AS basic_kept,
    count(*) FILTER (advanced) AS advanced_kept, count(*) FILTER (advanced AND trading) AS trading_kept,
    100 * trading_kept / posts AS kept_pct
FROM ({_POSTS_WITH_RELEVANCE}) GROUP BY 1"""

ROUTED_POSTS = f"SELECT row_id, {_route_coin_mentions('subreddit')} AS subreddit, score FROM ({_POSTS_WITH_RELEVANCE})"

PREPROCESSED_POSTS = f"""
SELECT row_id, {_route_coin_mentions("lower(subreddit)")} AS subreddit, {FILE_DATE} AS post_date,
    {COIN_PREFIX} || full_text AS full_text, score
FROM ({_POSTS_WITH_RELEVANCE}) WHERE advanced"""

_OCCURRENCES = "len(regexp_extract_all(low, '{0}'))"
_COUNTERS = ", ".join(
    f"({format_each(_OCCURRENCES, terms, ' + ')})::INT AS {name}"
    for name, terms in lexicon.KEYWORD_COUNTERS.items()
)

RULE_VOTES = f"""
SELECT row_id, {_COUNTERS},
    CASE WHEN buy_signals > sell_signals AND buy_signals > hold_signals THEN 'BUY'
         WHEN sell_signals > buy_signals AND sell_signals > hold_signals THEN 'SELL'
         WHEN hold_signals > 0 THEN 'HOLD'
         ELSE 'NEUTRAL' END AS rule_signal
FROM (SELECT row_id, {lowered(MODEL_TEXT)} AS low FROM snapshot_posts)"""

CLEAN_CORPUS = rf"""
WITH unlinked AS (
    SELECT row_id, subreddit, regexp_replace({MARKED_TEXT}, '(http|www\.)[^{SPACE}]+', ' ', 'g') AS text
    FROM snapshot_posts WHERE NOT regexp_matches(lower({MARKED_TEXT}), '\[(deleted|removed)\]')
), worded AS (
    SELECT *, regexp_extract_all(regexp_replace(text, '[@#][\pL\p{{Nd}}_]+', ' ', 'g'), '[A-Za-z]+') AS words
    FROM unlinked
)
SELECT row_id, subreddit, array_to_string(words, ' ') AS clean_text
FROM worded WHERE len(words) >= 6 QUALIFY row_id = min(row_id) OVER (PARTITION BY clean_text)"""

CONTENT_TOKENS = f"""
SELECT row_id,
    [word FOR word IN string_split(lower(clean_text), ' ') IF len(word) > 1 AND word NOT IN {lexicon.STOP_WORDS}] tokens
FROM ({CLEAN_CORPUS})"""

DATASET_INVENTORY = """
SELECT if(lower(subreddit) IN ('eth', 'btc', 'cryptomarkets'), lower(subreddit), 'other') AS dataset, subreddit,
    count(*) AS posts, count(DISTINCT (source_path, file_name)) AS files,
    sum(coalesce(score, 0))::BIGINT AS total_score, sum(len(concat(title, selftext)))::BIGINT AS text_chars
FROM snapshot_posts GROUP BY ALL"""

POST_HOURS = f"""
SELECT *, {FILE_DATE} AS snap_date, {FILE_TIME} AS snap_time,
    CASE WHEN snap_time < '24' THEN try_cast(snap_time[:2] AS INT) END AS snap_hour,
    to_timestamp(epoch(snap_date) + 3600 * snap_hour) AS hour_ts
FROM snapshot_posts"""

SNAPSHOT_TIMES = f"""
SELECT source_path, file_name, snap_date, snap_time, snap_hour, hour_ts, hour_ts - INTERVAL 8 HOUR AS utc_ts,
    count(*) AS posts
FROM ({POST_HOURS}) GROUP BY ALL"""

SUBREDDITS = "SELECT DISTINCT subreddit FROM snapshot_posts"

_DIMENSION = "SELECT '{0}' AS dimension, {0}::VARCHAR AS dim_value FROM dated"

VALUE_DISTRIBUTION = f"""
WITH dated AS (SELECT *, {FILE_DATE} AS post_date FROM snapshot_posts)
SELECT dimension, dim_value, count(*) AS posts, posts / sum(posts) OVER (PARTITION BY dimension) AS post_share,
    row_number() OVER (PARTITION BY dimension ORDER BY posts DESC, dim_value)::INT AS value_rank
FROM ({format_each(_DIMENSION, ("subreddit", "source_path", "is_comment", "flair", "post_date"), " UNION ALL ")})
WHERE dim_value IS NOT NULL GROUP BY 1, 2"""

POST_MEASURES = f"""
SELECT lower(subreddit) AS subreddit, score, {words("selftext")} AS text_word_count, {words("title")} title_word_count
FROM snapshot_posts"""

_DESCRIPTION = """
SELECT '{0}' AS measure, count({0}) AS n, avg({0}) AS mean_value, stddev_samp({0}) AS std_value,
    min({0})::DOUBLE AS min_value, quantile_cont({0}, 0.25) AS p25, quantile_cont({0}, 0.5) AS p50,
    quantile_cont({0}, 0.75) AS p75, max({0})::DOUBLE AS max_value
FROM measures"""

POST_DESCRIPTION = f"""
WITH measures AS ({POST_MEASURES})
{format_each(_DESCRIPTION, ("score", "text_word_count", "title_word_count"), " UNION ALL ")}"""
