"""DuckDB reference queries for the sentiment jobs."""

from crowdtide import lexicon, schemas
from crowdtide.plans import ingestion_sql, posts_sql
from crowdtide.plans.common_sql import (
    COIN_PREFIX,
    FILE_DATE,
    FILE_TIME,
    format_each,
    finite,
    parse_date,
    text_scores,
)

_INDICES = """count(*) AS posts, avg(positive) AS b_b1, avg(positive_prefix) AS b_b1_prefix,
    weighted_avg(positive, if(score > 0, score, 1)) AS b_b2,
    weighted_avg(positive_prefix, if(score > 0, score, 1)) AS b_b2_prefix,
    count(*) FILTER (positive > 0.8) / count(*) AS b_a4,
    count(*) FILTER (positive_prefix > 0.8) / count(*) AS b_a4_prefix"""

FINITE_INDICES = ", ".join(
    f"{finite(name)} AS {name}" for name in schemas.SENTIMENT_INDICES
)


def _mask_text(text_expr: str) -> str:
    mask_expr = "CASE WHEN piece LIKE '@_%' THEN '@user' WHEN piece LIKE 'http%' THEN 'http' ELSE piece END"
    return f"array_to_string([{mask_expr} FOR piece IN string_split({text_expr}, ' ')], ' ')"


def _with_texts(posts_query: str) -> str:
    body_expr = "coalesce(selftext, '')"
    prefixed_expr = f"{COIN_PREFIX} || {body_expr}"
    return f"SELECT *, {_mask_text(body_expr)} AS plain_text, {_mask_text(prefixed_expr)} AS prefixed_text FROM ({posts_query})"


def _score_posts(posts_query: str) -> str:
    labels = lexicon.SENTIMENT_LABELS
    probability_cols = ", ".join(
        f"round_even({table_alias}.probs[{index}], 4) AS {label}{suffix}"
        for table_alias, suffix in (("plain", ""), ("prefixed", "_prefix"))
        for index, label in enumerate(labels, start=1)
    )
    return f"""
WITH inputs AS ({_with_texts(posts_query)}),
    scores AS ({text_scores("SELECT unnest([plain_text, prefixed_text]) AS text FROM inputs", "sentiment", labels)})
SELECT inputs.*, {probability_cols}, {list(labels)}[plain.best] AS top_label
FROM inputs JOIN scores plain ON plain.text = plain_text JOIN scores prefixed ON prefixed.text = prefixed_text"""


MASKED_TEXT = f"SELECT row_id, plain_text, prefixed_text FROM ({_with_texts('FROM snapshot_posts')})"

POST_SENTIMENT = f"""
SELECT row_id, negative, neutral, positive, negative_prefix, neutral_prefix, positive_prefix, top_label
FROM ({_score_posts("FROM snapshot_posts")})"""

SNAPSHOT_INDICES = f"""
SELECT lower(subreddit) AS symbol, source_path, file_name, {FILE_DATE} AS snap_date, {FILE_TIME} snap_time, {_INDICES}
FROM ({_score_posts("FROM snapshot_posts")}) GROUP BY ALL"""

HOURLY_INDICES = f"""
SELECT lower(subreddit) AS symbol, hour_ts, {_INDICES}
FROM ({_score_posts(posts_sql.POST_HOURS)}) WHERE hour_ts IS NOT NULL GROUP BY ALL"""

_BATCH_RECORDS = f"""
SELECT *, split_part(file_path, '/', 2) AS subreddit, {parse_date("split_part(file_path, '/', 3)")} AS snap_date
FROM ({ingestion_sql.GOOD_SNAPSHOT_RECORDS})
WHERE regexp_full_match(file_path, 'batches(/[^/]+){{3}}') AND snap_date IS NOT NULL"""

BATCH_FILE_INDICES = f"""
SELECT subreddit AS symbol, snap_date, file_name, {FILE_TIME} AS snap_time, {_INDICES}
FROM ({_score_posts(_BATCH_RECORDS)}) GROUP BY ALL"""

FILE_LEDGER = f"""
SELECT file_path, {parse_date("split_part(file_path, '/', 3)")} AS snap_date,
    if(status = 'ok', 'scored', 'rejected') AS state, nullif(status, 'ok') AS problem, 1 AS attempts
FROM ({ingestion_sql.SNAPSHOT_AUDIT})
WHERE regexp_full_match(file_path, 'batches(/[^/]+){{3}}') AND snap_date IS NOT NULL"""

PENDING_DATES = f"""
SELECT symbol, snap_date, count(DISTINCT (source_path, file_name)) AS files, count(*) AS posts
FROM (SELECT *, lower(subreddit) AS symbol, {FILE_DATE} AS snap_date FROM snapshot_posts)
    ANTI JOIN sentiment_history USING (symbol, snap_date)
WHERE snap_date IS NOT NULL GROUP BY ALL"""

MERGED_HISTORY = rf"""
WITH candidates AS (
    SELECT symbol, snap_date, file_name, snap_time, {FINITE_INDICES}, 'history' AS origin FROM sentiment_history
    UNION ALL BY NAME
    SELECT *, 'new' AS origin FROM ({SNAPSHOT_INDICES}) WHERE snap_date IS NOT NULL
)
SELECT symbol, snap_date, file_name,
    if(regexp_full_match(snap_time, '\d{{1,3}}'), lpad(snap_time, 4, '0'), snap_time) AS snap_time,
    {format_each("{0}", schemas.SENTIMENT_INDICES)}, origin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY symbol, snap_date, file_name ORDER BY origin, source_path) = 1"""
