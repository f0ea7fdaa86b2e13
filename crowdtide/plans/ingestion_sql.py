"""DuckDB reference queries for the expected output of the ingestion jobs."""

from crowdtide import schemas
from crowdtide.plans.common_sql import format_each, latest_fetch, parse_date

_ANY_FIELD = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_CLOSED_FIELD = r'"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|'


def _csv_lines(table: str) -> str:
    """Build a query for each file's non-empty CSV records, numbered from 1, with their fields and the file's header."""
    return rf"""
WITH cut AS (
    SELECT file_path, list_filter(
        [regexp_replace(line, '\r?\n$', '')
         FOR line IN regexp_extract_all(file_text, '{_ANY_FIELD}(?:,{_ANY_FIELD})*\n?')],
        lambda line: line <> '') AS lines
    FROM {table}
), numbered AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM cut
), split AS (
    SELECT file_path, line_no, regexp_full_match(line || ',', '(?:(?:{_CLOSED_FIELD}),)+') AS closed,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '({_CLOSED_FIELD}),', 1)] AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header,
    line_no > 1 AND closed AND len(fields) = len(header) AS well_formed
FROM split"""


def _cell(column: str) -> str:
    return f"nullif(fields[list_position(header, '{column}')], '')"


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal number, yielding null if it is invalid."""
    is_numeric = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def _parse_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


_CURRENT_SUBMISSIONS = latest_fetch("submissions", "submission_id")

_RANKED_SUBMISSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY created_ts DESC, submission_id DESC)::INT AS listing_rank
FROM ({_CURRENT_SUBMISSIONS}) QUALIFY listing_rank <= 100"""


def _flatten_threads(submissions: str) -> str:
    return f"""
WITH parents AS ({submissions})
SELECT false AS is_comment, submission_id AS source_id, submission_id, subreddit, title, selftext, score, flair
FROM parents WHERE selftext <> ''
UNION ALL
SELECT true, comment_id, submission_id, subreddit, title, body, replies.score, flair
FROM ({latest_fetch("thread_comments", "comment_id")}) replies JOIN parents USING (submission_id)
WHERE is_top_level AND NOT is_stub"""


FLATTENED_THREADS = _flatten_threads(_CURRENT_SUBMISSIONS)

NEWEST_SUBMISSIONS = f"SELECT subreddit, listing_rank, submission_id, created_ts, title, score FROM ({_RANKED_SUBMISSIONS})"

COLLECTED_SNAPSHOTS = f"""
WITH stamps AS (
    SELECT subreddit, strftime(make_timestamp(epoch_us(max(fetched_at))) + INTERVAL 8 HOUR, '%Y-%m-%d_%H%M') AS stamp
    FROM ({_CURRENT_SUBMISSIONS}) GROUP BY subreddit
)
SELECT 'reddit_data_' || subreddit || '_' || stamp || '.csv' AS file_name,
    subreddit, is_comment, source_id, title, selftext, score, flair
FROM ({_flatten_threads(_RANKED_SUBMISSIONS)}) JOIN stamps USING (subreddit)"""

_SNAPSHOT_RECORDS = f"""
SELECT file_path, split_part(file_path, '/', -1) AS file_name, line_no,
    CASE WHEN NOT ends_with(file_name, '.csv') OR file_name IN ('BTC_prices.csv', 'ETH_preprocessed.csv') THEN 'ignored'
         WHEN file_text IS NULL THEN 'unreadable'
         WHEN header IS NULL THEN 'empty'
         WHEN NOT list_has_all(header, ['title', 'selftext', 'is_comment', 'score']) THEN 'bad_header'
         ELSE 'ok' END AS status,
    {_cell("title")} AS title, {_cell("selftext")} AS selftext, lower({_cell("is_comment")}) = 'true' AS is_comment,
    {_parse_integer(_cell("score"))} AS score, {_cell("flair")} AS flair,
    coalesce(status = 'ok' AND well_formed AND lower({_cell("is_comment")}) IN ('true', 'false')
             AND ({_cell("score")} IS NULL OR score IS NOT NULL), false) AS good
FROM snapshot_files LEFT JOIN ({_csv_lines("snapshot_files")}) USING (file_path)"""

GOOD_SNAPSHOT_RECORDS = f"FROM ({_SNAPSHOT_RECORDS}) WHERE good"

SNAPSHOT_AUDIT = f"""
SELECT file_path, status, count(*) FILTER (good) AS good_rows,
    count(*) FILTER (status = 'ok' AND line_no > 1 AND NOT good) AS bad_rows
FROM ({_SNAPSHOT_RECORDS}) GROUP BY ALL"""

INGESTED_POSTS = f"""
SELECT if(lower(split_part(file_path, '/', -2)) = 'reddit_data' AND contains(file_name, 'reddit_data_'),
          split_part(replace(file_name, 'reddit_data_', ''), '_', 1),
          lower(split_part(file_path, '/', -2))) AS subreddit,
    regexp_replace(file_path, '/[^/]*$', '') AS source_path, file_name, title, selftext, is_comment, score, flair
FROM ({GOOD_SNAPSHOT_RECORDS}) WHERE regexp_matches(file_path, '^(reddit_data|ETH|BTC)/')"""

_MARKET_RECORDS = f"FROM ({_csv_lines('market_files')}) WHERE well_formed"

_PRICE_VALUES = ", ".join(
    f"{number(_cell(header))} AS {name}"
    for header, name in zip(schemas.BAR_HEADERS, schemas.BAR_VALUES)
)

PRICE_FILE_BARS = rf"""
WITH bars AS (
    SELECT regexp_extract(file_path, '^prices/([^/]+)_prices\.csv$', 1) AS symbol,
        if('Date' IN header, '1d', '1h') AS bar_interval,
        if('Date' IN header, {_cell("Date")}, {_cell("Datetime")}) AS spelled, {_PRICE_VALUES}
    {_MARKET_RECORDS}
)
SELECT symbol, bar_interval,
    try_cast(spelled || CASE len(spelled) WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END AS TIMESTAMPTZ) AS ts,
    {format_each("{0}", schemas.BAR_VALUES)}
FROM bars
WHERE symbol <> '' AND ts IS NOT NULL
    AND regexp_full_match(spelled, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d(:?\d\d)?)?)?')"""

SAVED_SIGNALS = rf"""
SELECT regexp_extract(file_path, '/([^_]+)_', 1) AS coin, split_part(file_path, '_', -3) AS model_name,
    {parse_date(_cell("date"))} AS signal_date, {_cell("daily_signal")} AS daily_signal,
    {", ".join(f"{number(_cell(name))} AS {name}" for name in schemas.SIGNAL_CSV.names[2:6])},
    {_parse_integer(_cell("total_posts"))} AS total_posts, {number(_cell("avg_confidence"))} AS avg_confidence,
    {_parse_integer(_cell("total_score"))} AS total_score, {_cell("model_used")} AS model_used
{_MARKET_RECORDS} AND regexp_full_match(file_path, 'predicted_signals/[^/_]+_[^/_]+_daily_signals\.csv')"""

DAILY_PERFORMANCE = rf"""
SELECT regexp_extract(file_path, '^price_datasets/([^/]+)_parsed\.csv$', 1) AS coin,
    {parse_date(_cell("date"))} AS perf_date,
    if('performance by day' IN header, {_cell("performance by day")}, {_cell("performance")}) AS performance_by_day
{_MARKET_RECORDS} AND coin <> ''"""

IMPORTED_ROW_COUNTS = rf"""
WITH bars AS ({PRICE_FILE_BARS}), readings AS (
    SELECT DISTINCT regexp_extract(file_path, '^sentiments/([^/_]+)_[^/]*\.csv$', 1) AS symbol,
        {parse_date(_cell("date"))} AS snap_date, {_cell("file")} AS file_name
    {_MARKET_RECORDS} AND symbol <> '' AND snap_date IS NOT NULL AND file_name IS NOT NULL
)
SELECT 'snapshot_posts' AS name, count(*) AS row_count FROM ({INGESTED_POSTS})
UNION ALL SELECT 'hourly_bars', count(DISTINCT (symbol, floor(epoch(ts) / 3600))) FROM bars WHERE bar_interval = '1h'
UNION ALL SELECT 'daily_bars', count(DISTINCT (symbol, floor(epoch(ts) / 86400))) FROM bars WHERE bar_interval = '1d'
UNION ALL SELECT 'sentiment_history', count(*) FROM readings"""

SERIES_ROW_COUNTS = """
SELECT 'hourly_bars' AS name, symbol, count(DISTINCT ts) AS row_count FROM hourly_bars GROUP BY symbol
UNION ALL SELECT 'daily_bars', symbol, count(DISTINCT bar_date) FROM daily_bars GROUP BY symbol
UNION ALL SELECT 'sentiment_history', symbol, count(DISTINCT (snap_date, file_name)) FROM sentiment_history GROUP BY 2
"""

COMPACTED_ROW_COUNTS = f"""
WITH delivered AS (
    SELECT 'hourly_bars' AS name, symbol FROM hourly_bars
    UNION ALL SELECT 'daily_bars', symbol FROM daily_bars
    UNION ALL SELECT 'sentiment_history', symbol FROM sentiment_history
)
SELECT name, symbol, count(*) AS rows_before, min(row_count) AS rows_after
FROM delivered JOIN ({SERIES_ROW_COUNTS}) USING (name, symbol)
GROUP BY name, symbol
"""
