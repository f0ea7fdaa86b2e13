"""Filter web captures against blocklists and allowlists as of each page's fetch time.

Domains change owners and compromised sites get cleaned up, so a current list would misclassify an old crawl. Each list
is therefore a changelog of timestamped entries with these columns:

- ``list_name``, and ``verdict``, which is ``block`` or ``allow``
- ``pattern``: a host, which also matches its subdomains, with an optional path prefix, as in ``example.com/ads``.
  A pattern with a query, as in ``example.com/watch?v=1``, matches only that exact path, with at least those parameters.
- ``action``, which is ``add`` or ``remove``, and its timestamp ``effective_at``
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import join_lookup, broadcast_if_small, skew_safe_join
from crowdtide.operators.tables import compute_once

_RULE_COLUMNS = ["list_name", "verdict", "host", "path", "query"]

# Matches an optional scheme and credentials, the host (group 1), an optional port, the path (2) and the query (3).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)*+(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)\??([^#\s]*)"


def build_validity_intervals(
    entries: DataFrame, expire_after: datetime.timedelta | None = None
) -> DataFrame:
    """Convert changelog entries into non-overlapping ``[valid_from, valid_to)`` intervals for each rule.

    ``valid_to`` is null while a rule is active. If ``expire_after`` is set, a rule also expires that long after it was
    last added. Otherwise, adding an active rule is a no-op, as is removing an inactive one. A removal takes precedence
    over an addition with the same timestamp. Entries with a missing host or timestamp, or an unknown action or
    verdict, are ignored.
    """
    events = entries.select(
        "list_name",
        F.lower("verdict").alias("verdict"),
        _parse_host(F.col("pattern")).alias("host"),
        F.array_join(_parse_path_segments(F.col("pattern")), "/").alias("path"),
        F.array_join(_parse_query_parameters(F.col("pattern")), "&").alias("query"),
        F.col("effective_at").cast("timestamp").alias("at"),
        F.lower("action").alias("action"),
    ).filter(
        "host != '' AND at IS NOT NULL AND action IN ('add', 'remove') AND verdict IN ('block', 'allow')"
    )
    # Deduplicate entries so that the window has one row per rule and timestamp.
    states = events.groupBy(*_RULE_COLUMNS, "at").agg(
        F.bool_and(F.col("action") == "add").alias("listed")
    )
    rule_window = Window.partitionBy(*_RULE_COLUMNS).orderBy("at")
    # Add microseconds, because interval arithmetic uses the session time zone, where DST days have 23 or 25 hours.
    ttl_micros = F.lit(
        expire_after // datetime.timedelta(microseconds=1) if expire_after else None
    )
    expires_at = F.timestamp_micros(F.unix_micros("at") + ttl_micros)
    intervals = states.withColumn(
        "until", F.least(F.lead("at").over(rule_window), expires_at)
    ).filter("listed")
    is_interval_start = ~F.lag("until").over(rule_window).eqNullSafe(F.col("at"))
    with_starts = intervals.withColumn("opened", F.when(is_interval_start, F.col("at")))
    with_valid_from = with_starts.withColumn(
        "valid_from", F.max("opened").over(rule_window)
    )
    return with_valid_from.groupBy(*_RULE_COLUMNS, "valid_from").agg(
        F.max_by("until", "at").alias("valid_to")
    )


def apply_url_rules(
    captures: DataFrame,
    intervals: DataFrame,
    *,
    url_col: str = "url",
    time_col: str = "fetched_at"
) -> DataFrame:
    """Add a ``blocked`` flag to each capture, along with the highest-precedence matching rule as of its fetch time.

    ``intervals`` is the output of ``build_validity_intervals``. The selected rule is returned as ``list_name``,
    ``verdict``, ``pattern``, ``valid_from`` and ``valid_to``. The ``n_active_rules`` matching rules are ranked by
    longest host, then longest path, then longest query, then ``allow`` before ``block``, then list name. Host matching
    is case-insensitive. Path and parameter matching is case-sensitive, after percent-decoding and resolving dot
    segments.

    A capture with a null URL or timestamp matches no rule and is not blocked. Duplicate captures get the same result,
    and empty input returns no rows. Input columns with the same name as an added column, such as ``verdict`` or
    ``pattern``, are overwritten.
    """
    host_path = F.concat_ws("/", "host", F.nullif("path", F.lit("")))
    query = F.nullif("query", F.lit(""))
    # Include the first query parameter in the join key to limit fan-out when many rules share a path.
    join_key = F.concat_ws("?", host_path, F.substring_index(query, "&", 1))
    rules = runtime.materialize(
        intervals.withColumns(
            {"pattern": F.concat_ws("?", host_path, query), "key": join_key}
        )
    )
    depths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))
    ).first()
    fetches = captures.select(
        F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("at")
    ).distinct()
    url = F.col("url")
    parsed = compute_once(
        fetches,
        site=_parse_host(url),
        segments=_parse_path_segments(url),
        parameters=_parse_query_parameters(url),
    )
    candidates = parsed.select(
        "url",
        "at",
        F.explode(_candidate_rule_keys(*(depth or 1 for depth in depths))).alias("key"),
    )

    # A rule's intervals do not overlap, so this as-of join matches at most one interval per capture and rule.
    is_active = (F.col("valid_from") <= F.col("at")) & F.coalesce(
        F.col("at") < F.col("valid_to"), F.lit(True)
    )
    has_parameters = query.isNull() | (
        F.size(F.array_except(F.split("query", "&"), _parse_query_parameters(url))) == 0
    )
    matches = skew_safe_join(candidates, rules, "key", "url").filter(
        is_active & has_parameters
    )
    precedence = F.struct(
        -F.length("host"), -F.length("path"), -F.length("query"), "verdict", "list_name"
    )
    best_rule = F.min_by(
        F.struct("list_name", "verdict", "pattern", "valid_from", "valid_to"),
        precedence,
    )
    best_matches = matches.groupBy("url", "at").agg(
        best_rule.alias("rule"), F.count("*").alias("n_active_rules")
    )
    verdicts = runtime.materialize(
        best_matches.select("url", "at", "rule.*", "n_active_rules")
    )

    lookup_keys = {"url": F.col(url_col), "at": F.col(time_col).cast("timestamp")}
    with_verdicts = join_lookup(captures, broadcast_if_small(verdicts), lookup_keys)
    return with_verdicts.withColumns(
        {
            "n_active_rules": F.coalesce("n_active_rules", F.lit(0)),
            "blocked": F.col("verdict").eqNullSafe("block"),
        }
    )


def _parse_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*."))


def _parse_path_segments(url: Column) -> Column:
    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    segments = F.array_remove(
        _split_and_decode(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "."
    )
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)


def _parse_query_parameters(url: Column) -> Column:
    return F.sort_array(
        F.array_distinct(_split_and_decode(F.regexp_extract(url, _URL_PATTERN, 3), "&"))
    )


def _split_and_decode(text: Column, separator: str) -> Column:
    """Split a path or query into decoded, non-empty parts. Preserve escaped delimiters, malformed escapes and ``+``."""

    def decode(part: Column) -> Column:
        escaped = F.regexp_replace(part, "(?i)%(?=2F|3F|26|25)", "%25")
        return F.coalesce(
            F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))), part
        )

    parts = F.array_remove(F.split(text, separator), "")
    return F.when(text.contains("%"), F.transform(parts, decode)).otherwise(parts)


def _candidate_rule_keys(max_labels: int, max_segments: int) -> Column:
    """Return the join keys of all rules that could match a parsed URL, up to the maximum rule depth."""
    hosts = F.array_distinct(
        F.array(
            *(
                F.substring_index("site", ".", -count)
                for count in range(1, max_labels + 1)
            )
        )
    )
    paths = F.array_distinct(
        F.array(*(F.slice("segments", 1, count) for count in range(max_segments + 1)))
    )
    parameters = F.when(
        F.size("segments") <= max_segments, F.col("parameters")
    ).otherwise(F.array())

    def build_host_keys(host: Column) -> Column:
        query_keys = F.transform(
            parameters,
            lambda param: F.concat_ws("?", F.concat_ws("/", host, "segments"), param),
        )
        return F.concat(
            F.transform(paths, lambda path: F.concat_ws("/", host, path)), query_keys
        )

    return F.flatten(F.transform(hosts, build_host_keys))
