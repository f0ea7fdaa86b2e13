"""Post filtering, relevance scoring and routing. All transformations are row-wise except the funnel aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions.relevance import DEFAULT_RULES, RelevanceRules
from crowdtide.functions.text import (
    coin_name,
    compose_text,
    concat_text,
    contains_any,
    outlook_prefix,
    strip,
)
from crowdtide.functions.times import date_from_filename
from crowdtide.operators.tables import compute_once

# Subreddits with a dedicated dataset.
MAIN_SUBREDDITS = ("eth", "btc", "cryptomarkets")

FILTER_METHODS = ("basic", "advanced")


def filter_subreddits(
    posts: DataFrame, names: Sequence[str], negate: bool = False
) -> DataFrame:
    """Keep posts from the given subreddits (case-insensitive), or exclude them if ``negate`` is set."""
    is_match = F.lower("subreddit").isin(*(name.lower() for name in names))
    return posts.filter(~is_match if negate else is_match)


def with_dataset(posts: DataFrame, names: Sequence[str] = MAIN_SUBREDDITS) -> DataFrame:
    """Add ``dataset``: the lowercased subreddit if it is in ``names``, else 'other'."""
    subreddit = F.lower("subreddit")
    return posts.withColumn(
        "dataset",
        F.when(subreddit.isin(*map(str.lower, names)), subreddit).otherwise("other"),
    )


def with_day_key(posts: DataFrame) -> DataFrame:
    """Lowercase ``subreddit`` and add a nullable ``post_date`` parsed from the snapshot file name."""
    dated_posts = compute_once(posts, post_date=date_from_filename(F.col("file_name")))
    return dated_posts.withColumn("subreddit", F.lower("subreddit"))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Add the day key and drop posts without a snapshot date."""
    return with_day_key(posts).filter(F.col("post_date").isNotNull())


def model_text() -> Column:
    """Concatenate title and body for the signal models and the trading filter. Comments include their thread title."""
    return concat_text(F.col("title"), F.col("selftext"))


def with_full_text(posts: DataFrame) -> DataFrame:
    """Add ``full_text``, the text that best represents each post."""
    stripped = posts.withColumns(
        {"_title": strip(F.col("title")), "_body": strip(F.col("selftext"))}
    )
    full_text = compose_text(F.col("_title"), F.col("_body"), F.col("is_comment"))
    return stripped.withColumn("full_text", full_text).drop("_title", "_body")


def with_trading_text(posts: DataFrame) -> DataFrame:
    """Add ``trading_text``: the concatenated title and body, lowercased and stripped."""
    return compute_once(posts, trading_text=strip(F.lower(model_text())))


def with_basic_relevance(
    posts: DataFrame, rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Add the basic filter's ``has_topic``, ``has_spam`` and ``is_relevant`` flags."""
    text_lower = F.col("_lowered")
    flags = {
        "has_topic": rules.has_topic(text_lower),
        "has_spam": rules.has_spam(text_lower),
        "is_relevant": rules.passes_basic(text_lower),
    }
    return _with_relevance_text(posts).withColumns(flags).drop("_lowered")


def with_advanced_relevance(
    posts: DataFrame, rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Add the advanced filter's ``relevance_score`` and ``is_relevant`` flag."""
    text_lower = F.col("_lowered")
    scored = _with_relevance_text(posts).withColumn(
        "relevance_score", rules.score(F.col("full_text"), text_lower)
    )
    is_relevant = (F.col("relevance_score") >= rules.min_score) & rules.passes_basic(
        text_lower
    )
    return scored.withColumn("is_relevant", is_relevant).drop("_lowered")


def filter_trading_posts(
    posts: DataFrame, rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``trading_text`` and filter on it to keep posts about trading a coin."""
    return with_trading_text(posts).filter(rules.passes_trading(F.col("trading_text")))


def relevance_funnel(
    posts: DataFrame, rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Count the posts remaining after each filter stage (basic, advanced, trading) per lowercased subreddit."""
    text_lower = F.col("_lowered")
    stages_passed = (
        F.when(~rules.passes_basic(text_lower), 0)
        .when(~rules.has_evidence(F.col("full_text"), text_lower), 1)
        .when(~rules.passes_trading(F.col("trading_text")), 2)
        .otherwise(3)
    )
    evaluated = compute_once(
        with_trading_text(_with_relevance_text(posts)), passed=stages_passed
    )
    stage_counts = [
        F.count_if(F.col("passed") >= stage).alias(name)
        for stage, name in enumerate(
            ("posts", "basic_kept", "advanced_kept", "trading_kept")
        )
    ]
    funnel = evaluated.groupBy(F.lower("subreddit").alias("subreddit")).agg(
        *stage_counts
    )
    return funnel.withColumn("kept_pct", 100.0 * F.col("trading_kept") / F.col("posts"))


def route_coin_mentions(
    posts: DataFrame, mentions: Mapping[str, Sequence[str]] = lexicon.COIN_MENTIONS
) -> DataFrame:
    """Explode general market posts into one ``cryptomarkets_<coin>`` row per coin mentioned in ``full_text``.

    Market posts that mention no coin are dropped. Posts from other subreddits pass through unchanged.
    """
    is_market_post = F.lower("subreddit") == lexicon.MARKET_SUBREDDIT
    text = F.col("_market_text")
    routes = [
        F.when(contains_any(text, terms), f"{lexicon.MARKET_SUBREDDIT}_{c}")
        for c, terms in mentions.items()
    ]
    targets = F.when(text.isNull(), F.array("subreddit")).otherwise(F.array(*routes))
    routed = posts.withColumn(
        "_market_text", F.when(is_market_post, F.lower("full_text"))
    ).withColumn("subreddit", F.explode(targets))
    return routed.filter(text.isNull() | F.col("subreddit").isNotNull()).drop(
        "_market_text"
    )


def preprocess_posts(
    posts: DataFrame, method: str = "advanced", rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Keep relevant posts, prefix ``full_text`` with the coin, add the day key and route market posts by coin."""
    if method not in FILTER_METHODS:
        raise ValueError(
            f"Unknown filter method {method!r}; choose from {', '.join(FILTER_METHODS)}."
        )
    text = F.col("full_text")
    text_lower = F.col("_lowered")
    is_relevant = (
        rules.passes_basic(text_lower)
        if method == "basic"
        else rules.passes_advanced(text, text_lower)
    )
    relevant_posts = _with_relevance_text(posts).filter(is_relevant).drop("_lowered")
    prefixed = relevant_posts.withColumn(
        "full_text", outlook_prefix(text, coin_name(F.col("subreddit")))
    )
    return route_coin_mentions(with_day_key(prefixed))


def _with_relevance_text(posts: DataFrame) -> DataFrame:
    composed = with_full_text(posts).withColumnRenamed("full_text", "_composed")
    return compute_once(
        composed, full_text=F.col("_composed"), _lowered=F.lower("_composed")
    ).drop("_composed")
