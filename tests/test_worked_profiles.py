"""Tests for data profiling and post routing against hand-computed results on synthetic rows."""

import math

from pytest import approx

from crowdtide.operators import posts, profiling
from tests.helpers import day, make_df, records


def test_value_distribution_ranks_by_count_then_value_and_excludes_nulls(spark):
    rows = [
        ("news", True),
        ("news", True),
        ("meme", True),
        ("daily", False),
        (None, True),
    ]
    df = make_df(spark, "flair string, is_comment boolean", rows)
    actual_df = profiling.value_distribution(df, df.columns)
    assert [
        tuple(row.values()) for row in records(actual_df, "dimension", "value_rank")
    ] == [
        ("flair", "news", 2, 0.5, 1),
        ("flair", "daily", 1, 0.25, 2),
        ("flair", "meme", 1, 0.25, 3),
        ("is_comment", "true", 4, 0.8, 1),
        ("is_comment", "false", 1, 0.2, 2),
    ]


def test_describe_posts_uses_sample_stddev_and_interpolated_quartiles(spark):
    rows = [(score, "one two", "title") for score in (-2, 0, 0, 10, None)]
    stats_df = profiling.describe_posts(
        make_df(spark, "score long, selftext string, title string", rows)
    )
    score_stats, text_stats, title_stats = (
        list(row.values())[1:] for row in records(stats_df, "measure")
    )
    assert score_stats == approx([4, 2, math.sqrt(88 / 3), -2, -0.5, 0, 2.5, 10])
    assert text_stats == [5, 2, 0, 2, 2, 2, 2, 2]
    assert title_stats == [5, 1, 0, 1, 1, 1, 1, 1]


def test_distinct_values_are_case_sensitive_and_sorted(spark):
    df = make_df(
        spark, "subreddit string", [("eth",), ("btc",), (None,), ("ETH",), ("eth",)]
    )
    assert [
        name for (name,) in profiling.distinct_values(df, "subreddit").collect()
    ] == ["ETH", "btc", "eth"]


def test_market_post_is_routed_to_each_mentioned_coin(spark):
    rows = [
        (1, "CryptoMarkets", "Bitcoin or Ethereum?"),
        (2, "cryptomarkets", "BTC, more BTC"),
        (3, "CryptoMarkets", "stocks are down"),
        (4, "ETH", "bitcoin is up"),
    ]
    routed_df = posts.route_coin_mentions(
        make_df(spark, "row_id long, subreddit string, full_text string", rows)
    )
    assert [
        (row["row_id"], row["subreddit"])
        for row in records(routed_df, "row_id", "subreddit")
    ] == [
        (1, "cryptomarkets_btc"),
        (1, "cryptomarkets_eth"),
        (2, "cryptomarkets_btc"),
        (4, "ETH"),
    ]
