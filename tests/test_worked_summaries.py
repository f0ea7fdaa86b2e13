"""Tests for run summaries and market overviews against hand-computed results on synthetic rows."""

import math

from pytest import approx

from crowdtide import schemas
from crowdtide.functions.votes import MAX_ACTION_CONFIDENCE
from crowdtide.models.text import LinearScorer
from crowdtide.operators import signals
from crowdtide.plans import daily
from tests.helpers import day, make_df, hour, records, write_table


def test_run_summary_counts_posts_before_and_after_trading_filter(spark):
    texts = [
        (1, "buy bitcoin at $100 this week"),
        (2, "buy bitcoin at $90 this week"),
        (2, "sell bitcoin at $200 this week"),
        (3, "bitcoin at $100, check my profile"),
        (4, "a cat sat on a mat"),
    ]
    rows = [
        (
            row_id,
            "btc",
            "btc",
            f"reddit_data_btc_2025-01-0{day_of_month}_0900.csv",
            "hi",
            text,
            False,
            1,
            None,
            hour(0),
        )
        for row_id, (day_of_month, text) in enumerate(texts)
    ]
    scorer = LinearScorer({"buy": {"buy": 9.0}, "sell": {"sell": 9.0}})
    (summary,) = records(
        signals.run_summary(
            make_df(spark, schemas.TABLE_SCHEMAS["snapshot_posts"], rows), scorer
        )
    )
    assert [
        summary[name] for name in ("rows_in", "rows_kept", "kept_pct", "signal_days")
    ] == [4, 3, 75.0, 2]
    assert [
        summary[f"{signal}_posts"] for signal in ("buy", "sell", "hold", "neutral")
    ] == [2, 1, 0, 0]
    assert summary["avg_confidence"] == approx(MAX_ACTION_CONFIDENCE)


def test_market_overview_prices_all_coins_and_predicts_only_with_full_window(
    spark, tmp_path
):
    bars = [
        ("eth", day(n), 10.0 + n, 30.0, 5.0, 9.0 + n, 100.0 + n, 1 + n % 4, hour(0))
        for n in range(12)
    ]
    write_table(
        tmp_path,
        "daily_bars",
        [*bars, ("new", day(11), 2.0, 3.0, 1.0, 2.0, 5.0, None, hour(0))],
    )
    write_table(
        tmp_path, "live_quotes", [("eth", hour(1), 24.0), ("eth", hour(2), 25.0)]
    )
    # Bias-only model: 7:1:1:1 odds in favor of an uptrend, regardless of the window's features.
    biases = [
        ("trend", label, "<bias>", math.log(7) if label == "3" else 0.0)
        for label in "1234"
    ]
    overview_df = daily.market_overview(
        spark, write_table(tmp_path, "model_weights", biases)
    )
    eth_row, new_coin_row = (
        list(row.values()) for row in records(overview_df, "symbol")
    )
    assert eth_row[:5] == ["eth", day(11), 21.0, 25.0, "quote"]
    assert eth_row[5:] == [
        day(12),
        "Uptrend",
        "Uptrend continuation signal.",
        approx(0.7),
        1,
    ]
    assert new_coin_row == ["new", day(11), 2.0, 2.0, "close", *[None] * 5]
