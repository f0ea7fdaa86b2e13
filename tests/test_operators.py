"""Unit tests for DataFrame operators with hand-computed expected values. All posts and prices are synthetic."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from crowdtide import schemas
from crowdtide.operators import (
    corpus,
    datasets,
    evaluation,
    indicators,
    lemmas,
    posts,
    prices,
    profiling,
    scaling,
    sentiment,
    signals,
    tables,
)
from crowdtide.operators.series import HOURLY
from tests.helpers import collect_column, day, make_df, hour, records


@pytest.fixture
def series(spark):
    """Return a factory that builds a single-symbol hourly DataFrame from numeric columns."""

    def make_series(**columns):
        fields = [
            f"{name} {'int' if name.endswith(('_label', '_class', '_idx')) else 'double'}"
            for name in columns
        ]
        rows = [
            ("eth", hour(offset), *values)
            for offset, values in enumerate(zip(*columns.values()))
        ]
        return make_df(
            spark, ", ".join(["symbol string, ts timestamp", *fields]), rows[::-1]
        )

    return make_series


def readings(spark, *entries):
    rows = [
        ("eth", date, time, f"file {time}", *[value] * 6)
        for date, time, value in entries
    ]
    return make_df(spark, schemas.TABLE_SCHEMAS["sentiment_history"], rows)


def test_candle_geometry(series):
    bars_df = series(
        close_price=[12, 12],
        high_price=[15, 15],
        low_price=[8, 8],
        open_price=[10, None],
    )
    shapes = [
        [row[name] for name in schemas.CANDLE_SHAPE]
        for row in records(prices.candle_geometry(bars_df), "ts")
    ]
    assert shapes == [[2, 7, 3, 2], [None, 7, None, None]]
    assert collect_column(prices.candle_direction(bars_df), "direction", "ts") == [
        "up",
        "down",
    ]


@pytest.mark.parametrize("returns", [prices.log_returns, prices.log_diffs])
def test_zero_value_makes_current_and_next_log_return_null(series, returns):
    bars_df = series(**dict.fromkeys(schemas.BAR_VALUES, [10, 0, 5, 10]))
    assert collect_column(returns(bars_df, HOURLY), "log_volume", "ts") == [
        None,
        None,
        None,
        approx(math.log(2)),
    ]


def test_moving_averages(series):
    assert collect_column(
        indicators.ema(series(x=[10, 20, 30]), HOURLY, "x", 3), "ema_3", "ts"
    ) == [10, 15, 22.5]
    assert collect_column(
        indicators.hull_ma(series(x=[10, 20, 30]), HOURLY, "x", 3), "hull_sma", "ts"
    ) == [10, 25, 37.5]
    atr_df = indicators.atr(
        series(high_price=[12, 15], low_price=[9, 13], close_price=[10, 14]), HOURLY, 3
    )
    assert [(row["true_range"], row["atr"]) for row in records(atr_df, "ts")] == [
        (3, 3),
        (5, 4),
    ]


def test_reversal_requires_countertrend_move_beyond_atr_threshold(series):
    df = series(
        close_price=[10, 13, 15, 12, 9, 20],
        prev_gradient=[-1, -1, 1, 0, None, -1],
        atr=[1] * 6,
    )
    labelled_df = indicators.reversal_labels(
        df, HOURLY, indicators.ReversalRule(atr_multiple=2, bars_ahead=1)
    )
    assert collect_column(labelled_df, "raw_label", "ts") == [1, 0, 2, 0, 0, 0]


def test_trend_continues_until_next_reversal(series):
    labelled_df = indicators.trend_labels(series(raw_label=[0, 2, 0, 1, 0]), HOURLY)
    assert collect_column(labelled_df, "train_label", "ts") == [3, 2, 4, 1, 3]
    assert collect_column(
        indicators.align_labels(series(x=[1, 2]), labelled_df, HOURLY),
        "class_idx",
        "ts",
    ) == [2, 1]


def test_windows_exclude_current_row_except_when_serving(series):
    df = series(x=[1, 2, 3, 4])
    windows = records(datasets.lookback_windows(df, HOURLY, ["x"], 2), "ts")
    assert [(row["ts"], row["features"]) for row in windows] == [
        (hour(2), [[1], [2]]),
        (hour(3), [[2], [3]]),
    ]
    assert collect_column(datasets.latest_window(df, HOURLY, ["x"], 2), "features") == [
        [[3], [4]]
    ]
    assert datasets.latest_window(df, HOURLY, ["x"], 5).isEmpty()


@pytest.mark.parametrize(("count", "train"), [(1, 0), (5, 4), (7, 5)])
def test_train_split_size_is_rounded_down(series, count, train):
    split_names = collect_column(
        datasets.chronological_split(series(x=range(count)), HOURLY), "split_name", "ts"
    )
    assert split_names == ["train"] * train + ["validation"] * (count - train)


def test_scaler_can_be_fit_on_train_split_only(series):
    df = series(x=[*range(9), 80, 800], class_idx=[0] * 11)
    samples_df = datasets.build_training_set(df, HOURLY, ["x"], 1, fit_on_train=True)
    assert collect_column(samples_df, "features", "ts")[-2:] == [[[1]], [[10]]]


def test_scalers_map_constant_column_to_zero_and_do_not_clip(series):
    df = series(flat=[0.1] * 3, x=[1, 3, 5])
    fit_condition = F.col("x") < 5
    for scaler, expected in (
        (scaling.minmax_scale, [0, 1, 2]),
        (scaling.standard_scale, [-1, 1, 3]),
    ):
        scaled_rows = records(scaler(df, HOURLY, ["flat", "x"], fit_condition), "ts")
        assert [(row["flat"], row["x"]) for row in scaled_rows] == [
            (0, value) for value in expected
        ]


def test_select_feature_set():
    feature_cols = datasets.select_feature_set(
        schemas.HOURLY_FEATURES, ["b_a4"], ["b_b1"]
    )
    assert feature_cols == (*schemas.LOG_RETURNS, "b_b1", "b_b1_prefix", "b_a4")
    with pytest.raises(ValueError, match="b_z"):
        datasets.select_feature_set(schemas.HOURLY_FEATURES, prefixes=["b_z"])


def test_classification_report_returns_zero_on_zero_division(series):
    predictions_df = series(class_idx=[0, 0, 0, 1], pred_class=[0, 0, 2, 0])
    report_df = evaluation.classification_report(
        evaluation.confusion_matrix(predictions_df, ["symbol"]), ["symbol"]
    )
    actual = {
        row["report_row"]: (row["f1_score"], row["support"], row["accuracy"])
        for row in records(report_df)
    }
    assert actual == {
        "0": approx((2 / 3, 3, 0.5)),
        "1": (0, 1, 0.5),
        "2": (0, 0, 0.5),
        "macro": approx((2 / 9, 4, 0.5)),
        "weighted": approx((0.5, 4, 0.5)),
    }


def test_sentiment_indices(spark):
    rows = [(p, p, score, None) for p, score in ((0.9, 8), (0.8, 0), (0.1, -4))] + [
        (None, None, 99, "failed")
    ]
    scored_df = make_df(
        spark, "positive double, positive_prefix double, score long, error string", rows
    )
    [row] = records(sentiment.sentiment_indices(scored_df, []))
    assert (row["b_b1"], row["b_b2"], row["b_a4"]) == approx((0.6, 0.81, 1 / 3))
    assert (row["posts"], row["failed_posts"]) == (4, 1)


def test_tied_and_zero_weight_days_are_neutral(spark):
    rows = [
        (day(0), "BUY", 3, 0.5),
        (day(0), "SELL", 3, 0.5),
        (day(1), "BUY", -1, 0.9),
        (None, "BUY", 9, 0.9),
    ]
    signals_df = make_df(
        spark, "post_date date, signal string, score long, confidence double", rows
    )
    daily_rows = records(
        signals.daily_weighted_signals(signals_df, ["post_date"]), "post_date"
    )
    actual = [
        (
            row["daily_signal"],
            row["signal_strength"],
            row["buy_ratio"],
            row["total_score"],
        )
        for row in daily_rows
    ]
    assert actual == [("NEUTRAL", 0, 0.5, 6), ("NEUTRAL", 0, 0, -1)]


def test_margin_within_rounding_error_counts_as_tie(spark):
    margins = {day(0): 1e-12, day(1): 1e-6}
    rows = [
        row
        for date, margin in margins.items()
        for row in ((date, "BUY", 3, 0.5 + margin), (date, "SELL", 3, 0.5))
    ]
    signals_df = make_df(
        spark, "post_date date, signal string, score long, confidence double", rows
    )
    daily_df = signals.daily_weighted_signals(signals_df, ["post_date"])
    assert collect_column(daily_df, "daily_signal", "post_date") == ["NEUTRAL", "BUY"]


def test_filters_posts_by_subreddit_and_min_length(spark):
    df = make_df(
        spark,
        "row_id int, subreddit string, text string",
        [(2, "ETH", " abcd "), (1, "sol", "a b c")],
    )
    assert collect_column(posts.filter_subreddits(df, ["Eth"]), "row_id") == [2]
    assert collect_column(
        posts.filter_subreddits(df, ["Eth"], negate=True), "row_id"
    ) == [1]
    assert collect_column(corpus.filter_min_length(df, "text", chars=5), "row_id") == [
        1
    ]
    assert collect_column(corpus.filter_min_length(df, "text", words=3), "row_id") == [
        1
    ]


def test_set_operations_and_ordering(series):
    long_df = series(x=[2, None, 2, 1])
    short_df = series(y=[5, 6])
    assert collect_column(
        tables.common_timestamps(long_df, short_df, long_df), "ts", "ts"
    ) == [hour(0), hour(1)]
    assert sorted(
        collect_column(tables.union_tables(long_df, short_df, short_df), "y"), key=str
    ) == [5, 5, 6, 6, *[None] * 4]
    assert collect_column(profiling.distinct_values(long_df, "x"), "x") == [1, 2]
    assert collect_column(
        tables.sort_for_display(long_df, ["-x", "ts"], limit=3), "ts"
    ) == [hour(0), hour(2), hour(3)]


def test_lemmas_are_learned_from_corpus(spark):
    lemma_by_word = {
        "prices": "price",
        "rallies": "rally",
        "crashes": "crash",
        "trading": "trade",
        "dropped": "drop",
        "selling": "sell",
        "added": "add",
        "loss": "loss",
        "need": "need",
        "being": "be",
    }
    documents = [
        list(lemma_by_word),
        [*lemma_by_word.values(), "new", "ad", "the"],
        ["bought", "morning", "news", "thing"],
        [],
    ]
    tokens_df = make_df(
        spark, "row_id int, tokens array<string>", list(enumerate(documents))
    )
    actual = collect_column(
        lemmas.lemmatize_with_dictionary(tokens_df, lemmas.learn_lemmas(tokens_df)),
        "lemmas",
        "row_id",
    )
    assert actual == [
        list(lemma_by_word.values()),
        documents[1],
        ["buy", "morning", "news", "thing"],
        [],
    ]


def test_only_unambiguous_suffixes_are_stripped_without_corpus_evidence(spark):
    lemma_by_word = {
        "borrowed": "borrow",
        "moving": "move",
        "taking": "take",
        "bonus": "bonus",
        "visited": "visited",
    }
    tokens_with_typo = ["visited"] * 100 + ["visite"]
    tokens_df = make_df(
        spark,
        "row_id int, tokens array<string>",
        [(0, list(lemma_by_word)), (1, tokens_with_typo)],
    )
    actual = collect_column(
        lemmas.lemmatize_with_dictionary(tokens_df, lemmas.learn_lemmas(tokens_df)),
        "lemmas",
        "row_id",
    )
    assert actual[0] == list(lemma_by_word.values())
